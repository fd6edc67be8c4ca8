"""Delimited reading of extract lines with the declared, positional layout.

This is how a text table declared with `FIELDS TERMINATED BY ','` and one
skipped header line sees a file: quotes mean nothing, every comma splits,
field i fills column i, a missing field is NULL, an extra one is dropped,
`\\N` is NULL, an empty field stays '' and every value is bounded to the
declared width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markreg.functions.columns import bounded_text
from markreg.layout import REGISTER_COLUMNS, TEXT_BOUND

NULL_MARK = "\\N"


def without_carriage_return(c: Column) -> Column:
    """A line's text without one trailing carriage return."""
    return F.regexp_replace(c, "\r\\z", "")


def delimited_fields(line: Column, width: int | None = TEXT_BOUND) -> list[Column]:
    """The 58 register values of one line, split on every comma; `width=None` keeps values whole."""
    parts = F.split(without_carriage_return(line), ",", -1)
    out = []
    for i, name in enumerate(REGISTER_COLUMNS):
        v = F.get(parts, i)
        v = F.when(v == NULL_MARK, F.lit(None).cast("string")).otherwise(v)
        out.append((v if width is None else bounded_text(v, width)).alias(name))
    return out


def read_delimited_lines(lines: DataFrame, width: int | None = TEXT_BOUND, keep_origin: bool = False) -> DataFrame:
    """Register rows of extract lines (file_name, line_no, line), header lines skipped.

    Every line but line 1 of its file is one row, blank lines included.  A
    narrow map over the lines: no shuffle, and the header filter is pushed
    into the scan.  With `keep_origin` the rows keep file_name and line_no.
    """
    origin = [F.col("file_name"), F.col("line_no")] if keep_origin else []
    return lines.filter(F.col("line_no") > 1).select(*origin, *delimited_fields(F.col("line"), width))


def _delimited_sql() -> str:
    fields = ", ".join(
        f"CASE WHEN p[{i + 1}] = '\\N' THEN NULL ELSE left(p[{i + 1}], 1000) END AS \"{c}\""
        for i, c in enumerate(REGISTER_COLUMNS)
    )
    return (
        f"SELECT {fields} FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS p "
        "FROM trademark_lines WHERE line_no > 1)"
    )


# Every data line split on every comma into the 58 bounded register values.
DELIMITED_ROWS_SQL = _delimited_sql()
