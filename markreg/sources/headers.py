"""Extract files read by the names in their header, whatever the order of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.functions.columns import without_edge_space
from markreg.layout import REGISTER_COLUMNS
from markreg.operators.joins import small_side
from markreg.operators.validation import BOM
from markreg.session import checkpointed
from markreg.sinks.tables import append_new, append_table
from markreg.sources.csv_records import csv_fields, csv_records


def header_layouts(lines: DataFrame) -> DataFrame:
    """Per extract file: where its header puts the register columns, and what is wrong with it.

    `positions` has the place of each register column, from 0, in register
    order.  `missing`, `repeated` and `unknown` list register columns that
    the header lacks, names that it has more than once, and names that are
    no register column; all three are empty for a header that fits.  Names
    match without case, surrounding white space and byte-order marks.
    """
    bare = lambda name: F.lower(without_edge_space(F.replace(F.coalesce(name, F.lit("")), F.lit(BOM), F.lit(""))))
    names = F.transform(csv_fields(F.regexp_replace("line", "\r\\z", "")), bare)
    expected = F.array(*map(F.lit, REGISTER_COLUMNS))
    often = F.filter("names", lambda name: F.size(F.filter("names", lambda other: other == name)) > 1)
    return (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", names.alias("names"))
        .select(
            "file_name",
            F.transform(expected, lambda name: (F.array_position("names", name) - 1).cast("int")).alias("positions"),
            F.array_except(expected, "names").alias("missing"),
            F.array_distinct(often).alias("repeated"),
            F.array_except("names", expected).alias("unknown"),
        )
    )


def read_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """The register columns and `file_name` of all records of the files that `layouts` names.

    A record's missing trailing fields are NULL and its extra ones dropped;
    a field with text after its closing quote keeps its quotes.
    """
    known = small_side(layouts.select("file_name", "positions"))
    records = csv_records(lines.join(small_side(layouts.select("file_name")), "file_name", "left_semi"), keep_quotes=True)
    values = [F.get("fields", F.col("positions")[at]).alias(name) for at, name in enumerate(REGISTER_COLUMNS)]
    return records.select("file_name", "fields").join(known, "file_name").select(*values, "file_name")


def load_by_header(spark: SparkSession, lines: DataFrame, table: str, refused: str) -> None:
    """Append the files whose header fits the register to `table`, and list the others in `refused` once.

    A refused file leaves nothing in `table`.
    """
    layouts = checkpointed(spark, header_layouts(lines))
    fits = F.size("missing") + F.size("repeated") + F.size("unknown") == 0
    append_new(spark, layouts.filter(~fits).drop("positions"), refused)
    append_table(read_by_header(lines, layouts.filter(fits)), table)
