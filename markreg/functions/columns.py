"""Built-in column expressions for register text.

All of them are plain Spark SQL functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of Unicode white space.
_SPACE = r"(?U)\s+"

# Every Unicode white-space character, for trimming without a regular expression.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())

# Accepted date spellings: ISO year-month-day and day-first dotted.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: Column | str) -> Column:
    """The value, with the empty string read as NULL (how a partition key is stored)."""
    return F.nullif(_col(c), F.lit(""))


def holder_key(c: Column | str) -> Column:
    """Holder name compared ignoring case and white space.

    White space is trimmed at both ends, inner runs become one space and the
    result is lower-cased; NULL and empty names give NULL.
    """
    squeezed = F.trim(F.regexp_replace(_col(c), _SPACE, " "))
    return F.nullif(F.lower(squeezed), F.lit(""))


def without_edge_space(c: Column | str) -> Column:
    """The value with white space removed at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalized_code(c: Column | str) -> Column:
    """Country code trimmed of surrounding spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def iso_date(c: Column | str) -> Column:
    """Date from `YYYY-MM-DD` text, NULL unless it is a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def dotted_date(c: Column | str) -> Column:
    """Date from `DD.MM.YYYY` text, NULL unless it is a real calendar date."""
    c = _col(c)
    year, month, day = (F.substring(c, start, length) for start, length in ((7, 4), (4, 2), (1, 2)))
    return F.when(c.rlike(_DOTTED_DATE), F.concat_ws("-", year, month, day).try_cast("date"))


def register_date(c: Column | str) -> Column:
    """Date from either spelling found in the extracts; other text gives NULL."""
    return F.coalesce(iso_date(c), dotted_date(c))


def flag_value(c: Column | str) -> Column:
    """`true`/`false` flag, ignoring case and surrounding spaces; other text is NULL."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def all_digits(c: Column | str) -> Column:
    """True when the value is one or more ASCII digits; NULL stays NULL."""
    return _col(c).rlike(r"^[0-9]+\z")


def bounded_text(c: Column | str, width: int) -> Column:
    """The first `width` characters (code points) of a value; NULL stays NULL."""
    return F.substring(_col(c), 1, width)


def row_fingerprint(columns: Iterable[str]) -> Column:
    """A 256-bit digest of the whole row, NULL distinct from every text.

    Used to count distinct versions without keeping the rows themselves.
    """
    texts = [F.col(c).cast("string") for c in columns]
    # Each value follows its length, so no two rows give the same text.
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("n")) for t in texts]
    return F.sha2(F.concat(*parts), 256)
