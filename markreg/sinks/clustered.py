"""The register laid out for lookups by right holder and registration period.

Rows are ordered along a Z-curve over two dimensions, a hash of the holder's
name and the registration date, and cut into files of about equal size.  Each
file then covers a small range of both, so a lookup by holder, by period
or by both reads few files.  A small table beside the register,
`<table>_files`, holds each file's ranges.  It is written last: without it the
layout is unfinished, and lookups refuse it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.functions.columns import holder_key, register_date
from markreg.layout import REGISTER_COLUMNS

log = logging.getLogger(__name__)

# Rows of a file, about, and the fewest files of a table.
FILE_ROWS = 1_000_000
LEAST_FILES = 32
# Bits of each dimension on the curve.
CURVE_BITS = 16

HOLDER = "right_holder_name"
REGISTERED = "registration_date"


@dataclass
class Lookup:
    """The rows found, and how many of the table's files they were read from."""

    rows: DataFrame
    files_read: int
    files_total: int


def _holder_place(key: Column) -> Column:
    """A holder's place on its axis: 63 bits, so that signed comparison keeps their order."""
    return F.shiftrightunsigned(F.xxhash64(key), 1)


def _interleaved(a: Column, b: Column) -> Column:
    """The bits of two whole numbers of `CURVE_BITS` bits, taken in turn.

    A number's binary digits read in base 4 stand two bits apart.  Each
    number is named once here, so its value is also worked out once per row.
    """
    spread_a, spread_b = (F.conv(F.bin(axis), 4, 10).cast("long") for axis in (a, b))
    return spread_a * 2 + spread_b


def _curve_place(df: DataFrame) -> Column:
    """Each row's place on the curve; the dates' outer hundredths share the ends of their axis."""
    day = F.unix_date(register_date(REGISTERED))
    first, last = df.agg(F.percentile_approx(day, [0.01, 0.99], 1000)).first()[0] or (0, 0)
    steps = (1 << CURVE_BITS) - 1
    share = (day - F.lit(first)) / F.lit(max(last - first, 1))
    date_place = F.coalesce((F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * steps).cast("long"), F.lit(0))
    key = holder_key(HOLDER)
    holder_place = F.when(key.isNull(), F.lit(0)).otherwise(F.shiftright(_holder_place(key), 63 - CURVE_BITS))
    return _interleaved(holder_place.cast("long"), date_place.cast("long"))


def write_clustered(spark: SparkSession, df: DataFrame, table: str, files: int | None = None) -> None:
    """Write the register columns of `df` as a new table whose files each cover few holders and a short period.

    Rows of one place on the curve are told apart by date and number, so a
    holder with a large share of the register still spreads over many files.
    """
    files = files or max(LEAST_FILES, df.count() // FILE_ROWS)
    place = _curve_place(df)
    rows = df.select(*REGISTER_COLUMNS, place.alias("_place"))
    dealt = rows.repartitionByRange(files, "_place", register_date(REGISTERED), REGISTER_COLUMNS[0])
    dealt.drop("_place").write.format("parquet").saveAsTable(table)
    holder, day = F.col("holder"), F.col("day")
    key = holder_key(HOLDER)
    ranges = (
        spark.table(table)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.when(key.isNotNull(), _holder_place(key)).alias("holder"),
            register_date(REGISTERED).alias("day"),
        )
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(holder).alias("first_holder"),
            F.max(holder).alias("last_holder"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    ranges.coalesce(1).write.format("parquet").saveAsTable(f"{table}_files")


def look_up(
    spark: SparkSession, table: str, holder: str | None = None, first: str | None = None, last: str | None = None
) -> Lookup:
    """The rows of a holder, of a registration period (both days included), or of both.

    `holder` is a name in any case and white space.  Rows without a real
    registration date are in no period.
    """
    if not spark.catalog.tableExists(f"{table}_files"):
        raise ValueError(f"{table} was not laid out for lookups, or not to the end")
    ranges = spark.table(f"{table}_files")
    may_hold = wanted = F.lit(True)
    if holder is not None:
        key = holder_key(F.lit(holder))
        may_hold &= _holder_place(key).between(F.col("first_holder"), F.col("last_holder"))
        wanted &= holder_key(HOLDER) == key
    if first is not None:
        may_hold &= F.col("last_day") >= F.lit(first).cast("date")
        wanted &= register_date(REGISTERED) >= F.lit(first).cast("date")
    if last is not None:
        may_hold &= F.col("first_day") <= F.lit(last).cast("date")
        wanted &= register_date(REGISTERED) <= F.lit(last).cast("date")
    # The session lists the table's files on the driver too; only these are opened.
    files = [file for (file,) in ranges.filter(may_hold).select("file").collect()]
    rows = spark.table(table).filter(F.col("_metadata.file_path").isin(files)).filter(wanted)
    found = Lookup(rows, len(files), ranges.count())
    log.info("lookup in %s reads %d of %d files", table, found.files_read, found.files_total)
    return found


# Registrations from 2010 to 2019 of the holder with the most rows.
LARGEST_HOLDER_SQL = r"""
WITH t AS (
  SELECT *, nullif(lower(trim(regexp_replace(right_holder_name, '[\s\p{Z}]+', ' ', 'g'))), '') AS holder_key,
         CASE WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(registration_date, '%Y-%m-%d')
              WHEN regexp_full_match(registration_date, '\d{2}\.\d{2}\.\d{4}')
                THEN try_strptime(registration_date, '%d.%m.%Y') END AS day
  FROM trademarks),
h AS (SELECT holder_key FROM t WHERE holder_key IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, holder_key LIMIT 1)
SELECT registration_number, registration_date, right_holder_name, right_holder_country_code
FROM t JOIN h USING (holder_key) WHERE day BETWEEN '2010-01-01' AND '2019-12-31'
"""
