"""Right holders: spellings, portfolios, tax-id conflicts and distinct counts.

A holder is identified by its name compared ignoring case and white space
(`functions.holder_key`).  Counts per holder use partial aggregation, and
distinct counts are planned by Spark as two aggregation levels, so a holder
with a large share of the rows does not make a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markreg.functions.columns import holder_key, normalized_code, register_date
from markreg.layout import COUNTRY_KEY
from markreg.operators.joins import small_side

NAME = "right_holder_name"
NUMBER = "registration_number"


def with_holder_key(df: DataFrame) -> DataFrame:
    """Rows that have a holder, with their holder_key."""
    return df.withColumn("holder_key", holder_key(NAME)).filter(F.col("holder_key").isNotNull())


def holder_name_variants(df: DataFrame) -> DataFrame:
    """Per holder: distinct raw spellings and rows."""
    return (
        with_holder_key(df.select(NAME))
        .groupBy("holder_key")
        .agg(F.count_distinct(NAME).alias("variants"), F.count(F.lit(1)).alias("rows"))
    )


def holder_marks(df: DataFrame) -> DataFrame:
    """Per holder: marks, the number of distinct registration numbers."""
    return (
        with_holder_key(df.select(NAME, NUMBER))
        .groupBy("holder_key")
        .agg(F.count_distinct(NUMBER).alias("marks"))
    )


def top_holders(df: DataFrame, k: int = 10) -> DataFrame:
    """The k holders with the most distinct registrations, most first."""
    return holder_marks(df).orderBy(F.col("marks").desc(), F.col("holder_key")).limit(k)


def largest_holder(df: DataFrame) -> str:
    """The holder key with the most rows, the smallest of equals; '' if no row has a holder."""
    rows = with_holder_key(df.select(NAME)).groupBy("holder_key").count()
    first = rows.orderBy(F.col("count").desc(), "holder_key").first()
    return first.holder_key if first else ""


def holder_portfolio(df: DataFrame) -> DataFrame:
    """Per holder: marks and the first and last registration date."""
    dated = with_holder_key(df.select(NAME, NUMBER, "registration_date")).withColumn(
        "reg_date", register_date("registration_date")
    )
    return dated.groupBy("holder_key").agg(
        F.count_distinct(NUMBER).alias("marks"),
        F.min("reg_date").alias("first_registered"),
        F.max("reg_date").alias("last_registered"),
    )


def holder_id_conflicts(df: DataFrame) -> DataFrame:
    """Tax ids that appear with two or more holder keys, with their rows."""
    inn = F.trim(F.col("right_holder_inn"))
    rows = with_holder_key(df.select(NAME, inn.alias("inn"))).filter(F.col("inn").isNotNull() & (F.col("inn") != ""))
    return (
        rows.groupBy("inn")
        .agg(F.count_distinct("holder_key").alias("holder_keys"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("holder_keys") >= 2)
    )


def approx_distinct_holders(
    df: DataFrame, country_codes: DataFrame, relative_sd: float = 0.01, key: str = COUNTRY_KEY
) -> DataFrame:
    """Estimated distinct holders per valid country (HyperLogLog++).

    The sketch per country has a fixed size set by `relative_sd`, whatever
    the number of rows; 0.01 keeps a 5% relative error five standard
    errors away.  The country list is broadcast once a bounded count shows
    it is small.
    """
    codes = small_side(country_codes.select(F.col("code")))
    rows = with_holder_key(df.select(NAME, normalized_code(key).alias("code")))
    return (
        rows.join(codes, "code")
        .groupBy("code")
        .agg(F.approx_count_distinct("holder_key", rsd=relative_sd).cast("double").alias("holders_estimate"))
    )


def registrations_per_year(df: DataFrame) -> DataFrame:
    """Distinct registrations per registration year; NULL year for rows without a date."""
    return (
        df.select(NUMBER, F.year(register_date("registration_date")).alias("year"))
        .groupBy("year")
        .agg(F.count_distinct(NUMBER).alias("marks"))
    )


def expiring_marks(df: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Registrations with a row expiring between two dates (both included), earliest such date."""
    expiry = register_date("expiration_date")
    return (
        df.select(NUMBER, expiry.alias("expiration_date"))
        .filter(F.col("expiration_date").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
        .groupBy(NUMBER)
        .agg(F.min("expiration_date").alias("expiration_date"))
    )


def expiry_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Registrations in two snapshots whose protection ends on another day in the later one.

    Per number: `old_expiry` and `new_expiry`, the latest real date among its
    rows in each snapshot, NULL if none has one.  A later date is a renewal.
    """
    expiry = F.max(register_date("expiration_date"))
    old = before.groupBy(NUMBER).agg(expiry.alias("old_expiry"))
    new = after.groupBy(NUMBER).agg(expiry.alias("new_expiry"))
    return old.join(new, NUMBER).filter(~F.col("old_expiry").eqNullSafe(F.col("new_expiry")))


# Both date spellings of a text column, real dates only, as DuckDB reads them.
def _date_sql(c: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d') END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') "
        f"THEN try_strptime({c}, '%d.%m.%Y') END)::DATE"
    )


# Distinct registrations per registration year.
REGISTRATIONS_PER_YEAR_SQL = (
    f"SELECT CAST(year({_date_sql('registration_date')}) AS INTEGER) AS year, "
    "count(DISTINCT registration_number) AS marks FROM trademarks GROUP BY 1"
)

# Registrations expiring in 2025 with their earliest such date.
EXPIRING_2025_SQL = (
    f"SELECT registration_number, min({_date_sql('expiration_date')}) AS expiration_date FROM trademarks "
    f"WHERE {_date_sql('expiration_date')} BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' "
    "GROUP BY registration_number"
)

# Registrations whose latest expiry differs between the snapshot and the next one.
EXPIRY_MOVES_SQL = f"""
SELECT registration_number, old_expiry, new_expiry
FROM (SELECT registration_number, max({_date_sql('expiration_date')}) AS old_expiry FROM trademarks GROUP BY 1)
JOIN (SELECT registration_number, max({_date_sql('expiration_date')}) AS new_expiry FROM trademarks_next GROUP BY 1)
USING (registration_number)
WHERE old_expiry IS DISTINCT FROM new_expiry
"""
