"""Change extracts against the register snapshot: classification, merge, history.

Per-number choices are made with aggregates (`max` over a struct whose
first field is the ordering key) instead of windows, so the partial
aggregate in each task keeps one candidate per number and a number with
many rows never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markreg.functions.columns import holder_key, normalized_code, row_fingerprint
from markreg.layout import REGISTER_COLUMNS

NUMBER = "registration_number"


def classify_changes(snapshot: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per number of the change rows: 'new', 'unchanged' or 'changed' against the snapshot.

    'unchanged' when every change row of the number equals some snapshot row
    of it in all register columns (NULL equal to NULL).  Rows are compared
    by digest; the shuffles carry numbers and digests only.
    """
    snap = snapshot.select(NUMBER, row_fingerprint(REGISTER_COLUMNS).alias("fp")).distinct()
    snap_numbers = snap.select(NUMBER).distinct().withColumn("_known", F.lit(True))
    delta = deltas.select(NUMBER, row_fingerprint(REGISTER_COLUMNS).alias("fp")).distinct()
    matched = delta.join(snap.withColumn("_same", F.lit(True)), [NUMBER, "fp"], "left")
    per_number = matched.groupBy(NUMBER).agg(F.bool_and(F.col("_same").isNotNull()).alias("_all_same"))
    kind = (
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(F.col("_all_same"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return per_number.join(snap_numbers, NUMBER, "left").select(NUMBER, kind.alias("change_kind"))


def latest_delta_rows(deltas: DataFrame) -> DataFrame:
    """Change rows at their number's latest extracted_at (all rows tied there)."""
    latest = deltas.groupBy(NUMBER).agg(F.max("extracted_at").alias("_latest"))
    return deltas.join(latest, NUMBER).filter(F.col("extracted_at") == F.col("_latest")).drop("_latest")


def present_code(c: Column | str) -> Column:
    """Normalized country code, NULL when missing or empty."""
    return F.nullif(normalized_code(c), F.lit(""))


def _latest_value_changes(snapshot: DataFrame, deltas: DataFrame, column: str, key, old: str, new: str) -> DataFrame:
    """Distinct (number, old, new) where a latest change row's `key(column)` differs from a snapshot one.

    Both sides are reduced to distinct (number, value) pairs before the join,
    so the shuffles carry two short columns; NULL values are not compared.
    """
    before = snapshot.select(NUMBER, key(column).alias(old)).filter(F.col(old).isNotNull()).distinct()
    after = (
        latest_delta_rows(deltas.select(NUMBER, "extracted_at", column))
        .select(NUMBER, key(column).alias(new))
        .filter(F.col(new).isNotNull())
        .distinct()
    )
    return before.join(after, NUMBER).filter(F.col(old) != F.col(new))


def holder_changes(snapshot: DataFrame, deltas: DataFrame) -> DataFrame:
    """Distinct (number, old_holder, new_holder) where the latest change names another holder."""
    return _latest_value_changes(snapshot, deltas, "right_holder_name", holder_key, "old_holder", "new_holder")


def holder_country_moves(snapshot: DataFrame, deltas: DataFrame) -> DataFrame:
    """Distinct (number, old_country, new_country) where the latest change moves the holder's country.

    Codes are compared trimmed and upper-cased, so a respelling such as
    ' de' for 'DE' is not a move; a missing code on either side is not one
    either, since it says nothing about where the holder is.
    """
    return _latest_value_changes(
        snapshot, deltas, "right_holder_country_code", present_code, "old_country", "new_country"
    )


def merge_latest(snapshot: DataFrame, deltas: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """The register after the change rows: per number its latest extracted version.

    A number's current row is its change row with the latest extracted_at
    (a late row loses to a newer one); a number without change rows keeps
    its snapshot row.  Ties are broken by the row values themselves, so the
    result does not depend on input order and a rerun gives the same table.
    Output: the register columns, source ('delta' or 'snapshot') and
    extracted_at (NULL for snapshot rows).
    """
    rest = [c for c in columns if c != NUMBER]
    snap = snapshot.select(
        NUMBER,
        F.struct(
            F.lit(0).alias("_rank"),
            F.lit(None).cast(deltas.schema["extracted_at"].dataType).alias("extracted_at"),
            *[F.col(c) for c in rest],
            F.lit("snapshot").alias("source"),
        ).alias("v"),
    )
    delta = deltas.select(
        NUMBER,
        F.struct(
            F.lit(1).alias("_rank"),
            F.col("extracted_at"),
            *[F.col(c) for c in rest],
            F.lit("delta").alias("source"),
        ).alias("v"),
    )
    current = snap.unionByName(delta).groupBy(NUMBER).agg(F.max("v").alias("v"))
    return current.select(*[F.col(NUMBER) if c == NUMBER else F.col(f"v.{c}") for c in columns], "v.source", "v.extracted_at")


def snapshot_differences(older: DataFrame, newer: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """Numbers that differ between two snapshots: registration_number and change_kind.

    `added` and `removed` numbers are in one snapshot only; a `changed` one
    has another set of distinct rows.  Copies of a row count once.  Only
    numbers and row digests are shuffled, reduced in every task first.
    """
    sides = [
        df.select(NUMBER, row_fingerprint(columns).alias("row"), F.lit(new).alias("new"))
        for df, new in ((older, False), (newer, True))
    ]
    rows = sides[0].unionByName(sides[1]).groupBy(NUMBER, "row").agg(F.min("new").alias("first"), F.max("new").alias("last"))
    kind = (
        F.when(F.min("first"), "added").when(~F.max("last"), "removed").when(F.bool_or(F.col("first") == F.col("last")), "changed")
    )
    return rows.groupBy(NUMBER).agg(kind.alias("change_kind")).filter(F.col("change_kind").isNotNull())


def unexplained_changes(
    older: DataFrame, newer: DataFrame, deltas: DataFrame, start: str, end: str, columns: Sequence[str] = REGISTER_COLUMNS
) -> DataFrame:
    """Numbers whose difference between two snapshots the change rows do not explain, with a `finding`.

    Change rows count from `start` to before `end`, the instants the
    snapshots stand for.  'not applied': none of the number's latest change
    rows is in the newer snapshot; without change rows, 'removed': only the
    older snapshot has the number, 'unreported': it is new or has another
    set of distinct rows.  Only numbers, row digests and instants are
    shuffled, reduced in every task first.
    """
    at = F.col("extracted_at")
    instants = [F.lit(t).cast("timestamp_ntz") for t in (start, end)]
    extracted = deltas.filter((at >= instants[0]) & (at < instants[1]))
    no_instant = F.lit(None).cast(deltas.schema["extracted_at"].dataType)
    sides = [
        df.select(
            NUMBER,
            row_fingerprint(columns).alias("row"),
            F.lit(df is older).alias("old"),
            F.lit(df is newer).alias("new"),
            (at if df is extracted else no_instant).alias("at"),
        )
        for df in (older, newer, extracted)
    ]
    rows = reduce(DataFrame.unionByName, sides).groupBy(NUMBER, "row").agg(
        F.max("old").alias("old"), F.max("new").alias("new"), F.max("at").alias("at")
    )
    applied = F.max(F.when(F.col("new"), F.col("at")))
    finding = (
        F.when(F.max("at").isNotNull(), F.when(~applied.eqNullSafe(F.max("at")), "not applied"))
        .when(~F.max("new"), "removed")
        .when(F.bool_or(F.col("old") != F.col("new")), "unreported")
    )
    return rows.groupBy(NUMBER).agg(finding.alias("finding")).filter(F.col("finding").isNotNull())


def version_history(snapshot: DataFrame, deltas: DataFrame, instant: Column) -> DataFrame:
    """Validity intervals of every registration's versions.

    The snapshot rows stand at `instant`, change rows at their extracted_at.
    One row per distinct (number, instant), with the holder name and the
    `actual` flag of a row at that instant; valid_to is the number's next
    instant.  The window runs per number over its distinct instants (one
    per extract at most), after the rows were reduced to those instants.
    """
    ts_type = deltas.schema["extracted_at"].dataType
    snap = snapshot.select(
        NUMBER,
        instant.cast(ts_type).alias("valid_from"),
        F.struct(F.lit(0).alias("_rank"), F.lit("snapshot").alias("source"), "right_holder_name", "actual").alias("v"),
    )
    delta = deltas.select(
        NUMBER,
        F.col("extracted_at").alias("valid_from"),
        F.struct(F.lit(1).alias("_rank"), F.lit("delta").alias("source"), "right_holder_name", "actual").alias("v"),
    )
    points = snap.unionByName(delta).groupBy(NUMBER, "valid_from").agg(F.max("v").alias("v"))
    nxt = F.lead("valid_from").over(Window.partitionBy(NUMBER).orderBy("valid_from"))
    return points.select(NUMBER, "valid_from", nxt.alias("valid_to"), "v.source", "v.right_holder_name", "v.actual")


def snapshot_instant(manifest: DataFrame) -> Column:
    """The earliest extract date of the snapshot files, at 00:00, as a literal.

    The manifest has one row per published file; the single value is read
    on the driver and used as a constant.
    """
    row = manifest.filter(F.col("kind") == "snapshot").agg(F.min(F.to_date("extract_date")).alias("d")).first()
    return F.lit(row["d"]).cast("timestamp_ntz")


def _same_row_sql(left: str, right: str) -> str:
    return " AND ".join(f'{left}."{c}" IS NOT DISTINCT FROM {right}."{c}"' for c in REGISTER_COLUMNS)


# Each number of the change rows classified against the snapshot.
CLASSIFY_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT {", ".join(f'"{c}"' for c in REGISTER_COLUMNS)} FROM trademark_deltas),
m AS (SELECT d.registration_number,
             EXISTS (SELECT 1 FROM trademarks s WHERE {_same_row_sql("s", "d")}) AS same
      FROM d)
SELECT registration_number,
       CASE WHEN registration_number NOT IN (SELECT registration_number FROM trademarks) THEN 'new'
            WHEN bool_and(same) THEN 'unchanged' ELSE 'changed' END AS change_kind
FROM m GROUP BY registration_number
"""

# Numbers whose latest change rows carry another holder country than the snapshot.
HOLDER_COUNTRY_MOVES_SQL = """
WITH latest AS (SELECT registration_number, max(extracted_at) AS t FROM trademark_deltas GROUP BY 1),
after AS (SELECT DISTINCT d.registration_number,
                 nullif(upper(trim(d.right_holder_country_code, ' ')), '') AS new_country
          FROM trademark_deltas d JOIN latest l
            ON d.registration_number = l.registration_number AND d.extracted_at = l.t),
before AS (SELECT DISTINCT registration_number,
                  nullif(upper(trim(right_holder_country_code, ' ')), '') AS old_country
           FROM trademarks)
SELECT b.registration_number, b.old_country, a.new_country
FROM before b JOIN after a ON b.registration_number = a.registration_number
WHERE b.old_country <> a.new_country
"""

# Numbers whose sets of distinct rows differ between two snapshots.
SNAPSHOT_DIFFERENCES_SQL = """
WITH differing AS (
  SELECT registration_number FROM (SELECT * FROM trademarks EXCEPT SELECT * FROM trademarks_next)
  UNION SELECT registration_number FROM (SELECT * FROM trademarks_next EXCEPT SELECT * FROM trademarks))
SELECT registration_number,
       CASE WHEN registration_number NOT IN (SELECT registration_number FROM trademarks) THEN 'added'
            WHEN registration_number NOT IN (SELECT registration_number FROM trademarks_next) THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM differing
"""

# Differences of November 2024 that its change rows do not explain.
UNEXPLAINED_CHANGES_SQL = f"""
WITH d AS (SELECT * FROM trademark_deltas WHERE extracted_at >= '2024-11-01' AND extracted_at < '2024-12-01'),
latest AS (SELECT registration_number, max(extracted_at) AS t FROM d GROUP BY 1),
applied AS (
  SELECT DISTINCT d.registration_number FROM d JOIN latest l USING (registration_number)
  JOIN trademarks_next s ON {_same_row_sql("s", "d")} WHERE d.extracted_at = l.t),
differing AS (
  SELECT registration_number FROM (SELECT * FROM trademarks EXCEPT SELECT * FROM trademarks_next)
  UNION SELECT registration_number FROM (SELECT * FROM trademarks_next EXCEPT SELECT * FROM trademarks))
SELECT registration_number, 'not applied' AS finding FROM latest
WHERE registration_number NOT IN (SELECT registration_number FROM applied)
UNION ALL
SELECT registration_number,
       CASE WHEN registration_number IN (SELECT registration_number FROM trademarks_next) THEN 'unreported' ELSE 'removed' END
FROM differing WHERE registration_number NOT IN (SELECT registration_number FROM latest)
"""
