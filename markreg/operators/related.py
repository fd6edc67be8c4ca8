"""Legally related registrations: number pairs and connected families.

Families are the connected components of the undirected graph of related
numbers.  The numbers get long ids that follow their numeric order, so the
smallest id of a component is the family's numerically smallest number and
every round joins and aggregates fixed-width longs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.functions.columns import all_digits, without_edge_space
from markreg.operators.components import connected_components
from markreg.operators.joins import with_group_values
from markreg.session import checkpointed, stored

NUMBER = "registration_number"


def related_pairs(df: DataFrame) -> DataFrame:
    """Distinct (registration_number, related_number) from the related-registrations lists.

    Items are split on commas and trimmed; empty items, items that are not
    all digits and pairs of a number with itself are dropped.
    """
    items = df.select(
        NUMBER,
        F.explode(F.split(F.col("legally_related_registrations"), ",")).alias("item"),
    ).select(NUMBER, F.regexp_replace("item", r"(?U)^\s+|\s+$", "").alias("related_number"))
    return (
        items.filter(F.col("related_number").rlike(r"^[0-9]+\z") & (F.col("related_number") != F.col(NUMBER)))
        .distinct()
    )


def numeric_order(c: Column | str) -> Column:
    """Sort key comparing digit strings by numeric value (any length), then by text."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, "^0+", "")
    return F.struct(F.length(stripped).alias("n"), stripped.alias("digits"), c.alias("text"))


def related_groups(
    spark: SparkSession, pairs: DataFrame, order: Callable[[str], Column] = numeric_order
) -> DataFrame:
    """Per number on any edge: group_id (the first number of its family by `order`) and group_size.

    Numbers are first given long ids that follow their order: a
    global sort by `order` (range-partitioned, no single task) and
    `monotonically_increasing_id`, which rises with the sort order across
    partitions.  The ids are checkpointed, so a recomputation cannot renumber
    them, and every round then joins and aggregates fixed-width longs.
    """
    # Read by the numbering and by the edges; finding the pairs may have taken a scan of the register.
    named = stored(spark, pairs.select(F.col(NUMBER).alias("src"), F.col("related_number").alias("dst")), "related")
    ids = checkpointed(
        spark,
        named.select(F.explode(F.array("src", "dst")).alias("number"))
        .distinct()
        .orderBy(order("number"))
        .withColumn("id", F.monotonically_increasing_id()),
    )
    edges = (
        named.join(ids.select(F.col("number").alias("src"), F.col("id").alias("src_id")), "src")
        .join(ids.select(F.col("number").alias("dst"), F.col("id").alias("dst_id")), "dst")
        .select("src_id", "dst_id")
    )
    labels = checkpointed(spark, connected_components(spark, edges).withColumnRenamed("component", "label"))
    return (
        with_group_values(labels, ["label"], F.count(F.lit(1)).alias("group_size"))
        .join(ids.select(F.col("id").alias("node"), F.col("number").alias(NUMBER)), "node")
        .join(ids.select(F.col("id").alias("label"), F.col("number").alias("group_id")), "label")
        .select(NUMBER, "group_id", "group_size")
    )


# Distinct related pairs from the comma-separated lists.
RELATED_PAIRS_SQL = r"""
SELECT DISTINCT registration_number, related_number FROM (
  SELECT registration_number,
         regexp_replace(unnest(string_split(legally_related_registrations, ',')), '^\s+|\s+$', '', 'g')
           AS related_number
  FROM trademarks)
WHERE regexp_full_match(related_number, '[0-9]+') AND related_number <> registration_number
"""


def dangling_references(current: DataFrame, before: DataFrame) -> DataFrame:
    """References of `current` to numbers that it doesn't hold, and whether the snapshot `before` held them.

    'initial' references come from the initial registration's number,
    'related' ones from the list of related registrations.  Items that are
    no plain number are left out; repeated references count once.
    """
    columns = {"initial": "initial_registration_number", "related": "legally_related_registrations"}
    named = F.array(*(F.struct(F.lit(kind).alias("reference"), F.col(c).alias("value")) for kind, c in columns.items()))
    listed = current.select(NUMBER, F.explode(named).alias("r")).select(NUMBER, "r.*").filter("value IS NOT NULL")
    item = F.explode(F.transform(F.split("value", ","), without_edge_space)).alias("missing_number")
    found = listed.select(NUMBER, "reference", item).filter(all_digits("missing_number")).distinct()
    held = current.select(F.col(NUMBER).alias("missing_number")).distinct()
    known = before.select(F.col(NUMBER).alias("missing_number")).distinct().withColumn("known", F.lit(True))
    was = F.coalesce("known", F.lit(False)).alias("was_registered")
    missing = found.join(held, "missing_number", "left_anti").join(known, "missing_number", "left")
    return missing.select(NUMBER, "reference", "missing_number", was)


# References to numbers that the newer snapshot lacks.
DANGLING_REFERENCES_SQL = """
WITH r AS (
  SELECT registration_number, 'initial' AS reference, unnest(string_split(initial_registration_number, ',')) AS item
  FROM trademarks_next
  UNION ALL
  SELECT registration_number, 'related', unnest(string_split(legally_related_registrations, ',')) FROM trademarks_next),
m AS (SELECT DISTINCT registration_number, reference, trim(item) AS missing_number FROM r)
SELECT *, missing_number IN (SELECT registration_number FROM trademarks) AS was_registered FROM m
WHERE regexp_full_match(missing_number, '[0-9]+') AND missing_number NOT IN (SELECT registration_number FROM trademarks_next)
"""
