"""Shards of near-equal size, cut like a k-d tree over the documents' metadata.

The set of all documents is split at a weighted median along its widest
metadata dimension, and so is each part, until every part has the bytes of
one shard.  Medians are read from histograms of bytes over all documents;
only the bin in which a median lies is divided further.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.operators.numbering import number_in_groups
from markreg.session import checkpointed

# Histogram rows that reach the driver at a time, over all parts.
HISTOGRAM_ROWS = 65_536
# Share of a shard's bytes by which a cut may miss its median.
TOLERANCE = 0.001
# Share of a shard's bytes up to which a group of equal texts stays whole.
WHOLE_GROUP = 0.02


@dataclass(frozen=True)
class Cut:
    """Where a part is split: rows below `low` stay, rows above `high` move on.

    Of the rows between, `share` stays.  `part` is the part's first shard,
    `moved` how many shards on the others go, `wanted` the bytes that stay.
    """

    part: int
    moved: int
    dimension: int
    wanted: float
    low: float
    high: float
    share: float | None = None


def split_evenly(spark: SparkSession, docs: DataFrame, dimensions: list[Column], shards: int) -> DataFrame:
    """Per row of `docs`: `doc_id`, `size`, `text_crc32`, `shard` (0 and up) and `slot` (0 and up within it).

    `size` is the text's bytes plus 1, so empty and NULL texts count too.
    `dimensions` are numbers, NULL counting as 0.  Rows that agree in them
    stay together if they hold the same text and few bytes beside a shard;
    a larger group of copies is divided.  With very few rows some shards
    stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text)
    places = [F.coalesce(c.cast("double"), F.lit(0.0)) + crc / F.lit(2.0**32) for c in dimensions]
    rows = checkpointed(
        spark,
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            crc.alias("text_crc32"),
            F.array(*places).alias("places"),
            F.lit(0).alias("shard"),
        ),
    )
    parts, widths = {0: shards}, None
    while parts := {part: count for part, count in parts.items() if count > 1}:
        cuts = []
        for part, size, lows, highs in _extents(rows, len(dimensions)):
            spans = [high - low for low, high in zip(lows, highs)]
            widths = widths or spans
            if part in parts:
                widest = max(range(len(spans)), key=lambda d: spans[d] / (widths[d] or 1))
                stay = parts[part] // 2
                cuts.append(Cut(part, stay, widest, size * stay / parts[part], lows[widest], highs[widest]))
                tolerance = size / parts[part] * TOLERANCE
        if not cuts:
            break
        cuts = _medians(spark, rows, cuts, tolerance)
        rows = _divided(spark, rows, cuts)
        parts = {new: n for c in cuts for new, n in ((c.part, c.moved), (c.part + c.moved, parts[c.part] - c.moved))}
    return number_in_groups(rows.drop("places"), "shard", "doc_id", "slot")


def _extents(rows: DataFrame, dimensions: int) -> list[tuple]:
    """Per part: its first shard, its bytes, and its smallest and largest place in each dimension."""
    ends = [F.array(*(f(F.col("places")[d]) for d in range(dimensions))) for f in (F.min, F.max)]
    return sorted(tuple(row) for row in rows.groupBy("shard").agg(F.sum("size"), *ends).collect())


def _with_cuts(spark: SparkSession, rows: DataFrame, cuts: list[Cut]) -> DataFrame:
    """`rows` with the cut of their part and their `place` in its dimension; there are fewer cuts than shards."""
    table = spark.createDataFrame(
        [(c.part, c.moved, c.dimension, float(c.low), float(c.high), c.share) for c in cuts],
        "shard int, moved int, dimension int, low double, high double, share double",
    )
    return rows.join(F.broadcast(table), "shard", "left").withColumn("place", F.get("places", F.col("dimension")))


def _medians(spark: SparkSession, rows: DataFrame, cuts: list[Cut], tolerance: float) -> list[Cut]:
    """The cuts with their places settled: the bin of the median is divided until it is light or one text."""
    settled: list[Cut] = []
    while cuts:
        bins = max(2, HISTOGRAM_ROWS // len(cuts))
        span = F.greatest(F.col("high") - F.col("low"), F.lit(1e-300))
        histogram = (
            _with_cuts(spark, rows, cuts)
            .filter(F.col("place").between(F.col("low"), F.col("high")))
            .groupBy("shard", F.floor((F.col("place") - F.col("low")) / span * (bins - 1)).alias("bin"))
            .agg(F.sum("size"), F.min("place"), F.max("place"))
            .collect()
        )
        by_part: dict[int, list[tuple]] = {}
        for part, *row in sorted(tuple(row) for row in histogram):
            by_part.setdefault(part, []).append(tuple(row))
        still = []
        for cut in cuts:
            left = cut.wanted
            for _, size, low, high in by_part[cut.part]:
                if size >= left:
                    break
                left -= size
            cut = replace(cut, wanted=left, low=low, high=high)
            if size <= tolerance:
                settled.append(replace(cut, share=float(left > size / 2)))
            elif low == high:
                whole = size <= tolerance / TOLERANCE * WHOLE_GROUP
                settled.append(replace(cut, share=float(left > size / 2) if whole else left / size))
            else:
                still.append(cut)
        cuts = still
    return settled


def _divided(spark: SparkSession, rows: DataFrame, cuts: list[Cut]) -> DataFrame:
    """`rows` with the `shard` of the part that each falls into."""
    # A number from 0 to 1, so copies of one text are divided by their ids.
    draw = F.pmod(F.xxhash64("doc_id", "shard"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    between = F.col("place").between(F.col("low"), F.col("high"))
    moves = (F.col("place") > F.col("high")) | (between & (draw >= F.col("share")))
    shard = F.col("shard") + F.when(moves, F.col("moved")).otherwise(0)
    return _with_cuts(spark, rows, cuts).select("doc_id", "size", "text_crc32", "places", shard.alias("shard"))
