"""A training mix: every source gives its share of words, spread at random over the output shards.

A source's documents are laid end to end in random order and cut into blocks.
How many blocks of each source a shard gets is drawn by splitting the shards in
half again and again: the half's blocks are a draw without replacement from
all blocks of its parent, a multivariate hypergeometric one, so every shard has
its exact size and every source its exact quota.  Each shard then takes its own
blocks of each source and orders their documents at random.  Only counts are
split; no document moves before its shard is known.

Everything here is made of Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markreg.operators.joins import MAX_BROADCAST_ROWS, small_side
from markreg.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
# A word with the white space before it.
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
# How often a document may be repeated.
MOST_COPIES = 3
BLOCK_WORDS = 16_384
# A prime above any number of blocks; steps of it visit every block once.
STEP = 2**31 - 1
# Trials of one draw.  Each succeeds with a chance of over a half, so the fallback is never seen.
TRIALS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series from 21 on."""
    small = F.ln(F.factorial(F.least(n, F.lit(20.0)).cast("int")))
    x = F.greatest(n, F.lit(1.0))
    series = x * F.ln(x) - x + F.ln(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, small).otherwise(series)


def _uniform(*seed: Column) -> Column:
    """A number between 0 and 1, both excluded, fixed by `seed`."""
    return (F.pmod(F.xxhash64(*seed), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def hypergeometric(population: Column, marked: Column, drawn: Column, *seed: Column) -> Column:
    """How many of `drawn` items are marked ones, drawn without replacement from `population`; fixed by `seed`.

    Ratio of uniforms: points under a hat that covers the distribution are
    tried until one lies under the distribution itself.
    """
    total, good, taken = (F.greatest(c.cast("double"), F.lit(0.0)) for c in (population, marked, drawn))
    share = good / F.greatest(total, F.lit(1.0))
    spread = taken * share * (1 - share) * (total - taken) / F.greatest(total - 1, F.lit(1.0))
    facts = F.struct(
        total.alias("total"),
        good.alias("good"),
        taken.alias("taken"),
        (taken * share).alias("mean"),
        (2 * math.sqrt(2 / math.e) * F.sqrt(spread + 0.5) + 3 - 2 * math.sqrt(3 / math.e)).alias("width"),
        F.greatest(F.lit(0.0), taken + good - total).alias("least"),
        F.least(taken, good).alias("most"),
        F.floor((taken + 1) * (good + 1) / (total + 2)).cast("double").alias("mode"),
    )

    def rarity(x: Column, f: Column) -> Column:
        """Minus the logarithm of the chance of x, up to a constant."""
        rest = f["total"] - f["good"] - f["taken"] + x
        return sum(map(_log_factorial, (x, f["good"] - x, f["taken"] - x)), _log_factorial(rest))

    def trial(f: Column, number: Column) -> Column:
        height, side = _uniform(*seed, number, F.lit("height")), _uniform(*seed, number, F.lit("side"))
        point = F.floor(f["mean"] + 0.5 + f["width"] * (side - 0.5) / height).cast("double")
        inside = lambda x: x.between(f["least"], f["most"]) & (2 * F.ln(height) <= rarity(f["mode"], f) - rarity(x, f))
        return _let(point, lambda x: F.when(inside(x), x))

    def draw(f: Column) -> Column:
        none = F.lit(None).cast("double")
        found = F.aggregate(F.sequence(F.lit(1), F.lit(TRIALS)), none, lambda x, number: F.coalesce(x, trial(f, number)))
        return F.when(f["least"] == f["most"], f["least"]).otherwise(F.coalesce(found, f["mode"]))

    return _let(facts, draw).cast("long")


def _split(quotas: Column, total: Column, drawn: Column, *seed: Column) -> Column:
    """How many blocks of each source are among `drawn` ones from `quotas`, which add up to `total`."""
    start = F.struct(total.alias("total"), drawn.alias("drawn"), F.array().cast("array<bigint>").alias("parts"))

    def step(state: Column, quota: Column) -> Column:
        part = hypergeometric(state["total"], quota, state["drawn"], *seed, F.size(state["parts"]))
        return _let(
            part,
            lambda x: F.struct(
                (state["total"] - quota).alias("total"),
                (state["drawn"] - x).alias("drawn"),
                F.concat(state["parts"], F.array(x)).alias("parts"),
            ),
        )

    return F.aggregate(quotas, start, step, lambda state: state["parts"])


def deal_blocks(sources: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`source` and `ends`: where each shard's run of the source's `blocks` ends.

    `sources` has one row per source.  Shards differ by one block at most.
    All sources' counts form one value, so there can't be many millions.
    """
    listed = F.sort_array(F.collect_list(F.struct("source", "blocks")))
    whole = sources.agg(listed.alias("listed"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("total"))
    nodes = whole.select(
        "listed.source", F.col("listed.blocks").alias("quotas"), "total", F.lit(0).alias("first"), F.lit(shards).alias("last")
    )
    width = shards
    while width > 1:
        width = -(-width // 2)
        middle = F.floor((F.col("first") + F.col("last") + 1) / 2).cast("int")
        up_to = lambda shard: F.floor(F.col("total") * shard / shards).cast("long")
        own, left = up_to(F.col("last")) - up_to(F.col("first")), up_to(F.col("middle")) - up_to(F.col("first"))
        halves = nodes.withColumn("middle", middle).withColumn(
            "left", _split(F.col("quotas"), own, left, F.lit(seed), F.col("first"), F.col("last"))
        )
        right = F.zip_with("quotas", "left", lambda quota, part: quota - part)
        children = F.array(
            F.struct("first", F.col("middle").alias("last"), F.col("left").alias("quotas")),
            F.struct(F.col("middle").alias("first"), "last", right.alias("quotas")),
        )
        nodes = (
            halves.select("source", "total", F.explode(children).alias("child"))
            .select("source", "total", "child.*")
            .filter("first < last")
        )
    dealt = nodes.select("first", F.explode(F.arrays_zip("source", "quotas")).alias("part")).select("first", "part.*")
    end = F.sum("quotas").over(Window.partitionBy("source").orderBy("first"))
    ends = F.sort_array(F.collect_list(F.struct("first", "end")))
    return dealt.withColumn("end", end).groupBy("source").agg(ends["end"].alias("ends"))


def _targets(sources: DataFrame) -> DataFrame:
    """`sources` with `target`: all words shared by weight, at most `MOST_COPIES` times a source's own."""
    most = MOST_COPIES * F.col("source_size")
    level, full = 0.0, -1
    while True:
        reached = F.col("weight") * F.lit(level) >= most
        count, words, total, weight = sources.agg(
            F.count_if(reached),
            F.coalesce(F.sum(F.when(reached, most)), F.lit(0)),
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(~reached, F.col("weight"))), F.lit(0)),
        ).first()
        if count == full or not weight:
            break
        level, full = (total - words) / weight, count
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most.cast("double")))


def _with_starts(spark: SparkSession, docs: DataFrame, seed: int) -> DataFrame:
    """`docs` with `start`: the words before each document, its source's documents taken in random order.

    The sort spreads a large source over many tasks; each adds up its own
    stretch, and the few stretches are added up after that.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    ranged = checkpointed(
        spark, docs.orderBy("source", order, "doc_id", "size").withColumn("row", F.monotonically_increasing_id())
    ).withColumn("stretch", F.shiftright("row", 33))
    before = Window.orderBy("row").rowsBetween(Window.unboundedPreceding, -1).partitionBy("stretch", "source")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1).partitionBy("source")
    stretches = (
        ranged.groupBy("source", "stretch")
        .agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("of"), F.col("stretch").alias("at"), F.sum("words").over(earlier).alias("offset"))
    )
    within = F.coalesce(F.sum("size").over(before), F.lit(0))
    return (
        ranged.withColumn("within", within)
        .join(small_side(stretches), F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
        .select("doc_id", "source", "size", (F.coalesce("offset", F.lit(0)) + F.col("within")).alias("start"))
    )


def mix(spark: SparkSession, docs: DataFrame, weights: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Per row of `docs` (`doc_id`, `source`, `text`): what a mix of as many words as `docs` has takes of it.

    `weights` has a `source` and its `weight`; NULL is a source too, and a
    source without a weight gives nothing.  Columns: `doc_id`, `source`,
    `size` (words), `source_size`, `target` (words that the source gives) and
    `draws`: `copy`, `words`, `shard` and `place`, a random number that orders
    the shard.  A copy is whole, but for one document per source that is cut
    where the target is reached.  Texts without a word are never drawn.
    Equal input gives an equal mix, whatever its partitions.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpointed(spark, docs.select("doc_id", "source", words.alias("size")))
    given = weights.select(F.col("source").alias("of"), "weight")
    size, cut = F.col("source_size"), F.col("target")
    asked = F.round(cut).cast("long")
    passes = F.when(size > 0, F.floor(asked / F.greatest(size, F.lit(1)))).otherwise(0).cast("int")
    per_pass = F.ceil(size / BLOCK_WORDS)
    sources = checkpointed(
        spark,
        _targets(
            checkpointed(
                spark,
                sized.groupBy("source")
                .agg(F.sum("size").alias("source_size"))
                .join(given, F.col("source").eqNullSafe(F.col("of")), "left")
                .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")),
            )
        )
        .withColumn("passes", passes)
        .withColumn("rest", asked - F.col("passes") * size)
        .withColumn("per_pass", per_pass)
        .withColumn("blocks", F.col("passes") * F.col("per_pass") + F.ceil(F.col("rest") / BLOCK_WORDS)),
    )
    dealt = deal_blocks(sources, shards, seed).withColumnRenamed("source", "dealt")
    plan = checkpointed(
        spark,
        sources.join(dealt, F.col("source").eqNullSafe(F.col("dealt")))
        .drop("dealt", "weight")
        .withColumnRenamed("source", "of"),
    )

    def draw(copy: Column) -> Column:
        left = F.greatest(F.col("rest") - F.col("start"), F.lit(0))
        taken = F.when(copy < F.col("passes"), F.col("size")).otherwise(F.least(left, F.col("size")))
        block = copy * F.col("per_pass") + F.floor(F.col("start") / BLOCK_WORDS)
        blocks = F.greatest(F.col("blocks"), F.lit(1))
        visited = F.pmod(block * F.pmod(F.lit(STEP), blocks), blocks)
        shard = _let(visited, lambda at: F.size(F.filter("ends", lambda end: end <= at)))
        place = F.xxhash64(F.lit(seed), "doc_id", copy)
        return F.struct(copy.alias("copy"), taken.alias("words"), shard.alias("shard"), place.alias("place"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.col("passes")), draw), lambda d: d["words"] > 0)
    return (
        _with_starts(spark, sized, seed)
        .join(small_side(plan, MAX_BROADCAST_ROWS // shards), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", draws.alias("draws"))
    )


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: `shard`, `place`, `doc_id`, `copy` and `text`, each shard's rows sorted within their task.

    `mixed` is the result of `mix` for `docs`, whose `doc_id` must be unique here.
    """
    drawn = mixed.select(F.col("doc_id").alias("drawn_id"), "size", F.explode("draws").alias("draw"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)), 1, F.col("words").cast("int")), "")
    return (
        docs.select("doc_id", "text")
        .join(drawn, F.col("doc_id") == F.col("drawn_id"))
        .select("doc_id", "text", "size", "draw.*")
        .withColumn("text", F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(cut))
        .select("shard", "place", "doc_id", "copy", "text")
        .repartitionByRange("shard", "place")
        .sortWithinPartitions("shard", "place")
    )
