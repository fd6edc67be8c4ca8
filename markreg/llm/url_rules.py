"""Allow and block rules for web addresses, matched by a sorted sweep.

A rule covers a host, all its subdomains and every path that starts with
the rule's path.  Written with the host's labels reversed, a rule is a text
prefix, so the keys it covers form one interval, and intervals either nest
or are apart.  Addresses and rules are sorted together by key; each sorted
range is read once with a stack of the rules whose interval is open.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.session import checkpointed

DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host, a slash that no host can hold, and the path."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """`pages` with `host`, `path`, the longest fitting `rule` and its `verdict`.

    `rules` has `host`, `path` and `verdict`.  The longest rule text wins,
    then the longer host; of repeated rules `block` wins; rules with a NULL
    are ignored.  A page that no rule fits gets a NULL rule and the
    `default` verdict, and so does a NULL url or one without `://`, unless
    a rule covers the empty host.  Repeated pages are all kept.  Columns of
    these names that `pages` already has are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    known = (
        rules.dropna(subset=["host", "path", "verdict"])
        .withColumn("rule", F.concat("host", "path"))
        .groupBy(_key(_labels(F.col("host")), F.col("path")).alias("key"), "rule")
        .agg(F.max("verdict").alias("verdict"))
    )
    # An address is looked up once for its host and once for each domain above it.
    labels = _labels(F.col("host"))
    probes = (
        pages.select("host", "path")
        .distinct()
        .withColumn("labels", labels)
        .select("host", "path", "labels", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth"))
        .select(_key(F.slice("labels", 1, F.col("depth")), F.col("path")).alias("key"), "host", "path", "depth")
    )
    order = ["key", F.col("rule").isNull(), "host"]
    ranged = checkpointed(
        spark,
        probes.unionByName(known, allowMissingColumns=True)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("range", F.spark_partition_id()),
    )
    fitting = ranged.mapInArrow(_sweep(_open_rules(ranged, known)), "host string, path string, depth int, rule string, verdict string")
    best = (
        fitting.groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "depth", "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return pages.join(best, ["host", "path"], "left").select(
        *pages.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def _open_rules(ranged: DataFrame, known: DataFrame) -> dict[int, list[tuple[str, str, str]]]:
    """Per sorted range, the rules open at its first key, outermost first.

    They are the rules whose key is a prefix of that first key: at most as
    many as rules nest, for each range.
    """
    heads = ranged.groupBy("range").agg(F.min("key").alias("head"))
    # Only lengths that rules have, however long the address is.
    lengths = F.lit(known.agg(F.collect_set(F.length("key"))).first()[0]).cast("array<int>")
    own = F.filter(lengths, lambda n: n <= F.length("head"))
    prefixes = heads.select("range", F.explode(F.transform(own, lambda n: F.left("head", n))).alias("key"))
    stacks: dict[int, list[tuple[str, str, str]]] = {}
    for row in prefixes.join(known, "key").collect():
        stacks.setdefault(row["range"], []).append((row["key"], row["rule"], row["verdict"]))
    return {number: sorted(stack) for number, stack in stacks.items()}


def _sweep(stacks: dict[int, list[tuple[str, str, str]]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if stack is None:
                    stack = list(stacks.get(row["range"], ()))
                while stack and not row["key"].startswith(stack[-1][0]):
                    stack.pop()
                if row["rule"] is not None:
                    stack.append((row["key"], row["rule"], row["verdict"]))
                elif stack:
                    found.append((row["host"], row["path"], row["depth"], *stack[-1][1:]))
            columns = zip(*found) if found else [()] * 5
            kinds = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["host", "path", "depth", "rule", "verdict"]
            )

    return run
