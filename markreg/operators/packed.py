"""Whole rows made small for a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A value that does not read back fails the job, and no value is too long.
_EXACT = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def deal_packed(df: DataFrame, deal: Callable[[DataFrame], DataFrame], *keys: str) -> DataFrame:
    """`deal(df)`, which shuffles rows by their `keys`, with the other texts of a row packed into one.

    Spark keeps an offset and a length for every text of a row.  In a row of
    dozens of short or missing ones they take nearly as much room as the
    texts themselves, also compressed.
    """
    texts = [name for name, kind in df.dtypes if kind == "string" and name not in keys]
    if not texts:
        return deal(df)
    packed = df.select(*(c for c in df.columns if c not in texts), F.to_json(F.array(*texts)).alias("_texts"))
    dealt = deal(packed).withColumn("_texts", F.from_json("_texts", "array<string>", _EXACT))
    return dealt.select(*(F.get("_texts", F.lit(texts.index(c))).alias(c) if c in texts else c for c in df.columns))
