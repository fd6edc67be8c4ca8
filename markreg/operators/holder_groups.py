"""Registrations of one right holder, found through ids, names and addresses.

Holders are spelled in many ways and their ids are missing in most rows, so
no single column tells them apart.  Two registrations belong together if
they share a tax id, a state registration number, or both name and address,
and so do registrations connected through others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.functions.columns import holder_key
from markreg.operators.joins import with_group_values
from markreg.operators.related import NUMBER, related_groups
from markreg.session import stored

# Columns that name a holder on their own or, where there are several, together.
EVIDENCE = (("right_holder_inn",), ("right_holder_ogrn",), ("right_holder_name", "right_holder_address"))


def holder_evidence(df: DataFrame) -> DataFrame:
    """Per row and value that names its holder: the number and 16 bytes of the value's digest.

    Values compare without case and extra white space.
    """
    digests = []
    for columns in EVIDENCE:
        values = [holder_key(c) for c in columns]
        # No value holds a line feed: white space is one space by now.
        text = F.concat(*(F.concat(F.lit(f"{c}\n"), v, F.lit("\n")) for c, v in zip(columns, values)))
        digests.append(F.substring(F.unhex(F.sha2(text, 256)), 1, 16))
    return df.select(NUMBER, F.explode(F.array_compact(F.array(*digests))).alias("evidence"))


def holder_groups(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Per registration number: `holder_id`, the smallest number of its holder by code points, and `marks`, how many it has.

    Each number is linked to the smallest one that shares a value with it,
    so a holder of very many registrations gives as many links, not pairs.  A
    number without a holder, or that matches no other, is a group of its own.
    """
    evidence = stored(spark, holder_evidence(df), "holder_evidence")
    least = with_group_values(evidence, ["evidence"], F.min(NUMBER).alias("related_number"))
    links = least.filter(F.col(NUMBER) != F.col("related_number")).select(NUMBER, "related_number").distinct()
    groups = related_groups(spark, links, order=F.col)
    return (
        df.select(NUMBER)
        .distinct()
        .join(groups, NUMBER, "left")
        .select(
            NUMBER,
            F.coalesce("group_id", NUMBER).alias("holder_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("marks"),
        )
    )
