"""Gapless ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, group: str, order: list[str], count: int) -> DataFrame:
    """`rows`, read twice, with a column rank that numbers each group's rows from 0 without gaps.

    A group is dealt into parts by a hash of the `order` columns; ranks are taken within a part and moved on
    by the sizes of the parts before. `count`, the number of rows, sets how many parts there are, so no
    task holds a large group. Rows that are alike in the `order` columns get their ranks in any order.
    """
    parts = 16 + count // 100_000
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    sizes = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return dealt.withColumn("_own", own).join(sizes, [group, "_part"]).withColumn("rank", F.col("_before") + F.col("_own") - 1).drop("_part", "_own", "_before")
