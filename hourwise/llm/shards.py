"""Shards of near equal size in bytes, by splitters from a sample of keys.

The key of a document is a hash of its text, so equal texts lie in one range and end up in one shard. The
splitters are quantiles of a sample in which a document appears as often as its size demands. The ranges between
them are measured exactly. One that exceeds a whole shard (a text that very many documents share) is
divided by document; then all ranges go to shards, the largest first, each to the smallest shard so far.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm import ranks
from hourwise.plans.warehouse import materialize

#: About so many keys are drawn, and so many ranges made, for each table of any size.
SAMPLE, RANGES = 20_000, 256


def _range(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The number of splitters that aren't over the key, found by halving."""
    if not splitters:
        return F.lit(first)
    half = len(splitters) // 2
    return F.when(key < splitters[half], _range(key, splitters[:half], first)).otherwise(_range(key, splitters[half + 1 :], first + half + 1))


def _splitters(rows: DataFrame, total: int) -> list[int]:
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    drawn = rows.withColumn("times", F.floor(F.col("size") * (SAMPLE / total) + chance)).where("times > 0")
    keys = sorted((x.key, x.times) for x in drawn.groupBy("key").agg(F.sum("times").alias("times")).collect())
    step, seen, found = sum(n for _, n in keys) / RANGES, 0.0, set()
    for key, times in keys:
        if seen // step != (seen + times) // step:
            found |= {key} | ({key + 1} if times > step else set())  # a frequent text has a range of its own
        seen += times
    return sorted(x for x in found if x < 2**63)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per row of `docs`: doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in a shard).

    size is the text's length in UTF-8 bytes plus 1; a null text counts as empty. Shards are nearly equal
    in the sum of sizes. Rows of equal texts share a shard unless they exceed one. Of `docs`, only
    doc_id and text are read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if not count:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    rows = rows.withColumn("range", _range(F.col("key"), _splitters(rows, total)))
    sizes = {x.range: x.size for x in rows.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    parts = [max(1, -(-sizes.get(i, 0) * 8 * shards // total)) if sizes.get(i, 0) * shards > total else 1 for i in range(max(sizes) + 1)]
    before = [sum(parts[:i]) for i in range(len(parts))]
    at = lambda values, index: F.element_at(F.array(*map(F.lit, values)), index + 1)
    part = at(before, F.col("range")) + F.pmod(F.xxhash64("doc_id"), at(parts, F.col("range"))).cast("int")
    rows = rows.withColumn("part", part)
    filled = [(0, i) for i in range(shards)]
    shard_of = [0] * sum(parts)
    for x in sorted(rows.groupBy("part").agg(F.sum("size").alias("size")).collect(), key=lambda x: (-x.size, x.part)):
        size, shard = heapq.heappop(filled)
        shard_of[x.part] = shard
        heapq.heappush(filled, (size + x.size, shard))
    rows = rows.withColumn("shard", at(shard_of, F.col("part")))
    return ranks.ranked(rows, "shard", ["doc_id", "text_crc32"], count).select("doc_id", "size", "text_crc32", "shard", F.col("rank").cast("long").alias("slot"))
