"""Hard negatives: for each anchor and each of its nearest vectors of the same label, near ones of other labels.

Vectors are compared by exact integer products. Most are never compared: all vectors lie in buckets of similar length, in blocks of bounded
size, with a sorted list for each coordinate. To reach a score, a vector must have an angle to the anchor that is small enough for its
bucket, so each of its coordinates must lie in a range around the anchor's. The ranges of the anchor's
largest coordinates are looked up in their lists, and only vectors in all of them are verified.

What score a vector must reach is known from a sample: no result can be worse than the best ones in there. The sample only saves work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.plans.warehouse import materialize

#: Vectors in a block and anchors that meet it at once, on average.
BLOCK, ANCHORS = 20_000, 5_000
#: Lengths within a bucket differ by this factor at most.
STEP = 1.1
#: Vectors in the sample; it is read by all tasks.
SAMPLE = 4_000
#: Coordinates of an anchor whose lists are read.
FOCUS = 4
#: Scaled components are at most this large, so that products of up to 2,048 of them fit a long.
LARGEST = 1 << 25
#: Allows for rounding when angles are compared.
SLACK = 1e-9


@dataclass
class Buckets:
    """Buckets of vectors with the same number of components and similar lengths; each has `parts` blocks, numbered from `first`."""

    size: np.ndarray
    bucket: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    parts: np.ndarray

    @property
    def first(self) -> np.ndarray:
        return np.cumsum(self.parts) - self.parts


class Block:
    """Vectors of one bucket with a sorted list for each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.shortest, self.longest = lengths.min(), lengths.max()
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, 0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """The vectors whose product with the anchor may be `least` or more."""
        length = np.sqrt((anchor.astype(float) ** 2).sum())
        reach = length * (self.longest if least > 0 else self.shortest)
        cosine = least / reach if reach else np.sign(least) * np.inf if least else -1.0
        if cosine > 1 + SLACK:
            return np.zeros(0, int)
        if cosine <= -1 or not length or not self.shortest:
            return np.arange(len(self.ids))
        widest = np.arccos(min(cosine, 1.0))
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(angle + widest, np.pi)) - SLACK, np.cos(np.maximum(angle - widest, 0)) + SLACK
        start = np.array([np.searchsorted(self.lists[:, x], y, "left") for x, y in zip(focus, low)])
        end = np.array([np.searchsorted(self.lists[:, x], y, "right") for x, y in zip(focus, high)])
        found = None
        for i in np.argsort(end - start, kind="stable"):
            own = self.unit[:, focus[i]]
            found = self.order[start[i] : end[i], focus[i]] if found is None else found[(own[found] >= low[i]) & (own[found] <= high[i])]
        return found


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, ties by smaller id."""
    if len(scores) > 4 * count:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _valid(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, size, bucket, length, vector): complete rows, with components as integers."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, label, values in zip(batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
                values = values.values if values.is_valid else None
                if number is None or label is None or values is None or values.null_count:
                    continue
                vector = values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(vector).all():
                    vector = np.clip(np.floor(np.clip(vector, -LARGEST, LARGEST) * scale), -LARGEST, LARGEST)
                    length = float(np.sqrt((vector**2).sum()))
                    bucket = int(np.log(length) / np.log(STEP)) if length else -1
                    rows.append((number, label, len(vector), bucket, length, vector.astype("<i4").tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, y.type) for x, y in zip(columns, kinds, strict=True)], schema=kinds)

    kinds = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("size", pa.int32()), ("bucket", pa.int32()), ("length", pa.float64()), ("vector", pa.binary())])
    told = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    return told.mapInArrow(scaled, "vec_id long, label long, size int, bucket int, length double, vector binary")


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), size).astype(np.int64)


def _searched(valid: DataFrame, buckets: Buckets, sample: pa.Table, anchors: DataFrame, crowd: int, count: int, same: bool) -> DataFrame:
    """(anchor_id, slot, rank, vec_id, score): for each range of scores that an anchor asks for, its `count` best.

    anchors has vec_id, label, size, length, vector, low and high, two arrays of equal length. `same` says whether
    vectors must have the anchor's label or another one. `crowd` is the number of anchors.
    """
    chunks = -(-crowd // ANCHORS) or 1
    known = {x: sample.filter(pc.equal(sample["size"], x)) for x in set(sample["size"].to_pylist())}
    known = {x: (y["vec_id"].to_numpy(), y["label"].to_numpy(), _matrix(y["vector"], x)) for x, y in known.items()}

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor once for each block that may hold a result, with its ranges narrowed by the sample."""
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors = known[row["size"]]
                scores = vectors @ np.frombuffer(row["vector"], "<i4").astype(np.int64)
                fits = scores[((labels == row["label"]) == same) & (ids != row["vec_id"])]
                low = []
                for least, most in zip(row["low"], row["high"], strict=True):
                    own = fits[(fits >= least) & (fits <= most)]
                    low.append(int(np.partition(own, len(own) - count)[len(own) - count]) if len(own) >= count else least)
                asked = min((x for x, y in zip(low, row["high"], strict=True) if x <= y), default=None)
                if asked is None:
                    continue
                near = (buckets.size == row["size"]) & ((asked <= 0) | (row["length"] * buckets.longest * (1 + SLACK) >= asked))
                cells = np.concatenate([np.arange(a, a + n) for a, n in zip(buckets.first[near], buckets.parts[near], strict=True)] or [np.zeros(0, int)])
                whole = {"low": low, "high": row["high"], "anchor_id": row["vec_id"], "anchor_label": row["label"], "anchor": row["vector"], "group": row["vec_id"] % chunks}
                yield pa.RecordBatch.from_pydict({"aim": pa.array(cells, pa.int64())} | {x: pa.array([y] * len(cells), kinds.field(x).type) for x, y in whole.items()})

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            block = Block(left["vec_id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"], left["size"][0].as_py()))
            for row in right.to_pylist():
                anchor = np.frombuffer(row["anchor"], "<i4").astype(np.int64)
                some = block.candidates(anchor, min(x for x, y in zip(row["low"], row["high"], strict=True) if x <= y))
                some = some[((block.labels[some] == row["anchor_label"]) == same) & (block.ids[some] != row["anchor_id"])]
                scores, ids = block.vectors[some] @ anchor, block.ids[some]
                for slot, (low, high) in enumerate(zip(row["low"], row["high"], strict=True)):
                    fits = np.flatnonzero((scores >= low) & (scores <= high))
                    fits = fits[best(ids[fits], scores[fits], count)]
                    found.append((np.full(len(fits), row["anchor_id"]), np.full(len(fits), slot), ids[fits], scores[fits]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, int)] * 4
        return pa.table({x: pa.array(y, pa.int64()) for x, y in zip(("anchor_id", "slot", "vec_id", "score"), columns, strict=True)})

    form = "aim long, low array<long>, high array<long>, anchor_id long, anchor_label long, anchor binary, group long"
    kinds = valid.sparkSession.createDataFrame([], form).toArrow().schema
    aimed = anchors.select("vec_id", "label", "size", "length", "vector", "low", "high").mapInArrow(aim, form)
    dealt = _dealt(valid, buckets).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    near = dealt.groupBy("cell", "chunk").cogroup(aimed.groupBy("aim", "group")).applyInArrow(compare, "anchor_id long, slot long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count)


def _dealt(valid: DataFrame, buckets: Buckets) -> DataFrame:
    """Vectors with cell, the number of their block."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {x: i for i, x in enumerate(zip(buckets.size.tolist(), buckets.bucket.tolist(), strict=True))}
        for batch in batches:
            at = np.array([places[x] for x in zip(batch.column("size").to_pylist(), batch.column("bucket").to_pylist(), strict=True)], int)
            cell = buckets.first[at] + batch.column("spread").to_numpy() % buckets.parts[at]
            yield pa.RecordBatch.from_pydict({x: batch.column(x) for x in ("vec_id", "label", "size", "vector")} | {"cell": pa.array(cell, pa.int64())})

    spread = F.abs(F.hash("vec_id")).cast("long")
    return valid.select("vec_id", "label", "size", "bucket", "vector", spread.alias("spread")).mapInArrow(deal, "vec_id long, label long, size int, vector binary, cell long")


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for the vectors whose vec_id is in `anchors`.

    vectors has vec_id, embedding and label; other columns aren't read. Rows with a null among these, or with null or non-finite components, take
    no part. Components count as floor(scale * x), and 2**25 at most; the score of two vectors is the product of these. Vectors
    with different numbers of components are never compared, nor those with the anchor's own vec_id.

    An anchor's positives are the `positives` best other rows of its label. For each of them the `negatives` best
    rows of other labels are given whose score is between `low` and `high` % of the positive's: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score. Higher scores come first, ties by smaller vec_id.
    """
    valid = materialize(_valid(vectors, scale))
    told = valid.groupBy("size", "bucket").agg(F.count("*").alias("n"), F.min("length").alias("shortest"), F.max("length").alias("longest")).toPandas()
    buckets = Buckets(*(told[x].to_numpy() for x in ("size", "bucket", "shortest", "longest")), -(-told["n"].to_numpy() // BLOCK))
    share = min(1.0, SAMPLE / max(int(told["n"].sum()), 1))
    # any sample gives right results; one by hash is the same in each run
    sample = valid.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(2 * SAMPLE).select("vec_id", "label", "size", "vector").toArrow()
    missing = valid.select("vec_id", "label", "size", "vector").dropDuplicates(["size"]).toArrow()
    sample = pa.concat_tables([sample, missing.filter(pc.invert(pc.is_in(missing["size"], sample["size"].combine_chunks())))])

    asked = materialize(valid.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"))
    crowd = asked.count()
    anything = asked.withColumns({"low": F.array(F.lit(-(1 << 62))), "high": F.array(F.lit(1 << 62))})
    first = _searched(valid, buckets, sample, anything, crowd, positives, same=True)
    pairs = materialize(first.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("slot")))

    # whole scores between the two shares of the positive's
    border = lambda percent, round_: F.transform("scores", lambda x: round_(x * F.lit(percent)))
    up, down = lambda x: -F.floor(-x / 100), lambda x: F.floor(x / 100)
    scores = pairs.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))), lambda x: x["positive_score"]).alias("scores"))
    ranges = scores.select(F.col("anchor_id").alias("vec_id"), border(low, up).alias("low"), border(high, down).alias("high"))
    second = _searched(valid, buckets, sample, asked.join(ranges, "vec_id"), crowd, negatives, same=False)
    found = second.join(pairs, ["anchor_id", "slot"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
