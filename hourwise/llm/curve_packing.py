"""Packing of tokenised documents in the order of a space-filling curve, so that like texts share sequences.

Each document's tokens give a vector, hashed to AXES dimensions by fixed random directions, rarer tokens weighing more. Its place in
that space, scaled by mean and spread over all documents, has a number on a Hilbert curve. Documents sorted by that number
form one stream of tokens, in which neighbours on the curve follow each other, and the stream is cut into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm import byte_pairs, suffixes, words
from hourwise.plans.warehouse import materialize

#: Ends each document.
END = 1
#: Dimensions that document vectors are projected to, and bits of each on the curve.
AXES, BITS = 6, 10
#: Token ids are hashed to so many random directions.
_DIRECTIONS = np.random.default_rng(17).normal(size=(1 << 14, AXES)).astype(np.float32)


def curve_numbers(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (a row of whole numbers under 2**bits) on the Hilbert curve through all cells.

    From the highest bit down, the cube is halved along all axes; which half is where follows from swaps and flips of the lower bits.
    The halves are then counted in the order of a Gray code.
    """
    axes = [x.astype(np.uint64) for x in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i, axis in enumerate(axes):
            upper = (axis >> np.uint64(bit)) & np.uint64(1) == 1
            swap = np.where(upper, np.uint64(0), (axes[0] ^ axis) & below)
            axes[i] = axis ^ swap
            axes[0] = axes[0] ^ swap ^ np.where(upper, below, np.uint64(0))
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    found = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            found = found << np.uint64(1) | ((axis ^ flips) >> np.uint64(bit)) & np.uint64(1)
    return found.astype(np.int64)


def _encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, row, n, ids, x0, x1, ...): each document's tokens and its place in space; row is a number of its own."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows in words.slices(batch):
                ids, first = byte_pairs.encode(*words.text_bytes(rows.column("text")), tokenizer)
                ids = np.insert(ids, first[1:], END).astype("<u4")
                first = first + np.arange(len(first))
                weight = np.log2(ids + 2.0).astype(np.float32)
                places = (words.mixed(ids.astype(np.uint64)) % np.uint64(len(_DIRECTIONS))).astype(np.int64)
                count = np.diff(first)
                space = np.add.reduceat(_DIRECTIONS[places] * weight[:, None], first[:-1], dtype=np.float64) / count[:, None]
                narrow = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                data = narrow.view(np.uint8)
                fields = {"doc_id": rows.column("doc_id"), "row": row + np.arange(len(rows)), "n": count, "width": np.full(len(rows), narrow.itemsize, np.int32), "ids": words.string_array(data, first * narrow.itemsize, pa.binary())}
                yield pa.RecordBatch.from_pydict(fields | {f"x{i}": x for i, x in enumerate(space.T)})
                row += len(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, row long, n long, width int, ids binary" + "".join(f", x{i} double" for i in range(AXES)))


def _placed(encoded: DataFrame) -> DataFrame:
    """(task, row, n, before): rows in the order of the curve; `before` counts tokens of earlier rows of the same task."""
    names = [f"x{i}" for i in range(AXES)]
    told = encoded.agg(*(F.avg(x).alias(f"{x}_mean") for x in names), *(F.stddev_pop(x).alias(f"{x}_spread") for x in names)).first()
    mean, spread = (np.array([told[f"{x}_{y}"] or 0.0 for x in names]) for y in ("mean", "spread"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            space = np.stack([batch.column(x).to_numpy() for x in names], 1)
            # a logistic curve deals a bell-shaped spread evenly over the cells
            share = 1 / (1 + np.exp(-np.clip(1.7 * (space - mean) / np.where(spread > 0, spread, 1), -30, 30)))
            cells = np.minimum(share * (1 << BITS), (1 << BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "n": batch.column("n"), "key": curve_numbers(cells, BITS)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column("n").to_numpy()
            ends = before + np.cumsum(n)
            yield pa.RecordBatch.from_pydict({"task": np.full(len(n), task, np.int64), "row": batch.column("row"), "n": n, "before": ends - n})
            before = int(ends[-1]) if len(n) else before

    keyed = encoded.select("row", "n", *names).mapInArrow(number, "row long, n long, key long")
    return keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").mapInArrow(count, "task long, row long, n long, before long")


def cuts(total: int, size: int) -> np.ndarray:
    """Where the last sequences of a stream begin and end: what doesn't fill a whole one goes into sequences of powers of two."""
    rest = total % size
    return total - rest + np.cumsum([0, *(1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1)])


def pack_along_curve(docs: DataFrame, tokenizer: str, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """All tokens of `docs` in sequences of `size`, documents with like tokens next to each other.

    `docs` has doc_id and text; other columns aren't read. A document has the ids of its text (null: an empty one) by the byte-level
    tokenizer in the JSON file `tokenizer`, then END. Sequences are full but for the last few, whose lengths are powers of two,
    so nothing needs padding. Gives a row for each piece of a document in a sequence: doc_id, start (the document's
    tokens before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id (in the order of the curve),
    offset and, if asked for, ids.
    """
    encoded = materialize(_encoded(docs, tokenizer))
    placed = materialize(_placed(encoded))
    totals = {x.task: x.n for x in placed.groupBy("task").agg(F.sum("n").alias("n")).collect()}  # a number for each task
    tasks = np.array(sorted(totals), np.int64)
    sums = np.cumsum([0, *(totals[x] for x in tasks.tolist())])
    last = cuts(int(sums[-1]), size)
    full = int(last[0]) // size

    def sequence(place: np.ndarray) -> np.ndarray:
        return np.where(place < last[0], place // size, full + np.searchsorted(last, place, "right") - 1)

    def begin(number: np.ndarray) -> np.ndarray:
        return np.where(number <= full, number * size, last[np.clip(number - full, 0, len(last) - 1)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n = batch.column("n").to_numpy()
            at = sums[np.searchsorted(tasks, batch.column("task").to_numpy())] + batch.column("before").to_numpy()
            first = sequence(at)
            count = sequence(at + n - 1) - first + 1
            doc, number = np.repeat(np.arange(len(n)), count), suffixes.ranges(first, count)
            start, end = np.maximum(begin(number), at[doc]), np.minimum(begin(number + 1), (at + n)[doc])
            own, width = start - at[doc], batch.column("width").to_numpy()
            texts = batch.column("ids")
            ids = [np.frombuffer(texts[d].as_buffer(), f"<u{width[d]}")[a:b].astype("<u4") for d, a, b in zip(doc.tolist(), own.tolist(), (end - at[doc]).tolist(), strict=True)]
            fields = {"doc_id": batch.column("doc_id").take(pa.array(doc)), "start": own, "length": end - start, "ids_crc32": np.array([zlib.crc32(x) for x in ids], np.int64), "doc_tokens": n[doc], "sequence_id": number, "offset": start - begin(number)}
            yield pa.RecordBatch.from_pydict(fields | ({"ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))} if with_ids else {}))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return encoded.select("doc_id", "row", "width", "ids").join(placed, "row").mapInArrow(cut, schema)
