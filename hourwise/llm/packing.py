"""Packing of tokenised documents into sequences of one length, planned on a histogram.

Best fit needs all lengths at once, but not all documents: with a bounded number of lengths, the plan is
made on their counts. It takes lengths from the longest down and says which ranks within a length go to
which sequences; each document then finds its place by its own rank.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm import byte_pairs, ranks, words
from hourwise.plans.warehouse import materialize

#: Ends each document.
END = 0


def _pieces(docs: DataFrame, tokenizer: str, size: int, with_ids: bool) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch):
                ids, first = byte_pairs.encode(*words.text_bytes(rows.column("text")), tokenizer)
                ids = np.insert(ids, first[1:], END).astype("<u4")
                first = first + np.arange(len(first))
                total = np.diff(first)
                count = -(-total // size)
                doc = np.repeat(np.arange(len(rows)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                end = total[doc] - size * (count[doc] - 1 - piece)
                start = np.where(piece > 0, end - size, 0)
                parts = [ids[a:b] for a, b in zip((first[doc] + start).tolist(), (first[doc] + end).tolist(), strict=True)]
                fields = {"doc_id": rows.column("doc_id").take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start, "length": end - start, "ids_crc32": np.array([zlib.crc32(x) for x in parts], np.int64)}
                yield pa.RecordBatch.from_pydict(fields | ({"ids": pa.array([x.astype(np.int32) for x in parts], pa.list_(pa.int32()))} if with_ids else {}))

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Rows (length, rank, each, sequence, offset), sorted: where documents of a length go from a rank on.

    `each` documents in a row go into one sequence, the first at `offset`, the next ones behind it.
    Longest documents come first, each into the fullest sequence that has room.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: first sequence, how many
    spaces: list[int] = []
    plan, opened = [], 0

    def put(space: int, first: int, count: int) -> None:
        if space and count:
            if not room[space]:
                bisect.insort(spaces, space)
            room[space].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = room[space].pop()
                if not room[space]:
                    spaces.pop(at)
            else:
                space, first, count = size, opened, -(-left // (size // length))
                opened += count
            each = space // length  # the fullest one stays the fullest until nothing more fits
            full, rest = divmod(left, each)
            used = min(count, full)
            if used:
                plan.append((length, rank, each, first, size - space))
                put(space - each * length, first, used)
            taken = used * each
            if used < count and rest and full == used:
                plan.append((length, rank + taken, each, first + used, size - space))
                put(space - rest * length, first + used, 1)
                taken, used = taken + rest, used + 1
            put(space, first + used, count - used)
            rank, left = rank + taken, left - taken
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """Each document's tokens in pieces of `size` at most, with the sequence and offset where they belong.

    `docs` has doc_id and text; other columns aren't read. A document has the ids of its text (null: an empty one) by
    the byte-level tokenizer in the JSON file `tokenizer`, then END. Only longer ones are cut; what is over
    goes into the first piece. Gives doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id, offset and, if asked for, ids.
    """
    pieces = materialize(_pieces(docs, tokenizer, size, with_ids))
    counts = {x.length: x["count"] for x in pieces.groupBy("length").count().collect()}
    plan, names = best_fit(counts, size), pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(1) << 44  # no length has so many documents
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(keys, length * span + rank, "right") - 1]
            later, behind = np.divmod(rank - row[:, 1], row[:, 2])
            columns = {x: batch.column(x) for x in names}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": row[:, 3] + later, "offset": row[:, 4] + behind * length})

    placed = ranks.ranked(pieces, "length", ["doc_id", "piece", "ids_crc32"], sum(counts.values()))
    schema = ", ".join(f"{name} {kind}" for name, kind in [*pieces.dtypes, ("sequence_id", "bigint"), ("offset", "bigint")])
    return placed.select(*names, F.col("rank").cast("long")).mapInArrow(place, schema)
