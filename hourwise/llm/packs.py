"""Packs: compressed bundles of rows that several passes over whole texts read again and again.

Operators that look for text shared between documents need several passes, each of which sends
compact numbers about every text through a shuffle and needs the answers next to the text again.
`packed` bundles rows (about 1 MB of text each), deals the bundles out by their number and checkpoints
them in the shared checkpoint folder. Later joins on that number move only the answers, never the
texts. On the way there, every pack sends at most one message to each bucket, already combined within
the pack: a value that a third of all texts hold arrives once per pack, so no bucket fills up with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from hourwise.llm import words
from hourwise.plans.warehouse import materialize

#: Gets a pack's number, its rows and the messages that came for it.
Work = Callable[[int, pa.Table, list[bytes]], pa.Table]


def to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(data)).read_all().combine_chunks()


def packed(docs: DataFrame) -> DataFrame:
    """(pack, rows): all rows of `docs`, which has a column text, sorted by doc_id within a pack."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in words.slices(batch):
                table = pa.Table.from_batches([rows]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
                yield pa.RecordBatch.from_pydict({"pack": pa.array([number], pa.int64()), "rows": pa.array([to_bytes(table)], pa.binary())})
                number += 1

    conf, adaptive = docs.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(adaptive)
    try:
        conf.set(adaptive, "false")  # an adaptive plan would forget how the checkpoint is dealt out
        return materialize(docs.mapInArrow(bundle, "pack long, rows binary").repartition(buckets(docs), "pack"))
    finally:
        conf.set(adaptive, before)


def buckets(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def worked(packs: DataFrame, messages: DataFrame | None, work: Work, schema: str | StructType) -> DataFrame:
    """The tables that work(pack, rows, messages) gives for all packs; `messages` is (pack, message)."""
    if messages is None:

        def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pack, rows in zip(batch.column("pack").to_pylist(), batch.column("rows"), strict=True):
                    yield from work(pack, from_bytes(rows.as_buffer()), []).combine_chunks().to_batches()

        return packs.mapInArrow(alone, schema)

    def joined(left: pa.Table, right: pa.Table) -> pa.Table:
        got = [x.as_buffer() for x in right.column("message")]
        return pa.concat_tables(work(pack, from_bytes(rows.as_buffer()), got) for pack, rows in zip(left.column("pack").to_pylist(), left.column("rows"), strict=True))

    return packs.groupBy("pack").cogroup(messages.groupBy("pack")).applyInArrow(joined, schema)


def parted(pack: int, hashes: np.ndarray, rows: np.ndarray, count: int) -> pa.Table:
    """(bucket, pack, message): `rows`, sorted by their 64-bit hashes, cut into a message per bucket."""
    edges = np.searchsorted(hashes, np.array([i * 2**64 // count for i in range(1, count)], np.uint64))
    parts = [(i, x.tobytes()) for i, x in enumerate(np.split(rows, edges)) if len(x)]
    return pa.table({"bucket": pa.array([i for i, _ in parts], pa.int32()), "pack": pa.array([pack] * len(parts), pa.int64()), "message": pa.array([x for _, x in parts], pa.binary())})


def answered(sent: DataFrame, answer: Callable[[list[int], list[bytes]], list[bytes]]) -> DataFrame:
    """(pack, message): answer(packs, messages) gives a bucket's answer to each message; empty ones are dropped."""

    def bucket(table: pa.Table) -> pa.Table:
        packs = table.column("pack").to_pylist()
        found = [(p, x) for p, x in zip(packs, answer(packs, [x.as_buffer() for x in table.column("message")]), strict=True) if len(x)]
        return pa.table({"pack": pa.array([p for p, _ in found], pa.int64()), "message": pa.array([x for _, x in found], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(bucket, "pack long, message binary")


def shared_hashes(packs: DataFrame, messages: DataFrame | None, hashes: Callable[[pa.Table, list[bytes]], np.ndarray]) -> DataFrame:
    """(pack, message): for each pack the sorted hashes of its own that occur twice or more in all packs.

    hashes(rows, messages) gives the hashes at all places of a pack. Two copies of each are sent at
    most, which is enough to tell that a hash repeats within one pack.
    """
    count = 2 * buckets(packs)

    def send(pack: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        found = np.sort(hashes(rows, got))
        if len(found) > 2:
            found = found[np.concatenate([[True, True], found[2:] != found[:-2]])]
        return parted(pack, found, found, count)

    def answer(_: list[int], parts: list[bytes]) -> list[bytes]:
        values = [np.frombuffer(x, np.uint64) for x in parts]
        merged = np.sort(np.concatenate(values))
        repeated = merged[1:][merged[1:] == merged[:-1]]
        return [np.unique(x[among(x, repeated)]).tobytes() for x in values]

    return answered(worked(packs, messages, send, "bucket int, pack long, message binary"), answer)


def hashes_of(messages: list[bytes]) -> np.ndarray:
    """The hashes that answers from `shared_hashes` hold, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in messages)]))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in `known`, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """`schema` with the given fields in place of those of the same name, new ones last."""
    kept = [StructField(x.name, fields.pop(x.name), True) if x.name in fields else x for x in schema]
    return StructType(kept + [StructField(name, kind, True) for name, kind in fields.items()])


def with_columns(table: pa.Table, **columns: pa.Array) -> pa.Table:
    """The same for the columns of a table."""
    for name, column in columns.items():
        at = table.column_names.index(name) if name in table.column_names else -1
        table = table.set_column(at, name, column) if at >= 0 else table.append_column(name, column)
    return table
