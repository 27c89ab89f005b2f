"""Removal of byte strings that occur earlier in a corpus, by suffix arrays over shared pieces.

A full suffix array of a corpus fits no machine, and most of a corpus repeats nothing. So all windows
of `size` bytes are first dealt out by the least anchor (hash of a short string) that they hold: equal
windows hold the same one. Neighbouring windows mostly agree on it and travel as one piece of text.
Pieces whose anchor occurs once are done. The others meet in buckets; each bucket builds the enhanced
suffix array of its pieces and scans it for maximal repeats. All places of a repeat but the earliest go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType

from hourwise.llm import packs, suffixes, words

#: Anchors are sought in stretches of so many bytes; a place in one fits the low bits of a 64-bit number.
STRETCH, PLACE_BITS = 1 << 19, np.uint64(20)

#: A bucket's suffixes are sorted in arrays of about this many, cut where the first `size` bytes change.
ARRAY_SIZE = 1 << 16


def _pieces(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each run of windows that share their least anchor.

    A window is named by its first byte. Windows that cross the end of a text are left out.
    """
    length = size // 4
    span = size - length + 1
    starts, anchors = [np.zeros(0, int)], [np.zeros(0, np.uint64)]
    for begin in range(0, len(data) - size + 1, STRETCH):
        part = data[begin : begin + STRETCH + size - 1]
        at = np.arange(len(part) - length + 1)
        hashes = words.byte_windows(part, length)
        least = (hashes >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
        reach = 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[: reach - span], least[span - reach :])
        new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        starts.append(begin + new)
        anchors.append(hashes[least[new] & np.uint64((1 << 20) - 1)])
    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    long = np.diff(offsets) >= size
    low, high = offsets[:-1][long], offsets[1:][long] - size + 1
    cuts = np.unique(np.concatenate([starts, low, high]))
    cuts, ends = cuts[:-1], cuts[1:]
    inside = np.searchsorted(low, cuts, "right") > np.searchsorted(high, cuts, "right")
    cuts, ends = cuts[inside], ends[inside]
    return cuts, ends - cuts, words.mixed(anchors[np.searchsorted(starts, cuts, "right") - 1])  # the least are all small


def _cut(rows: np.ndarray, keys: np.ndarray, sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """`rows`, sorted by their keys, in parts of about `most` in size that don't divide a key."""
    if not len(rows):
        return []
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    part = (np.cumsum(sizes) - sizes)[new] // most
    return np.split(rows, new[1:][part[1:] != part[:-1]])


def _sent(rows: pa.Table, shared: np.ndarray, size: int) -> tuple[np.ndarray, pa.Table]:
    """The anchors of the pieces that may repeat, and the pieces; copies within the pack have no text."""
    data, offsets = words.text_bytes(rows.column("text"))
    at, count, anchors = _pieces(data, offsets, size)
    may = packs.among(anchors, shared)
    at, count, anchors = at[may], count[may], anchors[may]
    contents = words.rolling(words.byte_values(data), at, at + count + size - 1) if len(at) else anchors
    kept = np.zeros(len(at), bool)
    kept[np.unique(contents, return_index=True)[1]] = True  # the rows of a pack are in order, so each first copy
    sizes = np.where(kept, count + size - 1, 0)
    texts = words.string_array(data[suffixes.ranges(at, sizes)], np.concatenate([[0], np.cumsum(sizes)]), pa.binary())
    text = np.searchsorted(offsets, at, "right") - 1
    doc = rows.column("doc_id").take(pa.array(text))
    table = pa.table({"doc_id": doc, "at": at, "start": at - offsets[text], "count": count, "piece": texts})
    order = np.argsort(np.where(kept, anchors, np.uint64(0)), kind="stable")
    return np.where(kept, anchors, np.uint64(0))[order], table.take(pa.array(order))


def _repeated(owners: np.ndarray, pieces: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first byte and end of all places of the repeats among some pieces but the earliest."""
    pieces = pieces.append_column("owner", pa.array(owners)).sort_by([("doc_id", "ascending"), ("owner", "ascending"), ("at", "ascending")]).combine_chunks()
    owners, at, count = (pieces.column(x).to_numpy() for x in ("owner", "at", "count"))
    content = pieces.column("piece").combine_chunks().dictionary_encode().indices.to_numpy()
    copy = np.argsort(content, kind="stable")
    new = np.concatenate([[True], content[copy][1:] != content[copy][:-1]])[: len(copy)]
    number = np.empty(len(copy), int)
    number[copy] = np.arange(len(copy)) - np.maximum.accumulate(np.where(new, np.arange(len(copy)), 0))
    third = number > 1  # two copies show the repeat, and every later one goes like the second
    found = [(owners[third], at[third], (at + count + size - 1)[third])]

    some = pieces.filter(pa.array(~third))
    owners, at, count, content = owners[~third], at[~third], count[~third], content[~third]
    data, offsets = words.text_bytes(some.column("piece"))
    anchor = some.column("anchor").to_numpy()
    kinds = np.unique(np.stack([anchor.view(np.int64), content.astype(np.int64)], 1), axis=0)[:, 0].view(np.uint64)
    mixed = packs.among(anchor, kinds[1:][kinds[1:] == kinds[:-1]])  # elsewhere, all copies begin and end alike
    inner = np.where(mixed, count, 1)
    starts, piece = suffixes.ranges(offsets[:-1], inner), np.repeat(np.arange(len(at)), inner)
    prefix = words.rolling(words.byte_values(data), starts, starts + size)
    order = np.argsort(prefix, kind="stable")
    same = prefix[order][1:] == prefix[order][:-1]
    order = order[np.concatenate([[False], same])[: len(order)] | np.concatenate([same, [False]])[: len(order)]]  # no other suffix can be in a repeat
    for part in _cut(order, prefix[order], np.ones(len(order), int), ARRAY_SIZE):
        part = np.sort(part)  # pieces lie in the order of the corpus
        begin, own = starts[part], piece[part]
        sorted_, first, last, length = suffixes.maximal_repeats(data, begin, offsets[1:][own], begin == offsets[own], size)
        if len(first):
            places = sorted_[suffixes.ranges(first, last - first)]
            group = np.repeat(np.arange(len(first)), last - first)
            later = places != np.minimum.reduceat(places, np.cumsum(last - first) - (last - first))[group]
            places, lengths = places[later], length[group][later]
            own = own[places]
            begin = at[own] + begin[places] - offsets[own]
            found.append((owners[own], begin, begin + lengths))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def remove_repeated_strings(docs: DataFrame, size: int = 100, whole_characters: bool = False) -> DataFrame:
    """`docs` with the bytes of each text that no earlier string of `size` bytes or more covers.

    A string is earlier if it starts in a row with a smaller doc_id (null: the largest), or before in the
    same text; strings are judged on the texts as given. Rows of one doc_id have some fixed order. Adds
    kept (binary: the remaining bytes, which may cut a character), n_bytes, n_removed and n_spans
    (maximal removed runs); columns of these names in `docs` are replaced. Null and empty texts have
    no bytes. An empty table gives an empty result.

    With `whole_characters`, kept is text, without the characters that a cut has damaged. They go where the bytes
    are cut: a step of its own would need a second Python process beside each task.
    """
    bundles = packs.packed(docs)
    anchors = packs.shared_hashes(bundles, None, lambda rows, _: _pieces(*words.text_bytes(rows.column("text")), size)[2])
    count = 2 * packs.buckets(docs)

    def send(pack: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        hashes, pieces = _sent(rows, packs.hashes_of(got), size)
        pieces = pieces.append_column("anchor", pa.array(hashes))
        local = int(np.searchsorted(hashes, 1))
        edges = [local, *np.maximum(local, np.searchsorted(hashes, np.array([i * 2**64 // count for i in range(1, count)], np.uint64))), len(hashes)]
        parts = [(i, pieces.slice(a, b - a)) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
        parts += [((pack ^ pack >> 32) % count, pieces.slice(0, local))] * (local > 0)
        return pa.table({"bucket": pa.array([i for i, _ in parts], pa.int32()), "pack": pa.array([pack] * len(parts), pa.int64()), "message": pa.array([packs.to_bytes(x) for _, x in parts], pa.binary())})

    def answer(numbers: list[int], parts: list[bytes]) -> list[bytes]:
        tables = [packs.from_bytes(x) for x in parts]
        owners = np.repeat(np.array(numbers), [len(x) for x in tables])
        pieces = pa.concat_tables(tables).combine_chunks()
        copies = pieces.column("anchor").to_numpy() == 0
        at, ends = pieces.column("at").to_numpy(), pieces.column("at").to_numpy() + pieces.column("count").to_numpy() + size - 1
        found = [(owners[copies], at[copies], ends[copies])]
        anchor = pieces.column("anchor").to_numpy()
        order = np.argsort(anchor, kind="stable")[copies.sum() :]
        for part in _cut(order, anchor[order], (ends - at)[order], words.SLICE_BYTES):
            found.append(_repeated(owners[part], pieces.take(pa.array(part)), size))
        owner, begin, end = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(owner, kind="stable")
        spans = np.stack([begin, end], 1)[order].astype(np.int64)
        names, first = np.unique(owner[order], return_index=True)
        spans_of = dict(zip(names.tolist(), np.split(spans, first[1:]), strict=True)) if len(names) else {}
        return [spans_of.pop(x).tobytes() if x in spans_of else b"" for x in numbers]

    def without(_: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        data, offsets = words.text_bytes(rows.column("text"))
        spans = np.concatenate([np.zeros((0, 2), np.int64), *(np.frombuffer(x, np.int64).reshape(-1, 2) for x in got)])
        gone = words.covered(spans[:, 0], spans[:, 1], len(data))
        opens = gone & ~np.concatenate([[False], gone])[:-1]
        first = offsets[:-1][np.diff(offsets) > 0]
        opens[first] = gone[first]
        per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        removed = per_text(gone)
        kept = words.string_array(data[~gone], np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]), pa.binary())
        if whole_characters:
            kept = pa.array((x.as_py().decode(errors="ignore") for x in kept), pa.string())
        return packs.with_columns(rows, kept=kept, n_bytes=pa.array(np.diff(offsets)), n_removed=pa.array(removed), n_spans=pa.array(per_text(opens)))

    spans = packs.answered(packs.worked(bundles, anchors, send, "bucket int, pack long, message binary"), answer)
    return packs.worked(bundles, spans, without, packs.with_fields(docs.schema, kept=StringType() if whole_characters else BinaryType(), n_bytes=LongType(), n_removed=LongType(), n_spans=LongType()))
