"""SentencePiece encoding and decoding in numpy, equal to the library's for byte-pair models.

A text is cut into words, each with the blank before it, as no piece goes on after a word's end. The distinct words of a
batch are encoded together: words of one length advance side by side, one character at a time. At each
place, all substrings that end there are looked up by hash among the sorted hashes of the pieces. Of those found, the one
counts that merging would really leave there, which the piece before it decides; it is stored with the way back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from hourwise.llm import packs, suffixes, words

BLANK = "▁"
_BASE = 0xA24BAED4963EE407
_INVERSE = pow(_BASE, -1, 2**64)
_NEVER = np.int64(1) << 40
_JUMP = np.uint64(44)

#: A task keeps the ids of about so many words for its next batches.
KNOWN_WORDS = 400_000


def _values(codes: np.ndarray) -> np.ndarray:
    return words.mixed(codes.astype(np.uint64) + np.uint64(0x51ED27))


class Pieces:
    """The pieces of a model file as arrays.

    rank: the order in which pieces are merged (-1: a single character); left and right: the two pieces that were
    merged into one.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(count)]
        own = [i for i in range(count) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) or BLANK * 2 in names[i])]
        order = {names[i]: (-self.library.get_score(i), i) for i in own}
        self.byte = np.array([self.library.piece_to_id(f"<0x{i:02X}>") for i in range(256)], np.int32)
        self.rank, self.left, self.right = np.full(count, _NEVER), np.zeros(count, np.int32), np.zeros(count, np.int32)
        self.size, self.hash = np.zeros(count, np.int64), np.zeros(count, np.uint64)
        made = []
        for i in own:
            pair = self._merged(names[i], order)
            if len(names[i]) == 1 or pair:
                made.append(i)
                self.rank[i] = -1 if len(names[i]) == 1 else int(order[names[i]][0])
                self.left[i], self.right[i] = pair or (0, 0)
            codes = np.array([ord(x) for x in names[i]])
            self.size[i] = len(codes)
            self.hash[i] = (_values(codes) * words.powers(_BASE, len(codes))).sum(dtype=np.uint64)
        self.longest = int(self.size.max())
        self.known, self.known_ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.known_begin, self.known_count = np.zeros(0, int), np.zeros(0, int)
        ids = np.array(made, np.int32)
        ids = ids[np.argsort(self.hash[ids])]
        self.keys, self.ids = np.concatenate([self.hash[ids], [np.uint64(0)]]), np.concatenate([ids, [-1]]).astype(np.int32)
        self.jump = np.searchsorted(self.keys[:-1] >> _JUMP, np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
        self.filled = np.bincount((self.keys[:-1] >> _JUMP).astype(int), minlength=1 << 20) > 0
        self.reach = int(np.bincount((self.keys[:-1] >> _JUMP).astype(int)).max())
        text = [bytes([int(x[3:5], 16)]) if self.library.is_byte(i) else b"" if self.library.is_control(i) else x.replace(BLANK, " ").encode() for i, x in enumerate(names)]
        self.text_end = np.cumsum([len(x) for x in text])
        self.text_size = np.diff(self.text_end, prepend=0)
        self.text = np.frombuffer(b"".join(text), np.uint8)

    @staticmethod
    def _merged(name: str, order: dict[str, tuple[float, int]]) -> tuple[int, int] | None:
        """The last two pieces that merging makes of a piece's own characters; None if it isn't reached."""
        parts = list(name)
        while len(parts) > 2:
            pairs = [(order[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in order]
            if not pairs:
                return None
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (order[parts[0]][1], order[parts[1]][1]) if len(parts) == 2 and all(x in order for x in parts) else None

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(hashes.shape, -1, np.int32)
        top = hashes >> _JUMP
        some = np.flatnonzero(self.filled[top])  # few hashes get this far
        wanted, at = hashes.ravel()[some], self.jump[top.ravel()[some]]
        piece = np.where(self.keys[at] == wanted, self.ids[at], -1)
        for i in range(1, self.reach):
            near = np.minimum(at + i, len(self.ids) - 1)
            piece = np.where(self.keys[near] == wanted, self.ids[near], piece)
        found.ravel()[some] = piece
        return found

    def stand(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces a and b side by side, for each pair.

        Goes back through the merges that made the two, the latest first. Whatever stood side by side then would
        have merged across the border if that came before the merge that followed.
        """
        stands = np.ones(len(a), bool)
        at, until, tie = np.arange(len(a)), np.full(len(a), _NEVER), np.zeros(len(a), bool)
        power = words.powers(_BASE, self.longest + 1)
        while len(at):
            across = self.find(self.hash[a] + self.hash[b] * power[self.size[a]])
            rank = np.where(across >= 0, self.rank[across], _NEVER)
            merged = (rank < until) | ((rank == until) & tie)
            stands[at[merged]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~merged & ((rank_a >= 0) | (rank_b >= 0))
            first = (rank_a > rank_b)[go]
            a, b, at = a[go], b[go], at[go]
            until, tie = np.maximum(rank_a, rank_b)[go], ~first
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return stands

    def encode_words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of one length (rows of character codes) in a row, and how many each has."""
        count, length = codes.shape
        sums = np.zeros((count, length + 1), np.uint64)
        np.cumsum(_values(codes) * words.powers(_BASE, length), axis=1, out=sums[:, 1:])
        back_power = words.powers(_INVERSE, length + 1)
        last, back = np.full((count, length + 1), -1, np.int32), np.ones((count, length + 1), np.int32)
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)  # the longest substring first
            found = self.find((sums[:, end, None] - sums[:, starts]) * back_power[starts])
            row, column = np.nonzero(found >= 0)
            piece, before = found[row, column], last[row, starts[column]]
            free = (starts[column] == 0) | (before < 0)
            at = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])[: len(row)])
            while len(at):  # each word's longest piece, then the next one where that doesn't stand
                good = free[at]
                good[~good] = self.stand(before[at[~good]], piece[at[~good]])
                right = at[good]
                last[row[right], end] = piece[right]
                back[row[right], end] = end - starts[column[right]]
                at = at[~good] + 1
                at = at[at < len(row)]
                at = at[row[at] == row[at - 1]]
        marks, place, rows = np.zeros((count, length + 1), bool), np.full(count, length), np.arange(count)
        while len(rows):
            marks[rows, place] = True
            place = place - back[rows, place]
            rows, place = rows[place > 0], place[place > 0]
        ids, per_word = last[marks], marks.sum(1)
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # their bytes stand for them
            row, end = np.nonzero(marks)
            spelt = [self.byte[list(chr(x).encode())] for x in codes[row[unknown], end[unknown] - 1].tolist()]
            extra = np.array([len(x) for x in spelt])
            per_word = per_word + np.bincount(row[unknown], extra - 1, count).astype(int)
            sizes = np.ones(len(ids), int)
            sizes[unknown] = extra
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = np.concatenate(spelt)
        return ids, per_word

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's first one; texts hold spaces for blanks."""
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        before = np.concatenate([[0], data[:-1]])[: len(data)]
        before[offsets[:-1][filled]] = 0
        starts = np.flatnonzero((data == 32) & (before != 32))
        ends = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
        names, first, kind = np.unique(words.rolling(words.byte_values(data), starts, ends), return_index=True, return_inverse=True)
        seen = packs.among(names, self.known)
        at = np.searchsorted(self.known, names[seen])
        ids, counts = self._encode_distinct(data, starts[first[~seen]], (ends - starts)[first[~seen]])
        begin, count = np.zeros(len(names), int), np.zeros(len(names), int)
        begin[seen], count[seen] = self.known_begin[at], self.known_count[at]
        begin[~seen], count[~seen] = len(self.known_ids) + np.cumsum(counts) - counts, counts
        pool = np.concatenate([self.known_ids, ids])
        if len(self.known) < KNOWN_WORDS:
            merged = np.concatenate([self.known, names[~seen]])
            order = np.argsort(merged)
            self.known, self.known_ids = merged[order], pool
            self.known_begin = np.concatenate([self.known_begin, begin[~seen]])[order]
            self.known_count = np.concatenate([self.known_count, count[~seen]])[order]
        per_word = count[kind]
        total = np.concatenate([[0], np.cumsum(per_word)])
        return pool[suffixes.ranges(begin[kind], per_word)], total[np.searchsorted(starts, offsets)]

    def _encode_distinct(self, data: np.ndarray, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at data[low:low + size] in a row, and how many each has."""
        text = np.frombuffer(data[suffixes.ranges(low, size)].tobytes().decode().replace(" ", BLANK).encode("utf-32-le"), np.uint32)
        chars = np.diff(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.stack([low, low + size], 1)], axis=1).ravel()
        at = np.cumsum(chars) - chars
        blanks = (chars > 1) & (text[np.minimum(at + 1, max(len(text) - 1, 0))] == ord(BLANK)) if len(chars) else np.zeros(0, bool)
        parts, order, counts = [np.zeros(0, np.int32)], [np.zeros(0, int)], [np.zeros(0, int)]
        for length in np.unique(chars[~blanks]).tolist():
            own = np.flatnonzero((chars == length) & ~blanks)
            for some in np.array_split(own, -(-len(own) * length // 200_000)):
                ids, count = self.encode_words(text[at[some][:, None] + np.arange(length)])
                parts.append(ids)
                order.append(some)
                counts.append(count)
        for i in np.flatnonzero(blanks).tolist():  # pieces of several blanks don't follow the order of merges
            ids = self.library.encode(text[at[i] + 1 : at[i] + chars[i]].tobytes().decode("utf-32-le"))
            parts.append(np.array(ids, np.int32))
            order.append(np.array([i]))
            counts.append(np.array([len(ids)]))
        order, counts, ids = np.concatenate(order), np.concatenate(counts), np.concatenate(parts)
        begin, count = np.zeros(len(order), int), np.zeros(len(order), int)
        begin[order], count[order] = np.cumsum(counts) - counts, counts
        return ids[suffixes.ranges(begin, count)], count

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in a row and their offsets."""
        size = self.text_size[ids]
        data = self.text[suffixes.ranges(self.text_end[ids] - size, size)]
        offsets = np.concatenate([[0], np.cumsum(size)])[first]
        lead = offsets[:-1][np.diff(offsets) > 0]
        lead = lead[data[lead] == 32]  # the blank that encoding put there
        return np.delete(data, lead), offsets - np.searchsorted(lead, offsets)


@cache
def load(path: str) -> Pieces:
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """`docs` with ids in place of text: the pieces of each text (null: none) by the model file.

    The sign that models use for blanks counts as a space in a text. A column ids in `docs` is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch):
                ids, first = load(model).encode(*words.text_bytes(pc.replace_substring(rows.column("text"), BLANK, " ")))
                found = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                yield from packs.with_columns(pa.Table.from_batches([rows]).drop(["text"]), ids=found).combine_chunks().to_batches()

    kept = docs.drop("text").schema
    return docs.mapInArrow(encode, packs.with_fields(kept, ids=ArrayType(IntegerType())))


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """`encoded` with text in place of ids; null ids give an empty text. A column text is replaced."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            data, offsets = load(model).decode(ids.flatten().to_numpy(zero_copy_only=False), first)
            yield from packs.with_columns(pa.Table.from_batches([batch]).drop(["ids"]), text=words.string_array(data, offsets)).combine_chunks().to_batches()

    return encoded.mapInArrow(decode, packs.with_fields(encoded.drop("ids").schema, text=StringType()))
