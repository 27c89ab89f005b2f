"""Byte-level byte-pair encoding of many texts at once, each distinct word encoded once per batch."""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import tiktoken

from hourwise.llm import suffixes, words

#: How byte-level tokenizers split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding in a tokenizer's JSON file, and the number of bytes of each id.

    Such files write bytes as characters: printable ones as they are, the others from U+0100 on.
    Added tokens are left out; `encode` cuts texts at them first.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"] for x in content["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    ranks = {bytes(byte[c] for c in text): rank for text, rank in content["model"]["vocab"].items() if text not in special}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(x) for x in ranks]
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


@cache
def added_tokens(path: str) -> tuple[re.Pattern[bytes], dict[bytes, int]]:
    """What finds the added tokens of a tokenizer's JSON file in a text, the longest first, and their ids."""
    with open(path, encoding="utf-8") as file:
        ids = {x["content"].encode(): x["id"] for x in json.load(file)["added_tokens"]}
    return re.compile(b"|".join(re.escape(x) for x in sorted(ids, key=len, reverse=True)) or rb"(?!)"), ids


def encode(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and each text's first one.

    An added token's string in a text becomes its id, and the text on each side is encoded on its own.
    """
    pattern, added = added_tokens(path)
    whole = data.tobytes()
    if not pattern.search(whole):
        return _encode(data, offsets, path)
    found = [(a + x.start(), a + x.end(), added[x[0]]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True) for x in pattern.finditer(whole[a:b])]
    starts, ends, numbers = np.array(found, np.int64).reshape(-1, 3).T
    plain = ~words.covered(starts, ends, len(data))
    kept = np.concatenate([[0], np.cumsum(plain)])
    # each text's parts, one more than it has added tokens
    before = np.searchsorted(starts, offsets)
    edges = np.insert(kept[offsets], np.searchsorted(offsets, starts, "right"), kept[starts])
    ids, first = _encode(data[plain], edges, path)
    part = np.arange(len(starts)) + np.searchsorted(offsets, starts, "right")
    return np.insert(ids, first[part], numbers), first[np.arange(len(offsets)) + before] + before


def _encode(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """`encode` for texts without added tokens.

    Texts are cut before each space that a non-blank follows, where no token can lie across. Bytes that
    can begin a blank outside ASCII don't count as non-blank.
    """
    encoding, sizes = load(path)
    after = np.concatenate([data[1:], [0]])[: len(data)]
    cut = (data == 32) & (after > 32) & (after != 0xC2) & ((after < 0xE1) | (after > 0xE3))
    filled = np.diff(offsets) > 0
    cut[offsets[1:][filled] - 1] = False
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    ends = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
    _, first, kind = np.unique(words.rolling(words.byte_values(data), starts, ends), return_index=True, return_inverse=True)
    # words that begin with a space can follow each other in one text; the others are encoded alone
    free = (data[starts[first]] == 32) & (ends[first] - starts[first] > 1) if len(first) else np.zeros(0, bool)
    free[free] = data[starts[first[free]] + 1] > 32
    order = np.concatenate([np.flatnonzero(free), np.flatnonzero(~free)])
    some = first[order]
    length = (ends - starts)[some]
    text = data[suffixes.ranges(starts[some], length)].tobytes()
    together = int(length[: free.sum()].sum())
    parts = [encoding.encode_to_numpy(text[:together].decode())] if together else []
    at = together
    for size in length[free.sum() :].tolist():
        parts.append(encoding.encode_to_numpy(text[at : at + size].decode()))
        at += size
    ids = np.concatenate([np.zeros(0, np.uint32), *parts])
    edges = np.searchsorted(np.cumsum(sizes[ids]), np.concatenate([[0], np.cumsum(length)]), "right")
    edges[0] = 0
    begin, count = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    begin[order], count[order] = edges[:-1], np.diff(edges)
    per_word = count[kind]
    total = np.concatenate([[0], np.cumsum(per_word)])
    return ids[suffixes.ranges(begin[kind], per_word)], total[np.searchsorted(starts, offsets)]
