"""Removal of word passages that occur more than once in a corpus.

Windows of a fixed number of words are compared by difference-cover anchors. Only the places whose
number modulo PERIOD is in COVER carry an anchor, a hash of `size` - PERIOD + 1 words. Each distance
modulo PERIOD is a difference of two members of COVER, so two equal windows share an anchor at some
common shift, wherever they start. Anchors that occur once rule out all windows they are alone in;
around the others, the match is extended to whole windows, which are then compared themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from hourwise.llm import packs, words

PERIOD = 21
#: Every number modulo 21 is a difference of two of these.
COVER = (0, 1, 4, 14, 16)


def _anchors(cut: words.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    length = size - PERIOD + 1
    starts = cut.window_starts(length)
    place = starts - cut.first[cut.text[starts]]
    starts = starts[np.isin(np.arange(PERIOD), COVER)[place % PERIOD]]
    return starts, cut.window_hashes(starts, length)


def _extended(cut: words.Words, size: int, repeated: np.ndarray) -> np.ndarray:
    """First words of all windows that hold a repeated anchor."""
    at, hashes = _anchors(cut, size)
    at = at[packs.among(hashes, repeated)]
    text = cut.text[at]
    starts, ends = np.maximum(at - PERIOD + 1, cut.first[text]), np.minimum(at, cut.first[text + 1] - size) + 1
    real = ends > starts
    return np.flatnonzero(words.covered(starts[real], ends[real], len(cut.starts)))


def _cut(rows: pa.Table) -> words.Words:
    return words.split_words(*words.text_bytes(rows.column("text")))


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """`docs` without each word that a repeated window of `size` words covers.

    A window repeats if the same words in the same order also start at any other place, in the same
    text or another one; all its places go, the first too. Windows are judged on the texts as given.
    `text` becomes the kept words with single spaces between them (a null text: an empty one), and
    n_words and n_removed are added; columns of these names in `docs` are replaced. Texts shorter than
    a window keep all words. An empty table gives an empty result.
    """
    if size <= PERIOD:
        raise ValueError(f"windows must have more than {PERIOD} words")
    bundles = packs.packed(docs)
    anchors = packs.shared_hashes(bundles, None, lambda rows, _: _anchors(_cut(rows), size)[1])

    def windows(rows: pa.Table, got: list[bytes]) -> np.ndarray:
        cut = _cut(rows)
        return cut.window_hashes(_extended(cut, size, packs.hashes_of(got)), size)

    repeated = packs.shared_hashes(bundles, anchors, windows)

    def without(_: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        cut, found = _cut(rows), packs.hashes_of(got)
        starts = cut.window_starts(size) if len(found) else np.zeros(0, int)
        starts = starts[packs.among(cut.window_hashes(starts, size), found)]
        gone = words.covered(starts, starts + size, len(cut.starts))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[cut.first])
        return packs.with_columns(rows, text=cut.joined(~gone), n_words=pa.array(np.diff(cut.first)), n_removed=pa.array(removed))

    return packs.worked(bundles, repeated, without, packs.with_fields(docs.schema, text=StringType(), n_words=LongType(), n_removed=LongType()))
