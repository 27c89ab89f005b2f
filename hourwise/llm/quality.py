"""Quality rules for texts: fixed limits, and outliers among texts of one language and source."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hourwise.llm import packs, words
from hourwise.plans.warehouse import materialize

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct")
_HASH_BITS = 52


def _keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers that are equal where text and hash are."""
    return (text.astype(np.uint64) << _HASH_BITS) | (hashes >> np.uint64(64 - _HASH_BITS))


def _statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    cut = words.split_words(data, offsets)
    count = np.diff(cut.first)

    filled = offsets[:-1][count > 0]
    starts = np.union1d(filled, np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    ends = np.minimum(np.concatenate([starts[1:] - 1, [len(data)]])[: len(starts)], len(data))
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.where(np.concatenate([text[1:] != text[:-1], [True]])[: len(text)], offsets[text + 1] - (data[offsets[text + 1] - 1] == 10), ends)
    ends = np.maximum(ends, starts)
    worded = np.searchsorted(cut.starts, ends) > np.searchsorted(cut.starts, starts)
    lines = np.sort(_keys(text[worded], words.rolling(words.byte_values(data), starts[worded], ends[worded])))
    again = (lines[1:][lines[1:] == lines[:-1]] >> np.uint64(_HASH_BITS)).astype(int)

    windows = cut.window_starts(5)
    keys = _keys(cut.text[windows], cut.window_hashes(windows, 5))
    ordered = np.sort(keys)
    windows = windows[packs.among(keys, ordered[1:][ordered[1:] == ordered[:-1]])]
    repeated = words.covered(windows, windows + 5, len(cut.starts))
    own = np.sort(_keys(cut.text, cut.hashes))
    own = own[np.concatenate([[True], own[1:] != own[:-1]])[: len(own)]]

    solid = (data != 32) & ((data < 9) | (data > 13)) & ((data & 0xC0) != 0x80)
    return {
        "n_words": count,
        "word_chars": per_text(solid),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(again, minlength=len(count)),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(repeated)])[cut.first]),
        "n_upper": per_text((data >= 65) & (data <= 90)),
        "n_distinct": np.bincount((own >> np.uint64(_HASH_BITS)).astype(int), minlength=len(count)),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with the counts that the rules judge a text by, a column for each of COUNTS.

    A null text has counts of 0, like an empty one. Columns of these names in `docs` are replaced.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch):
                found = _statistics(*words.text_bytes(rows.column("text")))
                yield from packs.with_columns(pa.Table.from_batches([rows]), **{k: pa.array(found[k].astype(np.int64)) for k in COUNTS}).combine_chunks().to_batches()

    return docs.mapInArrow(count, packs.with_fields(docs.schema, **{k: LongType() for k in COUNTS}))


def _features() -> list[Column]:
    """What texts are compared by: shares of symbols, capitals and so on, steadied where a text is short."""
    chars, count = F.col("word_chars"), F.col("n_words")
    return [
        F.log((chars + 25) / (count + 5)),
        F.log(0.02 + F.col("n_symbols") / (chars + 1)),
        F.log(0.05 + F.col("n_upper") / (chars + 50)),
        F.log(0.1 + (F.col("n_distinct") + 2) / (count + 2)),
    ]


_SIZE = 4
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]

#: Differences of this size in a feature are never odd, however much alike the texts of a group are.
TOLERANCE = 0.15
#: Estimates rest on this share of a group's texts; a group with fewer texts is judged by a larger one.
SUPPORT, LEAST_TEXTS = 0.75, 100
STEPS = 4
#: The group of all texts.
ALL = "*"
#: More groups than this aren't broadcast.
BROADCAST_GROUPS = 50_000


def _distance(rows: str = "") -> Column:
    """The squared Mahalanobis distance of x0, x1, ... from `mean` by `inverse`."""
    off = [F.col(f"{rows}x{i}") - F.col("mean")[i] for i in range(_SIZE)]
    return sum(((1 if i == j else 2) * off[i] * off[j] * F.col("inverse")[k] for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0))


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means and inverted covariances from counts, sums and sums of products."""
    for batch in batches:
        sums = np.array(batch.column("sums").to_pylist(), float).reshape(-1, 1 + _SIZE + len(_PAIRS))
        count = sums[:, :1]
        mean = sums[:, 1 : 1 + _SIZE] / count
        spread = np.zeros((len(sums), _SIZE, _SIZE))
        for k, (i, j) in enumerate(_PAIRS):
            spread[:, i, j] = spread[:, j, i] = sums[:, 1 + _SIZE + k] / count[:, 0] - mean[:, i] * mean[:, j]
        inverse = np.linalg.inv(spread + TOLERANCE**2 * np.eye(_SIZE))
        fields = {"mean": mean, "inverse": np.stack([inverse[:, i, j] for i, j in _PAIRS], 1)}
        yield pa.RecordBatch.from_pydict({"group": batch.column("group")} | {k: pa.array(list(v), pa.list_(pa.float64())) for k, v in fields.items()})


def _estimates(rows: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(group, mean, inverse): the minimum covariance determinant estimates of each group.

    Starting from medians, each step takes the SUPPORT nearest texts of a group and estimates anew from them,
    which lowers the determinant every time. Groups are only summed over, never gathered; small(frame) is a frame
    with a row for each group, ready to be joined.
    """
    middle = rows.groupBy("group").agg(*(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(_SIZE)))
    apart = [F.abs(F.col(f"x{i}") - F.col(f"m{i}")) for i in range(_SIZE)]
    wide = rows.join(small(middle), "group").groupBy("group").agg(*(F.first(f"m{i}").alias(f"m{i}") for i in range(_SIZE)), *(F.percentile_approx(x, 0.5, 1000).alias(f"s{i}") for i, x in enumerate(apart)))
    scale = [1 / (F.pow(1.5 * F.col(f"s{i}"), 2) + TOLERANCE**2) for i in range(_SIZE)]
    found = materialize(wide.select("group", F.array(*(f"m{i}" for i in range(_SIZE))).alias("mean"), F.array(*(scale[i] if i == j else F.lit(0.0) for i, j in _PAIRS)).alias("inverse")))
    sums = [F.count("*").cast("double"), *(F.sum(f"x{i}") for i in range(_SIZE)), *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in _PAIRS)]
    for _ in range(STEPS):
        far = rows.join(small(found), "group").select("group", *(f"x{i}" for i in range(_SIZE)), _distance().alias("distance"))
        limit = far.groupBy("group").agg(F.percentile_approx("distance", SUPPORT, 1000).alias("limit"))
        near = far.join(small(limit), "group").where("distance <= limit")
        found = materialize(near.groupBy("group").agg(F.array(*sums).alias("sums")).mapInArrow(_invert, "group string, mean array<double>, inverse array<double>"))
    return found


def judge(counted: DataFrame, furthest: float = 7.0) -> DataFrame:
    """`counted` with base_failed, distance and kept.

    `counted` has lang, source and the COUNTS of `with_statistics`. base_failed: less than ten words, or over a
    fifth of the words in repeated windows of five. distance: the Mahalanobis distance from other texts of the same
    language and source; where these are few, from all texts of the language, and where those are few too, from all
    texts. Only a text without words has no distance. kept: neither failed nor further off than `furthest`.
    Null languages and sources are groups of their own. Columns of these three names in `counted` are replaced, all others stay.
    """
    part = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))
    features = [x.alias(f"x{i}") for i, x in enumerate(_features())]
    language, source = part("lang").alias("language"), F.concat_ws("\n", part("lang"), part("source")).alias("source")
    rows = materialize(counted.where("n_words > 0").select(language, source, *features))
    sizes = materialize(rows.groupBy("language", "source").agg(F.count("*").alias("n")))
    spoken = sizes.groupBy("language").agg(F.sum("n").alias("spoken"))
    group = F.when(F.col("n") >= LEAST_TEXTS, F.col("source")).when(F.col("spoken") >= LEAST_TEXTS, F.col("language")).otherwise(ALL)
    groups = materialize(sizes.join(spoken, "language").select("language", "source", group.alias("group")))
    few = groups.count() <= BROADCAST_GROUPS
    small = lambda frame: F.broadcast(frame) if few else frame
    around = groups.select("source", F.explode(F.array("source", "language", F.lit(ALL))).alias("group"))
    around = around.join(groups.select("group").distinct(), "group", "left_semi")
    placed = materialize(rows.join(small(around), "source").select("group", *(f"x{i}" for i in range(_SIZE))))
    found = groups.join(_estimates(placed, small), "group").select("source", "mean", "inverse")
    own = counted.select(F.struct("*").alias("row"), F.struct(*features, source.alias("source")).alias("own"))
    joined = own.join(small(found), F.col("own.source") == F.col("source"), "left")
    failed = F.expr("row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words")
    judged = joined.select("row", failed.alias("base_failed"), F.sqrt(_distance("own.")).alias("distance"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= furthest)
    others = [F.col(f"row.`{x}`") for x in counted.columns if x not in ("base_failed", "distance", "kept")]
    return judged.select(*others, "base_failed", "distance", kept.alias("kept"))
