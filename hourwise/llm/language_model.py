"""A log-bilinear language model that a corpus trains and that scores the texts of the same corpus.

The model predicts the unit of a word from the units of the words before it. The most frequent words are units of
their own, and the more words a corpus has, the more of them; the rest share CLASSES units by their last letters, and
within such a unit a word is as likely as its count. Training runs in rounds: in each, several tasks take
steps of noise-contrastive estimation over their share of the texts, and the mean of what they learnt goes into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from hourwise.llm import log_bilinear, packs, words
from hourwise.plans.warehouse import materialize

CLASSES = 128
#: Training goes over all texts once in so many rounds; small corpora are read again until each round has FEWEST tokens.
ROUNDS, FEWEST = 5, 2_000_000
RATE = 0.1
#: Numbers of a unit's profile, by which like units are grouped.
PROFILE = 12
#: Arrays travel in blocks of so many numbers.
BLOCK = 1 << 18


def own_words(tokens: int) -> int:
    """How many words get vectors of their own: 6,300 for ten million tokens, 40,000 for a billion."""
    return int(10 * tokens**0.4)


def learners(tokens: int) -> int:
    """How many tasks learn at once; all their models together stay small beside the texts."""
    return 1 + int(tokens**0.5 / 400)


#: A word's number: a 64-bit hash whose low bits hold its class.
_CLASS = np.uint64(CLASSES - 1)
_END = np.uint64(0x5A5A5A5A5A5A5A00)
_SENT = np.dtype([("word", "<u8"), ("count", "<i8")])

#: A pack's number, the units before each place of its training texts, and the units there.
Lesson = tuple[int, np.ndarray, np.ndarray]


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words, with an end after each text, and each text's first token."""
    cut = words.split_words(*words.text_bytes(rows.column("text")), fold_case=True)
    tail = np.maximum(cut.ends - 3, cut.starts)
    kind = words.rolling(words.byte_values(cut.data | 32), tail, cut.ends) if len(cut.ends) else cut.hashes
    numbers = (cut.hashes & ~_CLASS) | (kind & _CLASS)
    first = cut.first + np.arange(len(cut.first))
    tokens = np.full(first[-1], _END)
    tokens[np.delete(np.arange(first[-1]), first[1:] - 1)] = numbers
    return tokens, first


def _count(number: int, rows: pa.Table, _: list[bytes], buckets: int) -> pa.Table:
    tokens, first = _tokens(rows)
    known = np.unique(tokens)
    learnt = tokens[np.repeat(~rows.column("held_out").to_numpy().astype(bool), np.diff(first))]
    found, counts = np.unique(learnt, return_counts=True)
    sent = np.zeros(len(known), _SENT)
    sent["word"] = known
    sent["count"][np.searchsorted(known, found)] = counts
    return packs.parted(number, known, sent, buckets)


def _answer(table: pa.Table, buckets: int) -> pa.Table:
    """For each part its first word and the corpus counts of its words; under no pack, a bucket's statistics."""
    numbers = table.column("pack").to_pylist()
    parts = [np.frombuffer(x.as_buffer(), _SENT) for x in table.column("message")]
    merged = np.concatenate(parts)
    known, at = np.unique(merged["word"], return_inverse=True)
    totals = np.bincount(at, merged["count"], len(known)).astype(np.int64)
    answers = [x["word"][:1].tobytes() + y.tobytes() for x, y in zip(parts, np.split(totals[at], np.cumsum([len(x) for x in parts])[:-1]), strict=True)]
    kind = (known & _CLASS).astype(int)
    top = np.argsort(-totals, kind="stable")[: 64 + 4 * own_words(int(totals.sum()) * buckets) // buckets]  # far more than a bucket's part
    best = np.zeros(len(top), _SENT)
    best["word"], best["count"] = known[top], totals[top]
    per_class = np.stack([np.bincount(kind, totals, CLASSES), np.bincount(kind, totals > 0, CLASSES)]).astype(np.int64)
    return pa.table({"pack": pa.array([*numbers, None, None], pa.int64()), "message": pa.array([*answers, b"c" + per_class.tobytes(), b"w" + best.tobytes()], pa.binary())})


def _statistics(answers: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words with their counts, sorted by word; tokens and distinct words of each class."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_class = np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            for message in batch.column("message").to_pylist():
                if message[:1] == b"c":
                    per_class += np.frombuffer(message[1:], np.int64).reshape(2, -1)
                    continue
                best = np.frombuffer(message[1:], _SENT)
                yield pa.RecordBatch.from_pydict({"class": pa.nulls(len(best), pa.int64()), "word": np.ascontiguousarray(best["word"]).view(np.int64), "tokens": best["count"], "types": np.ones(len(best), np.int64)})
        yield pa.RecordBatch.from_pydict({"class": pa.array(range(CLASSES), pa.int64()), "word": pa.nulls(CLASSES, pa.int64()), "tokens": per_class[0], "types": per_class[1]})

    found = answers.where("pack is null").mapInArrow(rows, "class long, word long, tokens long, types long")
    classes = np.zeros((2, CLASSES), np.int64)
    for x in found.where("class is not null").groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).collect():
        classes[:, x["class"]] = x.tokens, x.types
    top = found.where("word is not null and tokens > 0").orderBy(F.desc("tokens"), "word").limit(own_words(int(classes[0].sum()))).select("word", "tokens").toArrow()
    best = np.zeros(len(top), _SENT)
    best["word"], best["count"] = top.column("word").to_numpy().view(np.uint64), top.column("tokens").to_numpy()
    return np.sort(best, order="word"), classes[0], classes[1]


def _units(tokens: np.ndarray, top: np.ndarray) -> np.ndarray:
    unit = len(top) + (tokens & _CLASS).astype(int)
    at = np.searchsorted(top, tokens)
    frequent = packs.among(tokens, top)
    unit[frequent] = at[frequent]
    return unit


def _lessons(bundles: DataFrame, top: np.ndarray) -> DataFrame:
    """(pack, units, lengths): the units of all training texts, and how many each text has."""

    def lesson(pack: int, rows: pa.Table, _: list[bytes]) -> pa.Table:
        tokens, first = _tokens(rows.filter(pc.invert(rows.column("held_out"))))
        return pa.table({"pack": pa.array([pack], pa.int64()), "units": pa.array([_units(tokens, top).astype(np.uint32).tobytes()], pa.binary()), "lengths": pa.array([np.diff(first).tobytes()], pa.binary())})

    return materialize(packs.worked(bundles, None, lesson, "pack long, units binary, lengths binary"))


def _averaged(lessons: DataFrame, tasks: int, end: int, work: Callable[[Iterator[Lesson]], tuple[int, np.ndarray]]) -> np.ndarray | None:
    """The mean of the arrays that `tasks` tasks make of their lessons, weighted by the tokens that each has seen.

    work gives its number of tokens and its array. Without any token the mean is None.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[Lesson]:
        for batch in batches:
            for pack, units, lengths in zip(*(batch.column(x).to_pylist() for x in ("pack", "units", "lengths")), strict=True):
                if units:
                    units = np.frombuffer(units, np.uint32).astype(int)
                    yield pack, log_bilinear.contexts(units, np.cumsum([0, *np.frombuffer(lengths, np.int64)]), end), units

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, values = work(each(batches))
        for block, at in enumerate(range(0, len(values), BLOCK) if seen else ()):
            part = values[at : at + BLOCK].astype(np.float32).tobytes()
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "seen": pa.array([seen], pa.int64()), "numbers": pa.array([part], pa.binary())})

    def mean(table: pa.Table) -> pa.Table:
        seen = table.column("seen").to_numpy()
        total = sum(np.frombuffer(x.as_buffer(), np.float32) * np.float32(n / seen.sum()) for n, x in zip(seen, table.column("numbers"), strict=True))
        return pa.table({"block": table.column("block")[:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    sent = lessons.coalesce(tasks).mapInArrow(run, "block int, seen long, numbers binary")
    blocks = sorted(sent.groupBy("block").applyInArrow(mean, "block int, numbers binary").collect())
    return np.concatenate([np.frombuffer(x.numbers, np.float32) for x in blocks]) if blocks else None


def _train(lessons: DataFrame, share: np.ndarray, tokens: int, end: int) -> tuple[log_bilinear.Model, np.ndarray]:
    """A model of the lessons, and the number it gives to each unit; share is how frequent units are."""
    tasks, count = learners(tokens), len(share)
    hints = np.random.default_rng(11).normal(size=(PROFILE, count))

    def profile(given: Iterator[Lesson]) -> tuple[int, np.ndarray]:
        """For each unit the sums of random numbers that stand for its neighbours."""
        seen, sums = 0, np.zeros((2 * PROFILE, count))
        for _, context, units in given:
            seen += len(units)
            for i, hint in enumerate(hints):
                sums[2 * i] += np.bincount(units, hint[context[0]], count)
                sums[2 * i + 1] += np.bincount(context[0], hint[units], count)
        return seen, sums.ravel() / max(seen, 1)

    profiles = _averaged(lessons, tasks, end, profile)
    profiles = np.zeros((2 * PROFILE, count)) if profiles is None else profiles.reshape(-1, count)
    groups = log_bilinear.grouped(profiles.T / np.sqrt(share * (share + 20 / max(tokens, 20)))[:, None])
    number = np.empty(count, int)
    number[np.concatenate(groups)] = np.arange(count)
    bounds, share = np.cumsum([0, *map(len, groups)]), share[np.concatenate(groups)]
    model = log_bilinear.Model(bounds, share)
    part = min(1.0, max(1 / ROUNDS, FEWEST / max(tokens, 1)))
    for turn in range(ROUNDS):
        state = model.state

        def learn(given: Iterator[Lesson], state: np.ndarray = state, turn: int = turn) -> tuple[int, np.ndarray]:
            seen, own = 0, log_bilinear.Model(bounds, share, state)
            for pack, context, units in given:
                seen += len(units)
                order = np.random.default_rng([turn, pack]).permutation(len(units))
                own.learn(number[context[:, order]], number[units[order]], RATE)
            return seen, own.state

        place = F.pmod(F.xxhash64("pack"), F.lit(1 << 20)) / (1 << 20) - turn / ROUNDS
        learnt = _averaged(lessons.where(place - F.floor(place) < part), tasks, end, learn)
        if learnt is not None:
            model = log_bilinear.Model(bounds, share, learnt)
    return model, number


def score_texts(docs: DataFrame) -> DataFrame:
    """`docs` with the log10 probability of each text, from a model of the texts with held_out false.

    `docs` has text, doc_id and a boolean held_out (null: false). A text's tokens are its words with A-Z in lower
    case and one end; a null text has only the end. Adds n_tokens, n_known (those that occur in training
    texts), train_tokens (all tokens of training texts), base_score (each token by its smoothed count alone)
    and score (the model); columns of these names in `docs` are replaced.
    """
    bundles = packs.packed(docs.withColumn("held_out", F.coalesce("held_out", F.lit(False))))
    count = 2 * packs.buckets(docs)
    sent = packs.worked(bundles, None, lambda *x: _count(*x, count), "bucket int, pack long, message binary")
    answers = materialize(sent.groupBy("bucket").applyInArrow(lambda x: _answer(x, count), "pack long, message binary"))
    best, class_tokens, class_types = _statistics(answers)
    top = best["word"]
    all_tokens, all_types = int(class_tokens.sum()), int(class_types.sum())
    kind = (top & _CLASS).astype(int)
    rare_tokens = class_tokens - np.bincount(kind, best["count"], CLASSES)
    rare_types = class_types - np.bincount(kind, minlength=CLASSES)
    end = int(_units(np.array([_END]), top)[0])
    unit_tokens = np.concatenate([best["count"], rare_tokens]) + 0.5
    model, number = _train(_lessons(bundles, top), unit_tokens / unit_tokens.sum(), all_tokens, end)

    def score(_: int, rows: pa.Table, got: list[bytes]) -> pa.Table:
        tokens, first = _tokens(rows)
        known = np.unique(tokens)
        parts = sorted((int.from_bytes(memoryview(x)[:8], "little"), np.frombuffer(x, np.int64)[1:]) for x in got)
        at = np.searchsorted(known, tokens)
        counts = np.concatenate([x for _, x in parts])
        plain = np.log10((counts + 0.5) / (all_tokens + 0.5 * (all_types + 1)))
        inner = np.log10((counts + 0.5) / (rare_tokens + 0.5 * (rare_types + 1))[(known & _CLASS).astype(int)])
        inner[packs.among(known, top)] = 0
        unit = _units(tokens, top)
        likely = model.log_probabilities(number[log_bilinear.contexts(unit, first, end)], number[unit])
        per_text = lambda x: np.add.reduceat(x, first[:-1]) if len(first) > 1 else x
        fields = {"n_tokens": np.diff(first), "n_known": per_text((counts > 0)[at].astype(np.int64)), "train_tokens": np.full(len(rows), all_tokens)}
        fields |= {"base_score": per_text(plain[at]), "score": per_text(inner[at] + likely)}
        return packs.with_columns(rows, **{k: pa.array(v) for k, v in fields.items()})

    kinds = {"n_tokens": LongType(), "n_known": LongType(), "train_tokens": LongType(), "base_score": DoubleType(), "score": DoubleType()}
    schema = packs.with_fields(docs.schema, **kinds)
    return packs.worked(bundles, answers.where("pack is not null"), score, schema)
