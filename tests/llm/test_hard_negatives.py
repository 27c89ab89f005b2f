"""Hard negatives against all products of small made-up vectors."""

import math
import random

import pytest

from hourwise.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score long, cell string"


def brute(rows, anchors, positives, negatives, low, high):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for number, label, own in rows:
        if number not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, kind) for i, kind, v in rows if i != number and len(v) == len(own))
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and low * -score <= 100 * -x[0] <= high * -score][:negatives]
            found |= {(number, positive, rank, i, -score, -other) for rank, (other, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize(("block", "sample"), [(20_000, 4_000), (40, 60)])
def test_mined_negatives_equal_brute_force(spark, monkeypatch, block, sample):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = []
    for i in range(500):
        centre, length = draw.choice(centres), draw.choice([0.01, 0.5, 1, 1, 3])
        rows.append((i, draw.randint(0, 3), [length * (x + draw.gauss(0, 0.4)) for x in centre], 7, "own"))
    rows += [(1000 + i, i % 2, rows[3][2], 7, "copy") for i in range(30)]
    rows += [(2000, 1, None, 0, ""), (2001, None, rows[0][2], 0, ""), (2002, 1, [0.0] * 8, 0, ""), (2003, 1, [1.0, None] * 4, 0, ""), (2004, 1, [math.nan] * 8, 0, ""), (2005, 1, [], 0, ""), (None, 1, rows[0][2], 0, "")]
    rows += [(3000 + i, i % 2, [1.0 + i, 2.0], 0, "short") for i in range(9)]
    anchors = {x for x, *_ in rows if x is not None and x % 5 == 0}
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine(vectors, vectors.where("vec_id % 5 = 0"), 5, 10, 30, 90)
    assert {tuple(x) for x in found.collect()} == brute(rows, anchors, 5, 10, 30, 90)


def test_no_vectors_give_no_negatives(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(vectors, vectors).isEmpty()
