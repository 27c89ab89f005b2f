"""The log-bilinear model: probabilities, contexts and what it learns from the order of units."""

import pickle

import numpy as np

from hourwise.llm import log_bilinear

BOUNDS = np.array([0, 3, 7, 12])


def _model():
    return log_bilinear.Model(BOUNDS, np.full(12, 1 / 12))


def test_contexts_stop_at_the_start_of_a_text():
    found = log_bilinear.contexts(np.array([1, 2, 3, 9, 4, 9]), np.array([0, 4, 6]), 9)
    assert found.T.tolist() == [[9, 9, 9], [1, 9, 9], [2, 1, 9], [3, 2, 1], [9, 9, 9], [4, 9, 9]]


def test_probabilities_of_all_units_sum_to_one_after_training():
    draw = np.random.default_rng(3)
    model = _model()
    model.learn(draw.integers(0, 12, (3, 5000)), draw.integers(0, 12, 5000), 0.1)
    context = np.repeat(draw.integers(0, 12, (3, 1)), 12, 1)
    assert abs((10 ** model.log_probabilities(context, np.arange(12))).sum() - 1) < 1e-5


def test_the_order_of_units_is_learnt_from_more_than_the_last_one():
    # made-up rule: a unit is the one two places before it, plus one
    units = np.zeros(30_000, int)
    draw = np.random.default_rng(4)
    for i in range(2, len(units)):
        units[i] = (units[i - 2] + 1) % 12 if draw.random() < 0.9 else draw.integers(12)
    context = log_bilinear.contexts(units, np.array([0, len(units)]), 0)
    model = _model()
    for _ in range(5):
        model.learn(context[:, :25_000], units[:25_000], 0.1)
    assert model.log_probabilities(context[:, 25_000:], units[25_000:]).mean() > 0.6 * np.log10(1 / 12)
    again = pickle.loads(pickle.dumps(model))
    assert np.array_equal(again.log_probabilities(context, units), model.log_probabilities(context, units))


def test_groups_hold_units_of_like_profiles():
    profiles = np.repeat(np.array([[0.0, 0.0], [9.0, 0.0], [0.0, 5.0], [9.0, 5.0]]), 4, 0)
    assert sorted(sorted(x.tolist()) for x in log_bilinear.grouped(profiles)) == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11], [12, 13, 14, 15]]
