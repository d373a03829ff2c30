"""Tests for connected components, PageRank and Markov attribution against in-memory reference results."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from shoplake.operators.graph import connected_components
from shoplake.operators.hot_keys import HOT_KEY_ROWS_CONF
from shoplake.operators.markov import removal_effects
from shoplake.reports.attribution import referrer_removal_effect
from shoplake.reports.products import product_navigation_rank
from tests.support import assert_same_rows, select


def get_sequences_by_key(
    raw_dir: str, key: str, columns: str, condition: str = "true"
) -> list[list[tuple]]:
    sql = f"SELECT {key}, event_time, event_id, {columns} FROM timed_events WHERE {key} IS NOT NULL AND {condition}"
    rows = sorted(select(raw_dir, sql), key=lambda row: row[:3])
    return [
        [row[3:] for row in group] for _, group in groupby(rows, key=lambda row: row[0])
    ]


def compute_absorption_probability(
    goal_state, start_state, transition_counts: Counter, removed_state=None
) -> float:
    state_index = {
        state: index
        for index, state in enumerate(
            {state for transition in transition_counts for state in transition}
            | {goal_state}
        )
    }
    count_matrix = np.zeros((len(state_index), len(state_index)))
    for (source, target), count in transition_counts.items():
        count_matrix[state_index[source], state_index[target]] = count * (
            source != removed_state
        )
    transition_matrix = count_matrix / np.maximum(
        count_matrix.sum(axis=1, keepdims=True), 1
    )
    return float(
        np.linalg.inv(np.eye(len(state_index)) - transition_matrix)[
            state_index[start_state], state_index[goal_state]
        ]
    )


def test_navigation_rank(spark, raw_dir):
    spark.conf.set(HOT_KEY_ROWS_CONF, 5)
    sessions = get_sequences_by_key(
        raw_dir, "session_id", "product_id", "product_id IS NOT NULL"
    )
    weights = Counter(
        (a, b) for session in sessions for (a,), (b,) in pairwise(session) if a != b
    )
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = {*out_weights, *in_weights}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if node not in out_weights)
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_same_rows(
        product_navigation_rank(spark, raw_dir),
        [(node, scores[node], in_weights[node]) for node in nodes],
    )


def test_referrer_removal_effect(spark, raw_dir):
    spark.conf.set(HOT_KEY_ROWS_CONF, 5)
    start, conversion, no_conversion = range(3)
    journeys = []
    for events in get_sequences_by_key(raw_dir, "user_id", "event_type, referrer"):
        referrers = []
        for position, (event_type, referrer) in enumerate(events, 1):
            referrers += [] if referrer is None else [referrer]
            if event_type == "purchase" or position == len(events):
                end = conversion if event_type == "purchase" else no_conversion
                journeys.append([start, *(name for name, _ in groupby(referrers)), end])
                referrers = []
    transition_counts = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    journey_counts = Counter(
        referrer for journey in journeys for referrer in set(journey[1:-1])
    )
    expected = [
        (
            referrer,
            count,
            compute_absorption_probability(conversion, start, transition_counts),
            compute_absorption_probability(
                conversion, start, transition_counts, referrer
            ),
        )
        for referrer, count in journey_counts.items()
    ]
    assert_same_rows(referrer_removal_effect(spark, raw_dir), expected)


def test_removal_effects_are_exact_when_chain_exceeds_core_state_limit(spark):
    rng = random.Random(3)
    states = ["a", "b", "c"] * 20 + [f"rare{index}" for index in range(20)]
    journeys = [
        ["start", *rng.choices(states, k=3), rng.choice(["goal", "lost"])]
        for _ in range(30)
    ]
    transition_counts = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    transitions_df = spark.createDataFrame(
        [(*transition, count) for transition, count in transition_counts.items()],
        ["source", "target", "count"],
    )
    expected = [
        (
            state,
            compute_absorption_probability("goal", "start", transition_counts),
            compute_absorption_probability("goal", "start", transition_counts, state),
        )
        for state in {source for source, _ in transition_counts} - {"start"}
    ]
    assert_same_rows(
        removal_effects(transitions_df, "start", "goal", core_states=8), expected
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_on_long_path_star_and_cycle(spark, shuffled):
    path_nodes = list(range(100, 400))
    if shuffled:
        random.Random(5).shuffle(path_nodes)
    edges = [
        *pairwise(path_nodes),
        *((50, leaf) for leaf in range(10, 50)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
    ]
    expected = [
        *((node, 100) for node in range(101, 400)),
        *((node, 10) for node in range(11, 51)),
        (2, 1),
        (3, 1),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, ["a", "b"])), expected
    )
