"""Absorbing Markov chains: the probability of reaching a goal state, overall and with one state removed.

All results derive from the fundamental matrix ``N``, where ``N[i, j]`` is the expected number of visits to ``j`` on
a walk from ``i``. A walk from the start visits ``s`` with probability ``N[start, s] / N[s, s]``, and from there
reaches the goal with probability ``N[s, goal]``.

A chain may have any number of states. Spark eliminates sparsely connected states in batches until a core of bounded
size remains. The core is inverted as a dense matrix, and the entries for the eliminated states are recovered by
back substitution (the selected inversion of Takahashi, Fagan and Chen, 1973). No approximation is used.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from shoplake.functions.measures import coalesce_zero
from shoplake.functions.rows import record
from shoplake.operators.joins import lookup, union_all
from shoplake.scratch import materialize

CORE_STATES = 1_000

_EDGE_KEY = ["source", "target"]


def removal_effects(
    transition_counts: DataFrame, start: str, goal: str, core_states: int = CORE_STATES
) -> DataFrame:
    """Compute ``base_probability`` and ``probability_without`` for each transient ``state`` other than ``start``.

    ``transition_counts`` has the ``count`` of each transition from ``source`` to ``target``. States with no outgoing
    transitions are absorbing.
    """
    transition_counts = materialize(transition_counts)
    totals = transition_counts.groupBy("source").agg(F.sum("count").alias("total"))
    states = totals.select(col("source").alias("state"))
    probabilities = lookup(transition_counts, totals, "source", "inner").select(
        *_EDGE_KEY, (col("count") / col("total")).alias("chance")
    )

    # Only N[target, source] is computed for each transition, so add zero-probability ones for the entries needed here.
    state = col("state")
    start_state = lit(start)
    goal_state = lit(goal)
    required_edges = {
        "from_start": (state, start_state),
        "returns": (state, state),
        "to_goal": (goal_state, state),
    }
    edge_structs = array(
        *(
            record(source=source, target=target, name=name)
            for name, (source, target) in required_edges.items()
        )
    )
    required_entries = states.select("state", inline(edge_structs))
    transitions = _sum_by_edge(
        union_all(
            [
                probabilities,
                required_entries.select(*_EDGE_KEY, lit(0.0).alias("chance")),
            ]
        ),
        "chance",
    )
    visits = _reverse_visits(materialize(transitions), core_states)

    base_probability = (
        visits.filter((col("source") == goal) & (col("target") == start))
        .select("visits")
        .scalar()
    )
    state_visits = (
        required_entries.join(visits, _EDGE_KEY)
        .groupBy("state")
        .pivot("name", list(required_edges))
        .sum("visits")
    )
    probability_via_state = col("from_start") / col("returns") * col("to_goal")
    return state_visits.filter(state != start).select(
        "state",
        base_probability.alias("base_probability"),
        greatest(base_probability - probability_via_state, lit(0.0)).alias(
            "probability_without"
        ),
    )


def _sum_by_edge(entries: DataFrame, value_col: str) -> DataFrame:
    return entries.groupBy(*_EDGE_KEY).agg(F.sum(value_col).alias(value_col))


def _reverse_visits(transitions: DataFrame, core_states: int) -> DataFrame:
    """Compute ``visits`` = ``N[target, source]`` for every transition."""
    costs = _elimination_costs(transitions)
    core = costs.orderBy(desc("cost")).limit(core_states).select("state")
    if costs.count() <= core_states:
        return _solve_core(transitions, core)

    eliminated = materialize(
        _independent_states(transitions, costs.join(core, "state", "left_anti"))
    )
    sojourn_steps = _expected_sojourn_steps(transitions, eliminated)
    non_loop_edges = transitions.filter(col("source") != col("target"))
    incoming = non_loop_edges.toDF("source", "state", "into")
    outgoing = non_loop_edges.toDF("state", "target", "out")
    two_hop_paths = materialize(
        sojourn_steps.join(incoming, "state").join(outgoing, "state")
    )
    reduced_visits = _reverse_visits(
        materialize(_eliminate_states(transitions, eliminated, two_hop_paths)),
        core_states,
    )
    return materialize(
        reduced_visits.unionByName(
            _back_substitute(reduced_visits, two_hop_paths, sojourn_steps)
        )
    )


def _expected_sojourn_steps(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute ``loops``, the expected number of steps a walk stays in each state after entering it."""
    self_loops = transitions.filter(col("source") == col("target")).select(
        col("source").alias("state"), "chance"
    )
    return states.join(self_loops, "state", "left").select(
        "state", (1 / (1 - coalesce_zero("chance"))).alias("loops")
    )


def _eliminate_states(
    transitions: DataFrame, eliminated: DataFrame, two_hop_paths: DataFrame
) -> DataFrame:
    """Remove the ``eliminated`` states, replacing each two-hop path through one with a direct transition."""
    for endpoint in _EDGE_KEY:
        transitions = lookup(
            transitions, eliminated.toDF(endpoint), endpoint, "left_anti"
        )
    fill_in = two_hop_paths.select(
        *_EDGE_KEY, (col("into") * col("loops") * col("out")).alias("chance")
    )
    return _sum_by_edge(transitions.unionByName(fill_in), "chance")


def _back_substitute(
    reduced_visits: DataFrame, two_hop_paths: DataFrame, sojourn_steps: DataFrame
) -> DataFrame:
    """Recover ``visits`` for the eliminated states' incoming, outgoing and self-transitions from the reduced chain."""
    source, state, target, visits = map(col, ("source", "state", "target", "visits"))
    in_factor = col("into") * col("loops")
    out_factor = col("out") * col("loops")
    contributions = array(
        record(source=source, target=state, visits=out_factor * visits),
        record(source=state, target=target, visits=in_factor * visits),
        record(source=state, target=state, visits=in_factor * out_factor * visits),
    )
    diagonal = sojourn_steps.select(
        state.alias("source"), state.alias("target"), col("loops").alias("visits")
    )
    return _sum_by_edge(
        two_hop_paths.join(reduced_visits, _EDGE_KEY)
        .select(inline(contributions))
        .unionByName(diagonal),
        "visits",
    )


def _elimination_costs(transitions: DataFrame) -> DataFrame:
    """Compute a unique, sortable ``cost`` per state, ordered first by fill-in (in-degree times out-degree)."""
    endpoints = transitions.select(
        posexplode(array(*_EDGE_KEY)).alias("incoming", "state")
    )
    fill_in_count = count_if(col("incoming") == 0) * count_if(col("incoming") == 1)
    return endpoints.groupBy("state").agg(
        struct(fill_in_count, xxhash64("state"), "state").alias("cost")
    )


def _independent_states(transitions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return an independent set: the states with a lower cost than all their neighbours in ``costs``."""
    edges = transitions.filter(col("source") != col("target"))
    for endpoint in _EDGE_KEY:
        edges = lookup(
            edges, costs.toDF(endpoint, f"{endpoint}_cost"), endpoint, "inner"
        )
    higher_cost_states = edges.select(
        greatest("source_cost", "target_cost")["state"].alias("state")
    ).distinct()
    return costs.join(higher_cost_states, "state", "left_anti").select("state")


def _solve_core(transitions: DataFrame, core: DataFrame) -> DataFrame:
    """Solve the core on the driver with NumPy. Only numeric data is collected, at most one row per pair of states."""
    state_indices = core.select("state", row_number().over(Window.orderBy("state")) - 1)
    for endpoint, index_col in zip(_EDGE_KEY, ("row", "column")):
        transitions = transitions.join(
            broadcast(state_indices.toDF(endpoint, index_col)), endpoint
        )
    entries = transitions.select("row", "column", "chance").toArrow()
    row, column, probability = (values.to_numpy() for values in entries.columns)

    matrix = np.eye(max(row.max(initial=0), column.max(initial=0)) + 1)
    matrix[row, column] -= probability
    solution = pa.table(
        {"row": row, "column": column, "visits": np.linalg.inv(matrix)[column, row]}
    )
    visits = transitions.sparkSession.createDataFrame(solution)
    return materialize(
        transitions.join(visits, ["row", "column"]).select(*_EDGE_KEY, "visits")
    )
