"""The probability that a session reaches a goal event, modelled as an absorbing Markov chain over event types.

The chain is solved exactly by state elimination: a state is removed by redirecting its incoming transitions to its
successors. Spark eliminates an independent set of states per iteration, lowest degree first, until the rest fit in
a single task, which applies the same algorithm. There is no subtraction or iterative approximation, so the result is
accurate even for cycles with a tiny exit probability, and a state that can't reach the goal gets exactly 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweir.operators.journeys import PAYMENT_EVENT_TYPE, pair_consecutive_events
from tallyweir.session import materialize, materialize_with_count

# A dense transition matrix for this many event types takes 8 MB.
TYPES_PER_TASK = 1_000


def conversion_probability(
    events: DataFrame,
    goal: str = PAYMENT_EVENT_TYPE,
    types_per_task: int = TYPES_PER_TASK,
) -> DataFrame:
    """Return each event type's distinct event count and `probability` of reaching `goal` before the session ends."""
    counts = materialize(
        pair_consecutive_events(events).groupBy("from_type", "to_type").count()
    )
    type_counts = counts.groupBy(col("from_type").alias("event_type")).agg(
        F.sum("count").alias("events")
    )

    # A transition with a null `to_type` is terminal, and `won` is the part of its weight that reaches the goal.
    weight = col("count").cast("double")
    transitions = _drop_self_loops(
        counts.where(col("from_type") != goal).select(
            "from_type",
            nullif("to_type", lit(goal)).alias("to_type"),
            weight.alias("weight"),
            when(col("to_type") == goal, weight).otherwise(0.0).alias("won"),
        )
    )
    eliminated = []
    while True:
        totals, num_states = materialize_with_count(
            transitions.groupBy("from_type").agg(F.sum("weight").alias("total"))
        )
        if num_states <= types_per_task:
            break
        eliminated.append(
            materialize(
                _normalize_transitions(
                    transitions.join(totals, "from_type").join(
                        _select_states_to_eliminate(transitions), "from_type"
                    )
                )
            )
        )
        transitions = _drop_self_loops(_eliminate_states(transitions, eliminated[-1]))

    solved = _solve_in_one_task(transitions)
    for batch in reversed(eliminated):
        batch_solution = batch.join(
            solved.toDF("to_type", "onward"), "to_type", "left"
        ).groupBy("from_type")
        batch_solution = batch_solution.agg(
            F.sum(col("won") + col("weight") * zeroifnull("onward"))
        )
        solved = materialize(solved.union(batch_solution))
    return type_counts.join(solved, "event_type", "left").fillna({"probability": 1.0})


def _drop_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which don't affect absorption probabilities, and aggregate to one row per pair of states."""
    grouped = transitions.where(~col("from_type").eqNullSafe(col("to_type"))).groupBy(
        "from_type", "to_type"
    )
    return materialize(
        grouped.agg(F.sum("weight").alias("weight"), F.sum("won").alias("won"))
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.selectExpr(
        "from_type", "to_type", "weight / total AS weight", "won / total AS won"
    )


def _select_states_to_eliminate(transitions: DataFrame) -> DataFrame:
    """Return a non-empty independent set: the states with a lower degree than all neighbours, ties broken by hash."""
    edges = transitions.selectExpr(
        "stack(2, from_type, to_type, to_type, from_type) AS (from_type, neighbour)"
    )
    edges = edges.where("from_type IS NOT NULL")
    cost = struct(count("*"), xxhash64("from_type"), "from_type").alias("cost")
    costs = materialize(edges.groupBy("from_type").agg(cost))
    min_neighbour_costs = (
        edges.join(costs.toDF("neighbour", "rival"), "neighbour")
        .groupBy("from_type")
        .agg(F.min("rival"))
    )
    candidates = costs.join(
        min_neighbour_costs.toDF("from_type", "rival"), "from_type", "left"
    )
    return candidates.where("rival IS NULL OR cost < rival").select("from_type")


def _eliminate_states(transitions: DataFrame, eliminated: DataFrame) -> DataFrame:
    successors = eliminated.toDF("to_type", "next_type", "chance", "chance_won")
    return (
        transitions.join(eliminated, "from_type", "left_anti")
        .join(successors, "to_type", "left")
        .selectExpr(
            "from_type",
            "if(chance IS NULL, to_type, next_type) AS to_type",
            "weight * coalesce(chance, 1) AS weight",
            "won + weight * coalesce(chance_won, 0) AS won",
        )
    )


def _solve_in_one_task(transitions: DataFrame) -> DataFrame:
    def solve(table: pa.Table) -> pa.Table:
        event_types = table["from_type"].unique().sort()
        sources, targets = (
            pc.index_in(table[column], event_types).fill_null(-1).to_numpy()
            for column in ("from_type", "to_type")
        )
        # The last column holds the terminal transitions.
        weights = np.zeros((len(event_types), len(event_types) + 1))
        goal_weights = np.bincount(sources, table["won"].to_numpy())
        weights[sources, targets] = table["weight"].to_numpy()
        for state in range(len(event_types)):
            remaining = slice(state + 1, None)
            total = weights[state, state + 1 :].sum()
            weights[state] /= total
            goal_weights[state] /= total
            weights[remaining, remaining] += np.outer(
                weights[remaining, state], weights[state, remaining]
            )
            goal_weights[remaining] += weights[remaining, state] * goal_weights[state]
        for state in reversed(range(len(event_types))):
            goal_weights[state] += (
                weights[state, state + 1 : -1] @ goal_weights[state + 1 :]
            )
        return pa.table({"event_type": event_types, "probability": goal_weights})

    return materialize(
        transitions.groupBy(lit("all")).applyInArrow(
            solve, "event_type string, probability double"
        )
    )
