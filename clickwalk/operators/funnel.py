"""Step funnels: origin, page 1, page 2, ..., outcome.

Every funnel has the columns ``kind``, ``c``, ``src``, ``dst``, ``truncated`` and ``n``. A 'flow' row counts
the sessions that move from chart column ``c`` to the next, column 0 being the origin. An 'end' row counts
those that stop in column ``c`` with the outcome ``dst``. A session with more steps than the chart shows ends
in the last column with its actual outcome, and is flagged ``truncated``.

A funnel is built in two stages. :func:`count_transitions` aggregates the steps by raw path. Those counts
determine which pages get their own node, and :func:`aggregate_transitions` maps the paths to node names.
The session data is therefore scanned only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.errors import ConservationError
from clickwalk.functions.pages import PageNameMapper
from clickwalk.operators.reshape import (
    explode_records,
    share_of_total,
    fill_missing_categories,
)

FLOW, END = "flow", "end"
BOOKED, EXIT = "booked", "exit"
FUNNEL_KEY = ("kind", "c", "src", "dst", "truncated")


def booked_or_exit(booked: Column) -> Column:
    """Map the ``booked`` flag to a binary funnel outcome: 'booked' or 'exit'."""
    return F.when(booked, BOOKED).otherwise(EXIT)


def count_transitions(
    steps: DataFrame, max_steps: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count steps by step number, source, destination and, for the last step shown, session outcome.

    ``steps`` has ``step``, ``steps_total``, ``path``, ``previous_path`` and the session's ``origin`` and
    ``outcome``. Steps beyond ``max_steps`` or ``steps_total`` are counted by path only, since they still
    contribute to the page ranking. A session that ends before its first page is one row with step 0.
    """
    step = F.col("step")
    last_shown = F.least("steps_total", F.lit(max_steps))
    is_shown = step <= last_shown
    is_last = step == last_shown
    return steps.groupBy(
        *group_cols,
        "path",
        F.when(is_shown, step).cast("int").alias("step"),
        F.when(step <= 1, F.col("origin")).alias("origin"),
        F.when(is_shown, F.col("previous_path")).alias("previous_path"),
        F.when(is_last, F.col("outcome")).alias("outcome"),
        (is_last & (F.col("steps_total") > max_steps)).alias("truncated"),
    ).agg(F.count("*").alias("n"))


def aggregate_transitions(
    transitions: DataFrame, to_node: PageNameMapper, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of :func:`count_transitions` into a funnel, mapping paths to names with ``to_node``."""
    step, origin = F.col("step"), F.col("origin")
    mapped = transitions.where(F.col("step").isNotNull()).withColumns(
        {
            "before": F.when(step == 1, origin).otherwise(
                to_node(F.col("previous_path"))
            ),
            "here": F.when(step == 0, origin).otherwise(to_node(F.col("path"))),
        }
    )
    current_node = F.col("here")
    outcome = F.col("outcome")
    flow_record = {
        "kind": FLOW,
        "c": step - 1,
        "src": F.col("before"),
        "dst": current_node,
        "truncated": False,
    }
    end_record = {
        "kind": END,
        "c": step,
        "src": current_node,
        "dst": outcome,
        "truncated": F.col("truncated"),
    }
    records = mapped.select(
        *group_cols,
        explode_records((step > 0, flow_record), (outcome.isNotNull(), end_record)),
        "n",
    )
    return records.groupBy(*group_cols, *FUNNEL_KEY).agg(F.sum("n").alias("n"))


def summarize_outcome_steps(funnel: DataFrame) -> DataFrame:
    """Count sessions by outcome and final step, and flag the most common step for each outcome."""
    outcome_counts = (
        funnel.where(F.col("kind") == END)
        .groupBy(F.col("dst").alias("outcome"), F.col("c").alias("step"))
        .agg(
            F.sum("n").alias("sessions"),
            F.sum(F.when(F.col("truncated"), F.col("n")).otherwise(0)).alias(
                "truncated_sessions"
            ),
        )
    )
    rank_window = Window.partitionBy("outcome").orderBy(F.desc("sessions"), "step")
    return outcome_counts.withColumns(
        {
            "share": share_of_total("sessions", ["outcome"]),
            "is_modal": F.row_number().over(rank_window) == 1,
        }
    )


def depth_survival(steps: DataFrame, max_steps: int) -> DataFrame:
    """Count the sessions that reach and stop at each depth. Longer sessions count as stopping at ``max_steps``."""
    depth_counts = (
        steps.where(F.col("step") <= max_steps)
        .groupBy(F.col("step").cast("int").alias("depth"))
        .agg(F.count("*").alias("sessions"))
    )
    depth_window = Window.orderBy("depth")
    return fill_missing_categories(
        depth_counts, "depth", range(1, max_steps + 1)
    ).withColumns(
        {
            "share": F.try_divide("sessions", F.first("sessions").over(depth_window)),
            "stopped": F.col("sessions")
            - F.lead("sessions", default=0).over(depth_window),
        }
    )


def compute_column_balance(
    funnel: DataFrame, population: DataFrame, max_steps: int
) -> DataFrame:
    """Reconcile each funnel column's inflow with the sessions that continue or end there.

    ``population`` has one row per session that belongs in the funnel. It is counted independently of the
    funnel, so that sessions dropped before the first column are also detected.
    """
    c = F.col("c")
    n = F.col("n")
    zero = F.lit(0).cast("bigint")
    defaults = {"c": c, "inflow": zero, "onward": zero, "ended": zero, "booked": zero}
    is_flow = F.col("kind") == FLOW
    contributions = funnel.select(
        explode_records(
            (is_flow, {**defaults, "onward": n}),
            (is_flow, {**defaults, "c": c + 1, "inflow": n}),
            (
                ~is_flow,
                {
                    **defaults,
                    "ended": n,
                    "booked": F.when(F.col("dst") == BOOKED, n).otherwise(0),
                },
            ),
        )
    )
    initial_inflow = population.agg(F.lit(0).alias("c"), F.count("*").alias("inflow"))
    totals = (
        contributions.unionByName(initial_inflow, allowMissingColumns=True)
        .groupBy("c")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("inflow", "onward", "ended", "booked")
            )
        )
    )
    is_balanced = F.col("inflow") == F.col("onward") + F.col("ended")
    return fill_missing_categories(totals, "c", range(max_steps + 1)).withColumn(
        "balanced", is_balanced
    )


def validate_column_balance(
    funnel_name: str, column: int, inflow: int, outflow: int
) -> None:
    """Raise ``ConservationError`` if a funnel column's inflow and outflow differ."""
    if inflow != outflow:
        raise ConservationError(
            f"funnel '{funnel_name}', column {column}: {inflow} sessions in, {outflow} out"
        )
