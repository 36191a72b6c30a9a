"""Sequence page views within sessions.

A *walk* is a DataFrame of page views annotated with their position in the session. Building it costs
one shuffle and one sort, and Catalyst prunes unused columns, so every report starts from the same
full definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.dates import floor_to_seconds
from clickwalk.operators import sequences as seq
from clickwalk.operators.sequences import WindowMeasure, OrderedGroups


def build_walk(
    sessions: OrderedGroups,
    eligible: Column | None = None,
    **session_measures: WindowMeasure,
) -> OrderedGroups:
    """Add sequence columns to each page view in ``sessions``, which must have ``ts`` and ``path``.

    * ``view_no`` numbers the views from 1, including reloads.
    * ``next_path`` and ``next_ts`` describe the next view, and ``last_path`` is the session's last path.
    * ``is_step`` flags views that are not a reload of the previous view. ``step`` numbers those from 1
      to ``steps_total``, and ``previous_path`` is the path of the previous step.

    Views that are not ``eligible`` never become steps but still separate two views of the same page, so
    with app pages excluded, "A, app, A" is two steps. ``session_measures`` are computed in the same pass.
    Rows with a null path must sort before the views; they only feed those measures and are then dropped.
    """
    path = F.col("path")
    eligible = F.lit(True) if eligible is None else eligible
    views = sessions.annotate(
        view_no=seq.running_count(path.isNotNull()),
        next_path=seq.following(path),
        next_ts=seq.following("ts"),
        last_path=seq.last(path),
        previous_view=seq.previous_non_null(path),
        previous_path=seq.previous_non_null(F.when(eligible, path)),
        **session_measures,
    ).where(path.isNotNull())
    is_step = F.col("is_step")
    return views.with_columns(
        is_step=eligible & ~path.eqNullSafe(F.col("previous_view"))
    ).annotate(
        step=seq.running_count(is_step),
        steps_total=seq.group_aggregate(F.sum, is_step.cast("int")),
    )


def dwell_seconds(max_dwell_s: int) -> Column:
    """Return the whole seconds between a page view and the next, or 0 for the session's last view.

    The result is capped at ``max_dwell_s`` so that idle tabs do not inflate dwell time.
    """
    gap = floor_to_seconds(F.col("next_ts")) - floor_to_seconds(F.col("ts"))
    return F.least(F.coalesce(gap, F.lit(0)), F.lit(max_dwell_s))


def with_confirmation_flags(
    sessions: OrderedGroups, confirmation_path: str
) -> OrderedGroups:
    """Add ``confirmed`` for the session, and ``before_cut`` for views earlier than its first confirmation.

    The confirmation page signals a submission rather than deliberate navigation, so the journey only
    includes the views strictly before it.
    """
    confirmation_time = F.when(F.col("path") == confirmation_path, F.col("ts"))
    return sessions.annotate(
        confirmed_at=seq.group_aggregate(F.min, confirmation_time)
    ).with_columns(
        confirmed=F.isnotnull("confirmed_at"),
        before_cut=F.col("confirmed_at").isNull()
        | (F.col("ts") < F.col("confirmed_at")),
    )


def drop_reloads(walk: DataFrame) -> DataFrame:
    """Keep only the steps of a walk, dropping reloads and ineligible views."""
    return walk.where(F.col("is_step"))
