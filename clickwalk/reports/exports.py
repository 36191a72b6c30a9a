"""Reports on visits by companies identified by IP address, loaded from overlapping export files.

Each record holds a whole visit, so its steps are computed within the row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.channels import utm_channel
from clickwalk.functions.pages import (
    coarse_bucket,
    bucket_tail_pages,
    extract_site_paths,
    collapse_consecutive_duplicates,
)
from clickwalk.functions.text import empty_to_null
from clickwalk.operators.funnel import (
    booked_or_exit,
    count_transitions,
    aggregate_transitions,
)
from clickwalk.operators.ranking import collect_top_values
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize
from clickwalk.sources.csv_files import EXPORT_FILE_PATTERN
from clickwalk.sources.schemas import EXPORTED_VISIT

# The export tool truncates at this many records and silently drops the earliest days.
EXPORT_ROW_CAP = 10_000


def filter_export_records(records: DataFrame) -> DataFrame:
    """Keep only records from visitor export files, since other lists land in the same folder."""
    return records.where(
        F.col("export_file").like(EXPORT_FILE_PATTERN.replace("*", "%"))
    )


def deduplicate_visits(records: DataFrame) -> DataFrame:
    """Deduplicate records on all visit columns, with the record count per visit in ``copies``."""
    columns = (
        empty_to_null(name).alias(name) if data_type == "string" else name
        for name, data_type in EXPORTED_VISIT.items()
    )
    return (
        filter_export_records(records)
        .select(*columns)
        .groupBy(*EXPORTED_VISIT)
        .agg(F.count("*").alias("copies"))
    )


def with_steps(visits: DataFrame, site: SiteSettings) -> DataFrame:
    """Add each visit's on-site ``paths``, with reloads collapsed, and the ``origin`` derived from its UTM parameters."""
    visits_with_paths = visits.withColumn(
        "paths", extract_site_paths("pages_viewed", site)
    )
    return visits_with_paths.withColumns(
        {
            "paths": collapse_consecutive_duplicates(F.col("paths")),
            "origin": utm_channel("utm_params"),
        }
    )


def build_visit_routes(visits_with_steps: DataFrame) -> DataFrame:
    """Return the step count and formatted route of each visit from :func:`with_steps`."""
    step_count = F.size("paths").cast("bigint")
    route = F.array_join("paths", " > ")
    return visits_with_steps.select(
        "visited_at",
        "company_domain",
        step_count.alias("steps"),
        route.alias("route"),
        "origin",
    )


def converts(site: SiteSettings) -> Column:
    """Return whether a visit from :func:`with_steps` includes the confirmation page or ends on the form."""
    last_path = F.try_element_at("paths", F.lit(-1))
    return F.array_contains("paths", site.confirmation_path) | last_path.eqNullSafe(
        site.form_path
    )


def build_export_funnel(visits_with_steps: DataFrame, site: SiteSettings) -> DataFrame:
    """Build the step funnel for the visits from :func:`with_steps`.

    A confirmed visit ends at the step where it submitted (its origin, if it began on the confirmation page)
    and is never flagged as truncated. Its later steps still count when selecting the top pages to label.
    """
    confirmation_step = F.array_position("paths", site.confirmation_path)
    steps_total = F.when(
        confirmation_step > 0, F.least(confirmation_step - 1, F.lit(site.max_steps))
    )
    # Position 0 represents the origin and is kept only for visits that end there.
    null_padding = F.array(F.lit(None))
    path_pairs = F.arrays_zip(
        F.concat(null_padding, "paths").alias("path"),
        F.slice(
            F.concat(null_padding, null_padding, "paths"), 1, F.size("paths") + 1
        ).alias("previous_path"),
    )
    steps = visits_with_steps.select(
        "origin",
        steps_total.otherwise(F.size("paths")).alias("steps_total"),
        booked_or_exit(converts(site)).alias("outcome"),
        (confirmation_step == 1).alias("ends_at_origin"),
        F.posexplode(path_pairs).alias("step", "pair"),
    ).where((F.col("step") > 0) | F.col("ends_at_origin"))
    transitions = materialize(
        count_transitions(steps.select("*", "pair.*"), site.max_steps)
    )
    return aggregate_transitions(
        transitions,
        bucket_tail_pages(
            collect_top_values(transitions, "path", site.funnel_pages, "n"),
            site,
            coarse_bucket,
        ),
    )


def compute_ingestion_totals(
    visits_with_steps: DataFrame, site: SiteSettings
) -> DataFrame:
    """Return one row of totals reconciling the source records with the visits from :func:`with_steps`."""
    is_included = F.size("paths") > 0
    visit_date = F.when(is_included, F.to_date("visited_at"))
    return visits_with_steps.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate_rows"),
        F.count_if(~is_included).alias("empty_or_offsite"),
        F.count_if(is_included).alias("included"),
        F.count_if(F.array_contains("paths", site.confirmation_path)).alias(
            "confirmed"
        ),
        F.min(visit_date).alias("first_day"),
        F.max(visit_date).alias("last_day"),
    )


def compute_file_date_ranges(
    records: DataFrame, row_cap: int = EXPORT_ROW_CAP
) -> DataFrame:
    """Compare each file's actual date range with the start date in its filename."""
    visit_date = F.to_date("visited_at")
    date_ranges = records.groupBy("export_file").agg(
        F.count("*").alias("records"),
        (F.count("*") >= row_cap).alias("hit_cap"),
        F.min(visit_date).alias("first_day"),
        F.max(visit_date).alias("last_day"),
    )
    labelled_start = F.regexp_extract("export_file", r"\d{4}-\d\d-\d\d", 0).try_cast(
        "date"
    )
    start_gap_days = F.datediff("first_day", labelled_start)
    return date_ranges.withColumns(
        {
            "span_days": F.datediff("last_day", "first_day") + 1,
            "labelled_start": labelled_start,
            "days_lost": F.when(start_gap_days < 0, 0).otherwise(start_gap_days),
        }
    )
