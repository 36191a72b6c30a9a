"""Sales qualification and content consumption of identified companies.

``visits`` is the output of :func:`clickwalk.reports.exports.deduplicate_visits`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.leads import email_domain
from clickwalk.functions.pages import content_section, extract_site_paths
from clickwalk.functions.text import empty_to_null, normalize_identity
from clickwalk.operators.pageviews import SESSION_KEY
from clickwalk.operators.quantiles import compute_exact_quantiles
from clickwalk.operators.reshape import (
    explode_groups,
    share_of_total,
    union_with_label,
    fill_missing_categories,
)
from clickwalk.operators.skew import skew_safe_join
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize


@dataclass(frozen=True)
class QualificationRule:
    """Thresholds for classifying a visit as engaged and its company as an enterprise."""

    min_seconds: int = 60
    min_pages: int = 3
    min_employees: int = 251

    def stages(self) -> dict[str, Column]:
        """Return the three stage predicates, each stricter than the previous one. Nulls never meet a threshold."""
        is_engaged = (F.col("seconds_on_site") >= self.min_seconds) & (
            F.col("page_count") >= self.min_pages
        )
        is_enterprise = is_engaged & (F.col("employees") >= self.min_employees)
        return {
            "identified": F.lit(True),
            "engaged": is_engaged,
            "enterprise": is_enterprise,
        }


SALES_QUALIFICATION = QualificationRule()


def _company_domain() -> Column:
    return empty_to_null(normalize_identity("company_domain"))


def _get_lead_companies(leads: DataFrame) -> DataFrame:
    return leads.select(email_domain("email").alias("company")).distinct()


def filter_enterprise_visits(
    visits: DataFrame, rule: QualificationRule = SALES_QUALIFICATION
) -> DataFrame:
    """Return engaged enterprise visits, with the normalized domain as ``company`` (null if missing)."""
    return visits.where(rule.stages()["enterprise"]).withColumn(
        "company", _company_domain()
    )


def summarize_qualification_stages(
    visits: DataFrame, leads: DataFrame, rule: QualificationRule = SALES_QUALIFICATION
) -> DataFrame:
    """Return each stage's visit count, median visit length and number of companies that ever submitted the form."""
    stages = rule.stages()
    projected_visits = visits.select(
        _company_domain().alias("company"), "seconds_on_site", "page_count", "employees"
    )
    stage_visits = materialize(projected_visits).withColumn(
        "stage", explode_groups(stages)
    )
    totals = (
        stage_visits.groupBy("stage", "company")
        .count()
        .join(
            _get_lead_companies(leads).withColumn("submitted", F.lit(True)),
            "company",
            "left",
        )
        .groupBy("stage")
        .agg(
            F.sum("count").alias("visits"),
            F.count("company").alias("companies"),
            F.count("submitted").alias("submitted"),
        )
    )
    medians = compute_exact_quantiles(
        stage_visits,
        ["stage"],
        median_seconds=("seconds_on_site", 0.5),
        median_pages=("page_count", 0.5),
    )
    return (
        fill_missing_categories(totals, "stage", list(stages))
        .join(medians, "stage", "left")
        .select(
            "stage",
            "visits",
            "median_seconds",
            "median_pages",
            "companies",
            "submitted",
        )
        .withColumn("never_submitted", F.col("companies") - F.col("submitted"))
        .withColumn("never_share", F.try_divide("never_submitted", "companies"))
    )


def find_unconverted_companies(
    visits: DataFrame, leads: DataFrame, rule: QualificationRule = SALES_QUALIFICATION
) -> DataFrame:
    """Return qualified companies that never produced a lead and are therefore missing from the CRM."""
    companies = (
        filter_enterprise_visits(visits, rule)
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            F.count("*").alias("visits"),
            F.max("employees").alias("employees"),
            F.sum("seconds_on_site").alias("total_seconds"),
            F.max("visited_at").alias("last_visit"),
        )
    )
    return companies.join(_get_lead_companies(leads), "company", "left_anti")


def cohort_content_mix(
    visits: DataFrame, journeys: DataFrame, views: DataFrame, site: SiteSettings
) -> DataFrame:
    """Where enterprise visitors and form submitters land and what they read, by site section.

    The submitters' ``views`` are all those of the sessions in which their ``journeys`` ended.
    """
    enterprise_activity = (
        filter_enterprise_visits(visits)
        .select(
            F.posexplode(extract_site_paths("pages_viewed", site)).alias(
                "position", "path"
            )
        )
        .select(
            "path",
            F.lit(True).alias("is_view"),
            (F.col("position") == 0).alias("is_landing"),
        )
    )
    sessions = materialize(journeys.select(*SESSION_KEY, "landing_path").distinct())
    submitter_views = skew_safe_join(views, sessions, SESSION_KEY, "left_semi").select(
        "path", F.lit(True).alias("is_view")
    )
    submitter_landings = sessions.select(
        F.col("landing_path").alias("path"), F.lit(True).alias("is_landing")
    )
    submitter_activity = submitter_views.unionByName(
        submitter_landings, allowMissingColumns=True
    )
    totals = (
        union_with_label(
            "cohort",
            {
                "enterprise visitors": enterprise_activity,
                "submitters": submitter_activity,
            },
        )
        .groupBy("cohort", content_section(F.col("path"), site).alias("content"))
        .agg(
            F.count_if("is_view").alias("views"),
            F.count_if("is_landing").alias("landings"),
        )
    )
    return totals.withColumns(
        {
            "view_share": share_of_total("views", ["cohort"]),
            "landing_share": share_of_total("landings", ["cohort"]),
        }
    )
