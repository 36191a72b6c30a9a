"""Pseudonymize page names that contain identifiers, so that a graph can be published in full."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import contains_identifier
from clickwalk.operators.ranking import with_row_number
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize

PSEUDONYM_FORMAT = "(withheld %d)"


@dataclass(frozen=True)
class PagePseudonyms:
    """A lookup table from each flagged ``page`` to a unique pseudonym (``stand_in``), so no rows are lost or merged.

    The table can be arbitrarily large. Keep it private, since it can re-identify the published names.
    """

    table: DataFrame
    scanned: int
    flagged: int

    @classmethod
    def of(cls, pages: DataFrame, site: SiteSettings) -> PagePseudonyms:
        """Build the lookup table from one row per ``page``. Pseudonyms are numbered by descending ``visits``."""
        is_flagged = contains_identifier(F.col("page"), site)
        # Also pseudonymize real page names that match the pseudonym format, to avoid collisions.
        to_mask = pages.select("page", "visits").where(
            is_flagged | F.col("page").rlike(r"^\(withheld \d+\)\z")
        )
        # Break ties by hash, because alphabetical order would leak information about the names.
        hashed = to_mask.withColumn("tie", F.sha2("page", 256))
        mapping = with_row_number(hashed, [], F.col("visits"), "tie").withColumn(
            "stand_in", F.format_string(PSEUDONYM_FORMAT, "place")
        )
        counts = pages.agg(F.count("*"), F.count_if(is_flagged)).first()
        return cls(materialize(mapping.select("page", "stand_in")), *counts)

    def apply(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace flagged page names in ``columns`` with their pseudonyms. Any page may be a hot key."""
        for column in columns:
            joined = skew_safe_join(
                materialize_for_skew_check(df),
                self.table.withColumnRenamed("page", column),
                [column],
            )
            df = joined.withColumn(column, F.coalesce("stand_in", column)).select(
                *df.columns
            )
        return df

    def counts(self) -> dict[str, int]:
        """Return the scanned and flagged page counts to include in a published document."""
        return {"scanned_pages": self.scanned, "flagged_pages": self.flagged}
