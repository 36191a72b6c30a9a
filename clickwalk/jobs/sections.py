"""The sections that the journey documents share, in the layout that the charts read."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickwalk.functions.pages import contains_identifier, identifier_patterns
from clickwalk.operators.funnel import BOOKED, END, FLOW, validate_column_balance
from clickwalk.operators.graph import EDGE, ENTRY
from clickwalk.operators.stand_ins import PSEUDONYM_FORMAT
from clickwalk.settings import SiteSettings
from clickwalk.sinks.documents import Document


def mask_identifying_name(column: str, site: SiteSettings) -> Column:
    """A column of page names or search queries as a document may list them: null where one holds an identity."""
    return F.when(~contains_identifier(F.col(column), site), F.col(column))


def _sort_sankey(sankey: dict[str, Any]) -> dict[str, Any]:
    """A funnel's section with its flows and ends by column and name, the truncated ends last."""
    return sankey | {
        "flows": sorted(
            sankey["flows"], key=lambda flow: (flow["c"], flow["from"], flow["to"])
        ),
        "ends": sorted(
            sankey["ends"],
            key=lambda end: ("t" in end, end["c"], end["from"], end["end"]),
        ),
    }


def pseudonymize_document(document: Document, site: SiteSettings) -> Document:
    """The document with a numbered stand-in for every name that holds an identity, so that charts still link up.

    Lists that tasks have rendered are not looked into; they use :func:`shown_name`.
    """
    pattern = re.compile("|".join(identifier_patterns(site).values()))
    stand_ins = {}

    def shown(value: Any) -> Any:
        if isinstance(value, str) and pattern.search(value):
            return stand_ins.setdefault(value, PSEUDONYM_FORMAT % (len(stand_ins) + 1))
        if isinstance(value, Mapping):
            section = {key: shown(member) for key, member in value.items()}
            return _sort_sankey(section) if "flows" in section else section
        return [shown(item) for item in value] if isinstance(value, list) else value

    return shown(document)


@dataclass(frozen=True)
class FunnelChart:
    """A finished funnel. Its rows are few: the settings bound the columns and the names in each."""

    flows: Sequence[Row]
    ends: Sequence[Row]
    max_steps: int

    @classmethod
    def of(cls, funnel: DataFrame, max_steps: int) -> FunnelChart:
        """Compute a funnel."""
        return cls.of_rows(funnel.collect(), max_steps)

    @classmethod
    def of_rows(cls, rows: Sequence[Row], max_steps: int) -> FunnelChart:
        """A funnel from rows that are computed already."""
        return cls(
            [row for row in rows if row.kind == FLOW],
            [row for row in rows if row.kind == END],
            max_steps,
        )

    @property
    def entered(self) -> int:
        """The sessions in the origin column."""
        return sum(row.n for row in (*self.flows, *self.ends) if row.c == 0)

    @property
    def ended(self) -> int:
        """The sessions that reach an outcome."""
        return sum(end.n for end in self.ends)

    @property
    def booked(self) -> int:
        """The sessions whose outcome is 'booked'."""
        return sum(end.n for end in self.ends if end.dst == BOOKED)

    def check(self, name: str, sessions: int) -> None:
        """Stop unless exactly ``sessions`` enter, and all that enter a column also leave it."""
        arriving = Counter({0: sessions})
        leaving = Counter()
        for flow in self.flows:
            arriving[flow.c + 1] += flow.n
        for row in (*self.flows, *self.ends):
            leaving[row.c] += row.n
        for column in sorted(arriving | leaving):
            validate_column_balance(name, column, arriving[column], leaving[column])

    def section(
        self, mode: str, excluded: dict[str, int], **more: Any
    ) -> dict[str, Any]:
        """The document's ``sankey`` section. ``excluded`` counts what the funnel leaves out, by reason."""
        sankey = {
            "maxstep": self.max_steps,
            "mode": mode,
            "origins": sorted(
                {row.src for row in (*self.flows, *self.ends) if row.c == 0}
            ),
            "included": self.entered,
            "excluded": excluded,
            "appHopsElided": 0,
            **more,
            "flows": [
                {"c": flow.c, "from": flow.src, "to": flow.dst, "n": flow.n}
                for flow in self.flows
            ],
            "ends": [
                {"c": end.c, "from": end.src, "end": end.dst, "n": end.n}
                | ({"t": 1} if end.truncated else {})
                for end in self.ends
            ],
        }
        return _sort_sankey(sankey)


def format_pages(pages: DataFrame) -> DataFrame:
    """Page statistics under the document's field names, the most visited first."""
    return pages.select(
        F.col("page").alias("id"),
        "prop",
        "visits",
        F.col("dwell_s").alias("dwell"),
        "visitors",
        F.col("visits_booked").alias("visitsBooked"),
        (F.col("visits") - F.col("visits_booked")).alias("visitsLost"),
        "entries",
        F.col("visits_www").alias("visitsWww"),
    ).orderBy(F.desc("visits"), "id")


def format_edges(graph: DataFrame) -> DataFrame:
    """A graph's transitions under the document's field names, the most used first."""
    edges = graph.where(F.col("kind") == EDGE).select(
        F.col("src").alias("from"), F.col("dst").alias("to"), "n"
    )
    return edges.orderBy(F.desc("n"), "from", "to")


def format_entries(graph: DataFrame) -> DataFrame:
    """A graph's entries by origin and ``scope`` under the document's field names, the most used first."""
    entries = graph.where(F.col("kind") == ENTRY).withColumnsRenamed(
        {"src": "origin", "dst": "page"}
    )
    return entries.select("origin", "page", "scope", "n").orderBy(
        F.desc("n"), "origin", "page", "scope"
    )
