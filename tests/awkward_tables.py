"""Small random tables dominated by edge cases: ties, nulls, duplicates, boundary values and malformed text.

All names, addresses and corrupt values here are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from clickwalk.sources.schemas import TABLES

_STRING_LIST_TYPE = pa.list_(pa.string())
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLES["sales_calls"]["analysis"]: pa.struct(
        {
            "objections": _STRING_LIST_TYPE,
            "competitors": _STRING_LIST_TYPE,
            "feature_gaps": _STRING_LIST_TYPE,
            "judged_stage": pa.string(),
        }
    ),
}

# Start late on a Sunday so that sessions cross a week boundary. One of the day offsets lands on 9 March,
# when US daylight saving time skips from 02:00 to 03:00.
_START = datetime(2025, 2, 2, 23, 30)
_DAYS = (0, 1, 7, 8, 20, 34, 35, 41, 42, 56, 63, 70)
_OFFSETS = (
    0,
    0,
    0.9,
    1.1,
    2,
    3,
    4,
    5,
    60,
    1799.999999,
    1800,
    1800.000001,
    3600,
    9000,
    10800,
    12600,
)
_PADDING = ("", "", "", " ", "\t", "\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}")
_VISITORS = ["robot"] * 8 + ["", None, *(f"v{number}" for number in range(16))]
_FLAGS = (True, True, False, None)
_PATHS = [
    *["/", "/gate", "/pricing"] * 6,
    *(
        "/thanks",
        "/es/thanks/",
        "/careers",
        "/de/about-us",
        "/careers/role",
        "",
        "/es",
        "/es/",
        "/es//",
        "/es\n",
    ),
    *(
        "/essay",
        "/fr/x",
        "/es/de/x",
        "/gate/",
        "/gate//",
        "/gate/\n",
        "/Gate",
        " /gate",
        "//",
        "homepage",
        "x/es",
    ),
    *(
        "/blog/ü",
        "/blog/😀",
        "/blog/～",
        "/glossary",
        "/comparisons",
        "/comparisons/a",
        "/industry/a",
        "/use-cases/a",
    ),
    *(
        "/features",
        "/features/a",
        "/integrations",
        "/partner",
        "/app-partner/a",
        "/customers",
        "/case-study/a",
    ),
    *("/solutions/a", "/ai-x", "/u/a@b.example", "/u/a%40b", "/u/@b", "/items/item_F"),
]
_APP_PAGES = [
    f"dashboard.example.com/{page}"
    for page in ("", "logs", "items/item_0a9f", "items/item_F", "items/item_1/x")
]
_CAMPAIGN_IDS = ["", "1", "2", "3", "9", "10", "007", " 1", "+2", "1\n", "9" * 22]
_CAMPAIGN_NAMES = [
    *(
        None,
        "",
        "Acct | Brand | 5 Jan 2024",
        "Acct | Brand | March 2024",
        "acct | Lower",
        "Acct | Acct | Twice",
    ),
    *(
        "Acct | A | May 2024 | 27 July 2026",
        "B | 1 May 2024 | May 2024",
        "C | May 2024\n",
        "Acct | May 2024",
    ),
    *(f"Name {number}" for number in range(8)),
]
_STAGES = (
    "discovery",
    "evaluation",
    "proposal",
    "contract",
    "won",
    "lost",
    "Won",
    "",
    None,
)
_DOMAINS = [f"firm{number}.example" for number in range(5)] + [
    "postbox.example",
    "a.postbox.example",
    "",
]


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def time(self, day: int | None = None) -> datetime:
        return _START + timedelta(
            self.pick(_DAYS) if day is None else day, self.pick(_OFFSETS)
        )

    def padded(self, text: str | None) -> str | None:
        return text and self.pick(_PADDING) + text + self.pick(_PADDING)

    def untidy(self, text: str | None) -> str | None:
        return self.padded(text and self.pick([text, text, text.upper()]))

    def email(self) -> str | None:
        return self.untidy(
            self.pick(
                [None, "nobody", "a@b@firm0.example", *[f"p@{self.pick(_DOMAINS)}"] * 6]
            )
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [dict(row) for row in self.random.choices(rows, k=len(rows) // 5)]
        self.random.shuffle(rows)
        return rows

    def web_events(self) -> list[dict]:
        pick, rows = self.pick, []
        for session_length in [400] + [
            pick([1, 1, 2, 3, 6, 7, 8, 16]) for _ in range(260)
        ]:
            day = pick(_DAYS)
            session = {
                "visitor_id": pick(_VISITORS),
                "session_id": pick([day * 86_400] * 5 + [-day, day + 1]),
            }
            is_tagged = self.random.random() < 0.5
            for _ in range(session_length):
                ts = self.time(day)
                tags = {
                    "click_id": pick([None, None, "", "c"]),
                    "event_source": pick(
                        [
                            None,
                            "",
                            " ",
                            "ChatGPT.google",
                            "Google",
                            "LinkedIn",
                            "(none)",
                            "(Direct)",
                        ]
                    ),
                    "traffic_source": pick([None, "", "google", "(direct)", "forum"]),
                    "medium": pick([None, "", "CPC", "cpc ", "paid_social", "organic"]),
                    "campaign_tag": pick([None] * 20 + _CAMPAIGN_NAMES),
                    "campaign_id": pick([None] * 14 + _CAMPAIGN_IDS),
                }
                event = {
                    "ts": ts,
                    "event_date": (ts - timedelta(minutes=20)).date(),
                    "event_name": pick(
                        ["page_view"] * 16
                        + ["scroll", "form_submit", "demo_start", "signup_click"]
                    ),
                    "host": pick(
                        ["www.example.com"] * 30
                        + ["WWW.example.com", "docs.example.com", "", None]
                    ),
                    "page_path": pick([*_PATHS, None]),
                }
                rows.append(
                    session
                    | event
                    | (tags if is_tagged else {})
                    | pick([{}] * 15 + [{"session_id": None}])
                )
        return [
            row
            | {
                "loaded_at": datetime.combine(row["ts"].date(), time(14))
                + timedelta(pick([1, 1, 2, 40]))
            }
            for row in self.with_copies(rows)
        ]

    def campaign_history(self) -> list[dict]:
        versions = [
            {
                "campaign_id": i % 10,
                "campaign_name": self.pick(_CAMPAIGN_NAMES),
                "updated_at": self.time(),
            }
            for i in range(20)
        ]
        tied_versions = [
            row | {"campaign_name": self.pick(_CAMPAIGN_NAMES)} for row in versions[:8]
        ]
        return self.with_copies(versions + tied_versions)

    def campaign_stats(self) -> list[dict]:
        return [
            {
                "campaign_id": i % 13,
                "stat_date": self.time().date() + timedelta(self.pick([-2, 0, 2])),
                "cost_micros": self.pick([None, 0, -1_500_000, 500_000, 1_400_000]),
                "ad_clicks": self.pick([None, 0, 3]),
            }
            for i in range(70)
        ]

    def journey_pages(self) -> list[dict]:
        pick, rows = self.pick, []
        invalid_ts = [
            None,
            "2025-02-30 10:00:00",
            "2025-2-3 10:00:00",
            "2025-02-03T10:00:00",
            "2025-02-03 24:00:00",
        ]
        for session_length in [200] + [pick([1, 1, 2, 3, 7, 12]) for _ in range(150)]:
            day = pick(_DAYS)
            email = pick(
                [None, "", *(f"p{number}@firm.example" for number in range(30))]
            )
            session_key = pick([None, "", " ", "a", "b", 'c,"d"', str(day)])
            pages = pick(
                [
                    _APP_PAGES,
                    [*_APP_PAGES, "docs.example.com/a"],
                    _PATHS,
                    [*_PATHS, *_APP_PAGES * 4, None],
                ]
            )
            for _ in range(session_length):
                ts = f"{self.time(day):%Y-%m-%d %H:%M:%S}"
                record = {
                    "email": self.untidy(email),
                    "session_key": session_key,
                    "ts_utc": pick([ts] * 60 + [f"{ts}\n", *invalid_ts]),
                    "page": self.padded(pick(pages)),
                    "dwell_s": self.padded(
                        pick(
                            [None, "", "5", "40", "+7", "-3", "007"] * 8
                            + ["1.5", "1" * 10, "５"]
                        )
                    ),
                }
                rows.append(record)
        return [
            row | {"line_no": 3 * i} for i, row in enumerate(self.with_copies(rows))
        ]

    def visitor_outcomes(self) -> list[dict]:
        return [
            {
                "line_no": line_no,
                "email": self.untidy(
                    self.pick(
                        [
                            None,
                            " ",
                            *(f"p{number}@firm.example" for number in range(4, 34)),
                        ]
                    )
                ),
                "status": self.padded(
                    self.pick(
                        ["Meeting Scheduled"] * 3 + ["Cancelled", "cancelled", "", None]
                    )
                ),
                "heard_about": self.untidy(
                    self.pick(
                        ["google_search", "chatgpt", "recommendation", "other", None]
                    )
                ),
                "submitted_at": self.pick([None, *[self.time()] * 6]),
            }
            for line_no in self.random.sample(range(500), 70)
        ]

    def visitor_exports(self) -> list[dict]:
        pick = self.pick
        hosts = ["https://www.example.com"] * 20 + [
            "x+y://www.example.com",
            "www.example.com",
        ]
        hosts += ["https://WWW.example.com", "https://www.example.com:443"]
        hosts += ["https://www.example.com.evil.example", "https://wwwXexample.com"]
        utm_params = [
            None,
            "",
            " ?? ",
            "? ",
            "utm_source=AdWords&a=1",
            "?utm_source=&utm_source=Brevo,x",
        ]
        utm_params += [
            "UTM_SOURCE=google",
            "utm_source=google.chatgpt",
            "utm_source=my-chatgpt",
        ]
        utm_params += ["utm_source=a.linkedin", "utm_source=adwords\t"]

        def make_url() -> str:
            return self.padded(
                pick(hosts)
                + pick(_PATHS + ["/thanks"] * 2)
                + pick([""] * 6 + ["?a=1,2", "#/x", " ?"])
            )

        visits = [
            {
                "visited_at": pick([None, *[self.time()] * 8]),
                "company_name": pick(
                    [
                        None,
                        "",
                        " ",
                        'a;"b"',
                        "two\nlines",
                        "cr\r\nlf\r",
                        "back\\",
                        "#1",
                        '"',
                        "NULL",
                    ]
                ),
                "company_domain": self.untidy(
                    pick([None, *_DOMAINS, "silent.example", "quiet.example"])
                ),
                "employees": pick([None, 250, 251, 9000]),
                "seconds_on_site": pick([None, 59, 60, 61, 500]),
                "page_count": pick([None, 2, 3, 8, 9]),
                "pages_viewed": pick(
                    [
                        None,
                        *[
                            ",".join(
                                make_url() for _ in range(pick([0, 1, 2, 3, 8, 14]))
                            )
                        ]
                        * 9,
                    ]
                ),
                "utm_params": pick(utm_params),
            }
            for _ in range(220)
        ]
        files = [
            "A Visitors Export 2025-01-30 (1).csv",
            "Visitors Export 2025-02-30 2025-01-01.csv",
        ]
        files = [*files, "Visitors Export.csv"] * 3
        files += [
            "_ü: Visitors Export 2025-03-01 100%.csv",
            "visitors export.csv",
            "Visitors Export.CSV",
        ]
        return [
            visit | {"export_file": pick(files)}
            for visit in self.with_copies([*visits, {}, {}])
        ]

    def leads(self) -> list[dict]:
        pick = self.pick
        sizes = [
            None,
            "",
            "none",
            "0",
            "007",
            "9",
            "10",
            "20-40",
            "-49",
            "50",
            "1,200",
            "499",
            "500",
            "９",
            "8" * 400,
        ]
        flags = (
            "booked",
            "canceled",
            "company_match",
            "calendar_shown",
            "has_recording",
        )
        return [
            {
                "lead_id": lead_id,
                "submitted_at": self.time() + timedelta(pick([0] * 12 + [-30, 5])),
                "email": self.email(),
                "visitor_id": pick(_VISITORS),
                "routing_team": pick(
                    [
                        None,
                        "",
                        "enterprise",
                        "enterprise",
                        "Enterprise",
                        "growth",
                        "unknown",
                    ]
                ),
                "crm_tier": pick([None, "small", "enterprise", "Enterprise"]),
                "heard_about": self.untidy(
                    pick(
                        [
                            None,
                            "",
                            "google_search",
                            "chatgpt",
                            "recommendation",
                            "other",
                        ]
                    )
                ),
                "utm_source": pick([None, "", "google", "Google"]),
                "size_text": pick(sizes),
                "locale": pick([None, "", "en", "es"]),
                "industry": pick(
                    [None, "", "😀", "～", *(f"trade {number}" for number in range(20))]
                ),
                **{flag: pick(_FLAGS) for flag in flags},
            }
            for lead_id in range(260)
        ]

    def deals(self) -> list[dict]:
        return [
            {
                "deal_id": deal_id,
                "lead_id": self.pick([None, -1, *self.random.choices(range(60), k=8)]),
                "created_at": self.time(),
                "deal_segment": self.pick([None, "", "small", "mid", "(no segment)"]),
                "deal_stage": self.pick(_STAGES),
                "amount_cents": self.pick([None, 0, 100]),
            }
            for deal_id in range(200)
        ]

    def sales_calls(self) -> list[dict]:
        def make_labels() -> list | None:
            labels = [
                self.untidy(label)
                for label in self.random.choices([None, "", " ", *"abcdefgh"], k=5)
            ]
            return self.pick([None, [], labels, labels])

        def make_analysis() -> dict:
            labels_by_topic = {
                topic: make_labels()
                for topic in ("objections", "competitors", "feature_gaps")
            }
            return labels_by_topic | {"judged_stage": self.pick(_STAGES)}

        return [
            {
                "call_id": call_id,
                "deal_id": self.pick([None, -1, *self.random.choices(range(50), k=8)]),
                "held_at": self.time(self.pick([0, 7])),
                "analysis": self.pick([None, {}, *[make_analysis()] * 6]),
            }
            for call_id in range(150)
        ]

    def signups(self) -> list[dict]:
        return [
            {"account_id": i, "created_at": self.time(), "email": self.email()}
            for i in range(60)
        ]

    def charges(self) -> list[dict]:
        charges = [
            {
                "charge_id": charge_id,
                "account_id": self.pick([None, *range(20)]),
                "ts": self.time(),
                "amount_cents": self.pick([0, -100, 100, 2**40]),
                "status": self.pick(["succeeded", "succeeded", "Succeeded", "failed"]),
            }
            for charge_id in range(60)
        ]
        return self.with_copies(charges)

    def product_usage(self) -> list[dict]:
        return [
            {
                "account_id": self.pick(range(50, 66)),
                "usage_date": _START.date() + timedelta(self.pick(range(120))),
                "used_seconds": self.pick([None, 0, -60, 60, 90]),
            }
            for _ in range(120)
        ]

    def search_clicks(self) -> list[dict]:
        queries = [
            None,
            "",
            "(unknown)",
            "a@b.example",
            "café",
            *(f"query {number}" for number in range(12)),
        ]
        return [
            {
                "query": self.untidy(self.pick(queries)),
                "landing_path": self.pick([*_PATHS, None, "/never-visited"]),
                "click_date": self.time().date(),
                "clicks": self.pick([None, -2, 0, 0, 1, 1, 5]),
            }
            for _ in range(200)
        ]


def write_table(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema. Columns missing from a row are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in TABLES[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{table}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Generate all input tables and write them to `data_dir`."""
    generator = _TableGenerator(seed)
    for table in TABLES:
        write_table(data_dir, table, getattr(generator, table)())
