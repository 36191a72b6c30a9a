"""Tests for the table and CSV readers. The addresses and malformed records are synthetic."""

import csv
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from clickwalk.errors import MissingSettingError, SchemaError
from clickwalk.reports import exports, lead_records
from clickwalk.sources.csv_files import (
    read_lead_outcomes,
    read_lead_pages,
    read_visitor_exports,
)
from clickwalk.sources.schemas import EXPORTED_VISIT
from clickwalk.sources.tables import Tables, enforce_schema
from tests.builders import SITE, START, rows, write_csv

VISIT = {
    "visited_at": datetime(2025, 3, 9, 2, 30, 0, 123456),
    "company_name": ' A; "B"\nand\\ Söhne ',
    "company_domain": "firm.example",
    "employees": 300,
    "seconds_on_site": None,
    "page_count": 2,
    "pages_viewed": "https://www.example.com/,https://www.example.com/gate",
    "utm_params": None,
}


def test_enforce_schema_reports_all_missing_and_mistyped_columns(awkward):
    invalid_events = awkward.web_events.drop("host").withColumn(
        "session_id", F.lit("1")
    )
    with pytest.raises(SchemaError, match="session_id is string .* host is missing"):
        enforce_schema(invalid_events, "web_events")


def test_enforce_schema_converts_timestamps_to_utc_and_widens_integers(spark):
    signups = spark.sql(
        "SELECT 1 AS account_id, TIMESTAMP '2025-03-09 02:30:00.5Z' AS created_at, 'a' AS email, 2 AS x"
    )
    assert rows(enforce_schema(signups, "signups")) == [
        (1, datetime(2025, 3, 9, 2, 30, 0, 500_000), "a")
    ]


def test_tables_require_data_dir(spark):
    with pytest.raises(MissingSettingError, match="data_dir"):
        Tables.in_folder(spark, "")


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_outcomes_are_read_by_header_and_deduplicated_to_latest_record(
    spark, tmp_path, encoding
):
    records = [
        {
            "status": "Not Scheduled",
            "email": " A@Firm.example",
            "line_no": 9,
            "heard_about": " chatgpt ",
        },
        {
            "status": "Cancelled",
            "email": "a@firm.example",
            "line_no": 2,
            "heard_about": "google_search",
        },
        {"status": "Cancelled\n", "email": "b@firm.example", "line_no": 3},
        {"status": "Cancelled", "email": " ", "line_no": 4},
    ]
    outcomes = read_lead_outcomes(
        spark, write_csv(tmp_path / "outcomes.csv", records, encoding=encoding)
    )
    assert rows(
        lead_records.get_latest_outcomes(outcomes), "email", "outcome", "origin"
    ) == [
        ("a@firm.example", "lost", "chatgpt"),
        ("b@firm.example", "booked", "other / unlisted"),
    ]


def test_latest_outcome_falls_back_to_file_order_without_line_numbers(spark, tmp_path):
    records = [
        {"email": "a", "status": "Not Scheduled"},
        {"email": "a", "status": "Meeting Scheduled"},
    ]
    outcomes = read_lead_outcomes(spark, write_csv(tmp_path / "outcomes.csv", records))
    assert rows(lead_records.get_latest_outcomes(outcomes), "outcome") == [("booked",)]


@pytest.mark.parametrize(
    ("quoting", "line_end"), [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
)
def test_quoted_newlines_are_preserved_across_input_splits(
    spark, tmp_path, configure, quoting, line_end
):
    configure("spark.sql.files.maxPartitionBytes", 8000)
    rng = Random(1)
    tokens = [*["a", '"', ",", "\n", "\r\n", "\r"] * 3, *" \t\\#\0\ufeff😀"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(4000)]
    records = [
        {
            "page": texts[n],
            "ts_utc": "t",
            "dwell_s": f"{n:04d}",
            "session_key": texts[-n],
        }
        for n in range(2000)
    ]
    path = write_csv(
        tmp_path / "pages.csv",
        records,
        "utf-8-sig",
        quoting=quoting,
        lineterminator=line_end,
    )
    pages = read_lead_pages(spark, path)
    assert len(pages.inputFiles()) > 3
    assert rows(pages, "dwell_s", "page", "session_key", "unparsed") == [
        (record["dwell_s"], record["page"], record["session_key"], None)
        for record in records
    ]


def test_stray_quote_does_not_corrupt_other_records(spark, tmp_path):
    lines = [
        's,t,"/unclosed,1',
        *(f"s,t,/{n},1" for n in range(100)),
        's,t,/5" disk,1',
        "s,t",
        's,t,"/a\nb",1',
    ]
    (tmp_path / "pages.csv").write_text(
        "\n".join(["session_key,ts_utc,page,dwell_s", *lines])
    )
    actual = rows(
        read_lead_pages(spark, str(tmp_path / "pages.csv")),
        "line_no",
        "page",
        "unparsed",
    )
    assert [row[1:] for row in actual] == [
        (None, lines[0]),
        *((f"/{n}", None) for n in range(100)),
        ('/5" disk', None),
        (None, "s,t"),
        ("/a\nb", None),
    ]


def test_multiline_values_have_no_line_limit(spark, tmp_path, at_scale, configure):
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    pages = ["/", "a, b\n" * 30_000, '""\n' * 50]
    records = [
        {"session_key": "s", "ts_utc": START, "page": page, "dwell_s": 1}
        for page in pages
    ]
    parsed = read_lead_pages(spark, write_csv(tmp_path / "pages.csv", records))
    assert rows(parsed, "line", "page", "fault") == [
        (2, pages[0], None),
        (3, pages[1], None),
        (30_004, pages[2], None),
    ]


def test_records_between_stray_quotes_are_recovered_and_counted(spark, tmp_path):
    pages = dict(enumerate(f"/{n}" for n in range(1000)))
    pages |= {
        1: '"/a',
        900: '/tv-55"',
        950: '"/b',
        951: '/c"',
        960: '"/d',
        961: '"/e,f"',
        962: '/g"',
    }
    lines = [f"pat@firm.example,s,{START},{page},1" for page in pages.values()]
    (tmp_path / "pages.csv").write_text(
        "\n".join(["email,session_key,ts_utc,page,dwell_s", *lines])
    )
    parsed = read_lead_pages(spark, str(tmp_path / "pages.csv"))
    expected = pages | {1: None, 950: None, 960: None, 961: "/e,f"}
    assert rows(parsed, "line", "page") == [
        (n + 2, page) for n, page in expected.items()
    ]
    assert rows(
        parsed.where(F.col("fault").isNotNull()),
        "line",
        "fault",
        "swallowed",
        "unparsed",
    ) == [
        (n + 2, "a stray quote", recovered_count, lines[n])
        for n, recovered_count in ((1, 899), (950, 1), (960, 1))
    ]


def test_outcome_files_use_their_own_headers_and_report_malformed_records(
    spark, tmp_path
):
    (tmp_path / "first.csv").write_text(
        "\nemail,status\na,Cancelled\n\nemail,status\nb,\n"
    )
    (tmp_path / "second.csv").write_text('"Note, free",Status,Email\nx,Cancelled,c\n')
    actual = rows(
        read_lead_outcomes(spark, str(tmp_path)), "line_no", "email", "status"
    )
    assert [row[1:] for row in actual] == [
        ("a", "Cancelled"),
        ("b", None),
        ("c", "Cancelled"),
    ]
    (tmp_path / "third.csv").write_text('email,status\na,"Cancelled\nb,Cancelled,\n')
    with pytest.raises(
        SchemaError, match=r"third.csv has an unclosed quote in line 2 \(1 of 2\)"
    ):
        read_lead_outcomes(spark, str(tmp_path))


def test_malformed_page_records_are_rejected_with_reason(spark, tmp_path):
    valid_record = {
        "email": "a",
        "session_key": "1",
        "ts_utc": "2025-03-03 12:00:00",
        "page": "/",
        "dwell_s": " +7 ",
    }
    overrides = [
        {},
        {"dwell_s": ""},
        {"ts_utc": "2025-02-30 12:00:00"},
        {"page": "\t"},
        {"dwell_s": "1.5"},
    ]
    records = [
        valid_record | override | {"line_no": line_no}
        for line_no, override in enumerate(overrides)
    ]
    pages = read_lead_pages(spark, write_csv(tmp_path / "pages.csv", records))
    assert rows(lead_records.clean_lead_views(pages, SITE), "line_no", "dwell_s") == [
        (0, 7),
        (1, 0),
    ]
    assert rows(lead_records.get_rejected_records(pages), "line_no", "reason") == [
        (2, "malformed time"),
        (3, "missing page"),
        (4, "malformed dwell"),
    ]


def test_page_file_missing_required_columns_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="session_key, dwell_s"):
        read_lead_pages(
            spark, write_csv(tmp_path / "pages.csv", [{"ts_utc": "", "page": "/"}])
        )


def test_each_export_file_is_parsed_with_its_own_header(spark, tmp_path):
    reordered = {"note": "ignored", **dict(reversed(VISIT.items()))}
    write_csv(tmp_path / "A Visitors Export (1).csv", [VISIT, VISIT], delimiter=";")
    write_csv(
        tmp_path / "B+ Visitors Export.csv",
        [reordered],
        "utf-8-sig",
        delimiter=";",
        quoting=csv.QUOTE_ALL,
    )
    write_csv(tmp_path / "Watchlist.csv", [VISIT], delimiter=";")
    records, file_count = read_visitor_exports(spark, str(tmp_path))
    assert file_count == 2
    assert rows(records, "export_file") == [("A Visitors Export (1).csv",)] * 2 + [
        ("B+ Visitors Export.csv",)
    ]
    assert rows(exports.deduplicate_visits(records), *EXPORTED_VISIT, "copies") == [
        (*VISIT.values(), 3)
    ]


def test_title_case_export_headers_are_normalized(spark, tmp_path):
    title_case_record = {
        name.replace("_", " ").title(): value for name, value in VISIT.items()
    }
    write_csv(tmp_path / "Visitors Export.csv", [title_case_record], delimiter=";")
    assert rows(read_visitor_exports(spark, str(tmp_path))[0], *EXPORTED_VISIT) == [
        tuple(VISIT.values())
    ]


def test_export_file_with_missing_columns_is_reported(spark, tmp_path):
    write_csv(tmp_path / "Visitors Export.csv", [VISIT], delimiter=";")
    write_csv(
        tmp_path / "Short Visitors Export.csv", [{"pages_viewed": "x"}], delimiter=";"
    )
    with pytest.raises(SchemaError, match="Short.*visited_at"):
        read_visitor_exports(spark, str(tmp_path))


def test_export_file_without_header_raises_schema_error(spark, tmp_path):
    (tmp_path / "Visitors Export.csv").write_text("a;b\n")
    with pytest.raises(SchemaError, match="lacks the columns"):
        read_visitor_exports(spark, str(tmp_path))


def test_embedded_newlines_are_preserved_regardless_of_file_line_endings(
    spark, tmp_path
):
    visit = VISIT | {"company_name": "A\r\nB\nC\r", "utm_params": "last\r"}
    for name, line_end in (("Unix", "\n"), ("Windows", "\r\n")):
        path = tmp_path / f"{name} Visitors Export.csv"
        write_csv(
            path, [visit], delimiter=";", lineterminator=line_end, quoting=csv.QUOTE_ALL
        )
    records, _ = read_visitor_exports(spark, str(tmp_path))
    assert rows(exports.deduplicate_visits(records), *EXPORTED_VISIT, "copies") == [
        (*visit.values(), 2)
    ]


def test_single_export_file_is_split_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 60_000)
    visits = [
        VISIT | {"employees": n, "company_name": ("A\r\nB", "C", 'D;"\n\n')[n % 3]}
        for n in range(3000)
    ]
    write_csv(tmp_path / "Visitors Export.csv", visits, "utf-8-sig", delimiter=";")
    records, file_count = read_visitor_exports(spark, str(tmp_path))
    assert file_count == 1 and len(records.inputFiles()) > 3
    assert sorted(rows(records, *EXPORTED_VISIT), key=lambda row: row[3]) == [
        tuple(v.values()) for v in visits
    ]


def test_export_file_with_unclosed_quote_is_reported(spark, tmp_path):
    lines = [
        ";".join(EXPORTED_VISIT),
        ";Firm;;;;;;",
        ';"Unclosed;;;;;;',
        ";Other;;;;;;",
    ]
    (tmp_path / "Visitors Export.csv").write_text("\n".join(lines))
    with pytest.raises(
        SchemaError, match="Visitors Export.csv has an unclosed quote in line 3"
    ):
        read_visitor_exports(spark, str(tmp_path))


def test_export_file_that_spark_treats_as_hidden_is_reported(spark, tmp_path):
    write_csv(tmp_path / "_3 Visitors Export.csv", [VISIT], delimiter=";")
    with pytest.raises(SchemaError, match="_3 Visitors Export.csv must be renamed"):
        read_visitor_exports(spark, str(tmp_path))
