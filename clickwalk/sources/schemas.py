"""Schemas of all inputs. Timestamps are in UTC and stored without a time zone."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

WEB_EVENTS: Schema = {
    "visitor_id": "string",
    "session_id": "bigint",
    "ts": "timestamp_ntz",
    "event_date": "date",
    "event_name": "string",
    "host": "string",
    "page_path": "string",
    "click_id": "string",
    "event_source": "string",
    "traffic_source": "string",
    "medium": "string",
    "campaign_tag": "string",
    "campaign_id": "string",
    "engagement_ms": "bigint",
    "loaded_at": "timestamp_ntz",
}

JOURNEY_PAGES: Schema = {
    "line_no": "bigint",
    "email": "string",
    "session_key": "string",
    "ts_utc": "string",
    "page": "string",
    "dwell_s": "string",
}

VISITOR_OUTCOMES: Schema = {
    "line_no": "bigint",
    "email": "string",
    "status": "string",
    "heard_about": "string",
    "submitted_at": "timestamp_ntz",
}

EXPORTED_VISIT: Schema = {
    "visited_at": "timestamp_ntz",
    "company_name": "string",
    "company_domain": "string",
    "employees": "bigint",
    "seconds_on_site": "bigint",
    "page_count": "bigint",
    "pages_viewed": "string",
    "utm_params": "string",
}

LEADS: Schema = {
    "lead_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "email": "string",
    "visitor_id": "string",
    "booked": "boolean",
    "canceled": "boolean",
    "routing_team": "string",
    "company_match": "boolean",
    "crm_tier": "string",
    "heard_about": "string",
    "utm_source": "string",
    "size_text": "string",
    "locale": "string",
    "industry": "string",
    "calendar_shown": "boolean",
    "has_recording": "boolean",
}

TABLES: Mapping[str, Schema] = {
    "web_events": WEB_EVENTS,
    "campaign_history": {
        "campaign_id": "bigint",
        "campaign_name": "string",
        "updated_at": "timestamp_ntz",
    },
    "campaign_stats": {
        "campaign_id": "bigint",
        "stat_date": "date",
        "cost_micros": "bigint",
        "ad_clicks": "bigint",
    },
    "journey_pages": JOURNEY_PAGES,
    "visitor_outcomes": VISITOR_OUTCOMES,
    "visitor_exports": {"export_file": "string", **EXPORTED_VISIT},
    "leads": LEADS,
    "deals": {
        "deal_id": "bigint",
        "lead_id": "bigint",
        "created_at": "timestamp_ntz",
        "deal_segment": "string",
        "deal_stage": "string",
        "amount_cents": "bigint",
    },
    "sales_calls": {
        "call_id": "bigint",
        "deal_id": "bigint",
        "held_at": "timestamp_ntz",
        "analysis": (
            "struct<objections:array<string>,competitors:array<string>,"
            "feature_gaps:array<string>,judged_stage:string>"
        ),
    },
    "signups": {
        "account_id": "bigint",
        "created_at": "timestamp_ntz",
        "email": "string",
    },
    "charges": {
        "charge_id": "bigint",
        "account_id": "bigint",
        "ts": "timestamp_ntz",
        "amount_cents": "bigint",
        "status": "string",
    },
    "product_usage": {
        "account_id": "bigint",
        "usage_date": "date",
        "used_seconds": "bigint",
    },
    "search_clicks": {
        "query": "string",
        "landing_path": "string",
        "click_date": "date",
        "clicks": "bigint",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
