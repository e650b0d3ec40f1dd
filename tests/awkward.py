"""Generate small edge-case tables with ties, nulls, duplicates, cycles, hot keys and boundary values.

All data is synthetic, including the deliberately malformed strings.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from tests.helpers import at, write_tables
from tillmark.sources import schemas
from tillmark.sources.schemas import BILLING_TABLES, SOURCE_COLUMNS, ColumnType

DECLARED_COLUMNS = SOURCE_COLUMNS | BILLING_TABLES

ROW_COUNTS = {
    "organizations": 90,
    "card_transactions": 2500,
    "chargebacks": 400,
    "payments": 1500,
    "subscriptions": 300,
    "customer_health_scores": 900,
    "kyc_kyb_check_steps": 500,
    "sanctions_screenings": 200,
    "support_tickets": 700,
    "marketing_campaigns": 6,
    "campaign_attributions": 500,
    "kyc_kyb_checks": 110,
    "payment_methods": 100,
    "bills": 150,
    "invoices": 150,
    "billing_payments": 700,
    "fx_rates": 120,
}

# Maps each foreign key column to the source it references.
FOREIGN_KEYS = {
    "organization_id": "organizations",
    "primary_organization_id": "organizations",
    "partner_id": "partnerships",
    "current_plan_id": "plans",
    "plan_id": "plans",
    "industry_id": "industries",
    "signup_campaign_id": "marketing_campaigns",
    "marketing_campaign_id": "marketing_campaigns",
    "mcc_id": "mcc_codes",
    "processor_id": "processors",
    "parent_transaction_id": "card_transactions",
    "card_transaction_id": "card_transactions",
    "sanctions_screening_id": "sanctions_screenings",
    "upgraded_from_subscription_id": "subscriptions",
    "kyc_kyb_check_id": "kyc_kyb_checks",
    "document_id": "billing_documents",
    ("billing_payments", "payment_id"): "payments",
}

# Candidate values keyed by column or (source, column). Listing a value twice doubles its sampling weight.
COLUMN_VALUE_CHOICES = {
    "display_name": ["Acme"] * 9
    + ["[Internal] Ops", " [Internal]", "[internal]", "Öl"],
    "account_status": [
        "active",
        "active",
        "past_due",
        "suspended",
        "churned",
        "churned",
        "kyc_stalled",
    ],
    "transaction_type": ["sale"] * 8
    + ["refund", "refund", "void", "auth", "capture", "Sale"],
    ("card_transactions", "outcome"): ["approved"] * 6
    + ["declined"] * 4
    + ["approved "],
    ("sanctions_screenings", "outcome"): ["clear"] * 30
    + ["potential_match"] * 9
    + ["confirmed_match", ""],
    ("payments", "status"): ["completed"] * 5
    + ["initiated", "processing", "failed", "returned", "lost"],
    ("chargebacks", "status"): ["won", "lost", "accepted", "open"],
    ("subscriptions", "status"): ["active", "active", "past_due", "canceled", "paused"],
    ("kyc_kyb_check_steps", "status"): [
        "passed",
        "passed",
        "failed",
        "failed",
        "skipped",
    ],
    ("support_tickets", "status"): ["open", "resolved", "closed", "Closed"],
    ("bills", "status"): ["received", "approved", "disputed", "paid", "voided", "sent"],
    ("invoices", "status"): [
        "sent",
        "overdue",
        "partially_paid",
        "write_off",
        "draft",
        "approved",
    ],
    ("billing_documents", "currency_code"): [
        "USD",
        "USD",
        "USD",
        "EUR",
        "EUR",
        "GBP",
        "eur",
        "CHF",
    ],
    ("billing_documents", "amount"): [25.0, 25.005, 25.01, 800.0, 0.0, -25.0],
    ("fx_rates", "currency_code"): ["EUR", "EUR", "EUR", "GBP", "USD", "gbp"],
    "usd_per_unit": [1.08, 1.123456, 0.9, 1.27, 0.0, -1.0],
    ("industries", "name"): ["Subscription Box / DTC Recurring", "Retail"],
    ("processors", "name"): ["Helios Acquiring", "Other"],
    "direction": ["outbound"] * 5 + ["inbound", "OUT"],
    "reason_category": ["fraud", "consumer_dispute", "other"],
    "step_name": [
        "personal_details",
        "company_details",
        "legal_details",
        "legal_details",
        "industry",
        "x",
    ],
    "failure_reason": ["a_reason", "Z_reason", "échec", "\U0001f6ab", "Ａ"],
    "health_band": ["green", "green", "yellow", "red"],
    "primary_risk_signal": ["sleeping", "low_volume"],
    "screening_list_version": ["v2026.03", "V2026.03", "v2025.09"],
    "feature_area": ["ocr_upload", "ocr_upload", "login", "", "login "],
    "priority": ["low", "high", "urgent", "High"],
    "sentiment": ["negative", "neutral"],
    "attribution_model": ["last_touch", "last_touch", "linear"],
    "campaign_type": ["referral", "content"],
    "tier": ["starter", "growth", "pilot"],
    "currency_code": ["USD", "USD", "USD", "EUR"],
    "card_last4": ["0001", "0042", "1234", "9999"],
    "custom_pricing_json": [
        '{"unlimited_usage": true}',
        '{"unlimited_usage":true}',
        '"unlimited\nusage": true',
    ],
    "amount": [25.0, 25.0, 25.0, 0.1, 0.0, -25.0],
    "churn_risk_score": [0.0, 0.1, 0.3, 0.6, 0.69, 0.7, 0.9, 1.0],
    "risk_score": [0.001, 0.125, 0.57, 0.987],
    "typical_chargeback_rate": [0.0125, 0.25, 0.5],
    "included_payments_count": [0, 1, 2],
    "linked_release_id": [520000018, 520000019],
    "counterparty_id": [7] * 250 + list(range(100, 400)),
    "user_id": [7] * 20 + list(range(100, 1600)),
    "time_to_resolution_seconds": [-18, 0, 18, 54, 3600, 86399],
}

BOUNDARY_TIMESTAMPS = [
    "2024-02-29",
    "2024-11-01",
    "2025-01-01",
    "2025-03-09 02:30",
    "2025-08-15",
    "2025-08-25",
]
BOUNDARY_TIMESTAMPS += ["2026-01-01", "2026-04-01", "2026-06-01", "2026-06-30"]
TIME_OFFSETS = [
    timedelta(microseconds=1),
    timedelta(hours=6),
    timedelta(hours=73),
    timedelta(hours=120),
]
TIME_OFFSETS += [timedelta(minutes=minutes) for minutes in (0, 0, 0, 9, 10, 19, 29)]
TIME_OFFSETS += [timedelta(days=days) for days in (1, 7, 28, 89, 90, 91, 120)]

MALFORMED_VALUES = [
    "",
    "  ",
    "n/a",
    "#4471",
    "$4.50",
    "2025-02-30 10:00:00",
    "0x1A",
    "1e999",
    "NaN",
    "1d",
    "7\n",
]
MALFORMED_VALUES += [
    "2025-1-1",
    "2025-01-01 24:00:00",
    "2025-01-01 10:00",
    "2025-01-01T",
    "\t2025-01-01",
]

SOURCES_WITH_DUPLICATES = [
    "card_transactions",
    "chargebacks",
    "payments",
    "kyc_kyb_check_steps",
    "sanctions_screenings",
]
SOURCES_WITH_DUPLICATES += [*schemas.SHARED_TABLES["org_records"], "billing_payments"]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    sources = {}
    for source, columns in DECLARED_COLUMNS.items():
        ids = list(_id_range(source))
        if source == "payments":
            ids += rng.sample(ids, 300) + [ids[0]] * 40
        records = [
            {
                name: _value(rng, source, name, col_type)
                for name, col_type in columns.items()
            }
            | {"id": id_}
            for id_ in ids
        ]
        records = list(
            {
                (record["id"], record.get("loaded_at")): record for record in records
            }.values()
        )
        if source in SOURCES_WITH_DUPLICATES:
            records += rng.choices(records, k=len(records) // 10) + records[:1] * 7
        rng.shuffle(records)
        sources[source] = records
    unknown_source_records = [{"id": 1, "source_name": "Users", "created_at": "n/a"}]
    return write_tables(folder, **sources, org_records=unknown_source_records)


def _id_range(source: str) -> Sequence[int]:
    if source == "billing_documents":
        return [*_id_range("bills")[5:], *_id_range("invoices")[5:], 1]
    start_id = (
        310000016
        if source == "marketing_campaigns"
        else 10_000 * (list(DECLARED_COLUMNS).index(source) + 1)
    )
    return range(start_id, start_id + ROW_COUNTS.get(source, 5))


def _value(rng: random.Random, source: str, column: str, col_type: ColumnType):
    if column != "loaded_at" and rng.random() < 0.06:
        return None
    if col_type.as_text and rng.random() < 0.06:
        return rng.choice(MALFORMED_VALUES)
    value = _random_value(rng, source, column, col_type)
    return _format_raw_value(rng, value) if col_type.as_text else value


def _random_value(rng: random.Random, source: str, column: str, col_type: ColumnType):
    if referenced_source := FOREIGN_KEYS.get(
        (source, column), FOREIGN_KEYS.get(column)
    ):
        ids = _id_range(referenced_source)
        return rng.choices([ids[0], ids[-1] + 1, rng.choice(ids)], [30, 5, 65])[0]
    if choices := COLUMN_VALUE_CHOICES.get(
        (source, column), COLUMN_VALUE_CHOICES.get(column)
    ):
        return rng.choice(choices)
    timestamp = at(rng.choice(BOUNDARY_TIMESTAMPS)) + rng.choice([-1, 1]) * rng.choice(
        TIME_OFFSETS
    )
    return {
        "string": rng.choice(["a", "a", "b", "A"]),
        "boolean": rng.random() < 0.5,
        "bigint": rng.choice([-1, 0, 4, 5, 14, 15, 80]),
        "double": rng.choice(
            [
                0.0,
                0.1,
                0.2,
                -0.3,
                1.005,
                29.0,
                57.0,
                800.0,
                round(rng.uniform(-5, 900), 2),
            ]
        ),
        "date": timestamp.date(),
        "timestamp_ntz": timestamp,
    }[col_type.type.simpleString()]


def _format_raw_value(rng: random.Random, value) -> str:
    representations = [str(value), str(value), f" {value} "]
    if isinstance(value, datetime):
        representations += [
            f"{value.isoformat()}Z",
            f"{value} UTC",
            f"{value + timedelta(hours=5, minutes=30)}+05:30",
            f"{(value - timedelta(hours=8)).isoformat()}-08:00",
        ]
    return rng.choice(representations)
