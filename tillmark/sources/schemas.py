"""Declared schemas for the 23 raw sources and the billing tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class ColumnType:
    """A column's logical type, and whether the source stores it as a string."""

    type: DataType
    as_text: bool = False


STRING = ColumnType(StringType())
BOOLEAN = ColumnType(BooleanType())
BIGINT = ColumnType(LongType())
DOUBLE = ColumnType(DoubleType())
DATE = ColumnType(DateType())
TIMESTAMP = ColumnType(TimestampNTZType())
BIGINT_TEXT = ColumnType(LongType(), as_text=True)
DOUBLE_TEXT = ColumnType(DoubleType(), as_text=True)
DATE_TEXT = ColumnType(DateType(), as_text=True)
TIMESTAMP_TEXT = ColumnType(TimestampNTZType(), as_text=True)

ColumnTypes = Mapping[str, ColumnType]

# Sources stored in dedicated tables.
STANDALONE_TABLES: dict[str, ColumnTypes] = {
    "organizations": {
        "id": BIGINT,
        "legal_name": STRING,
        "display_name": STRING,
        "partner_id": BIGINT,
        "current_plan_id": BIGINT,
        "industry_id": BIGINT,
        "country_id": BIGINT,
        "account_status": STRING,
        "signup_source": STRING,
        "signup_campaign_id": BIGINT,
        "city": STRING,
        "state_or_region": STRING,
        "default_currency_code": STRING,
        "nps_score_latest": BIGINT,
        "churn_reason": STRING,
        "internal_notes": STRING,
        "created_at": TIMESTAMP,
        "activated_at": TIMESTAMP_TEXT,
        "trial_ended_at": TIMESTAMP_TEXT,
        "churned_at": TIMESTAMP_TEXT,
        "deleted_at": TIMESTAMP_TEXT,
    },
    "card_transactions": {
        "id": BIGINT,
        "organization_id": BIGINT,
        "payment_id": BIGINT_TEXT,
        "invoice_id": BIGINT_TEXT,
        "counterparty_id": BIGINT_TEXT,
        "mcc_id": BIGINT,
        "processor_id": BIGINT,
        "parent_transaction_id": BIGINT_TEXT,
        "transaction_type": STRING,
        "outcome": STRING,
        "currency_code": STRING,
        "amount": DOUBLE,
        "amount_usd": DOUBLE,
        "card_brand": STRING,
        "card_last4": STRING,
        "card_country": STRING,
        "card_funding_type": STRING,
        "interchange_amount": DOUBLE,
        "interchange_rate_bps": BIGINT,
        "platform_fee_amount": DOUBLE,
        "net_settlement_amount": DOUBLE,
        "risk_score": DOUBLE,
        "risk_decision": STRING,
        "three_ds_status": STRING,
        "avs_result": STRING,
        "cvv_result": STRING,
        "created_at": TIMESTAMP_TEXT,
        "settled_at": TIMESTAMP_TEXT,
        "loaded_at": TIMESTAMP,
    },
    "chargebacks": {
        "id": BIGINT,
        "card_transaction_id": BIGINT,
        "organization_id": BIGINT,
        "counterparty_id": BIGINT_TEXT,
        "dispute_case_id": BIGINT_TEXT,
        "reason_code": STRING,
        "reason_category": STRING,
        "status": STRING,
        "network": STRING,
        "dispute_amount": DOUBLE,
        "currency_code": STRING,
        "won_amount": DOUBLE,
        "lost_amount": DOUBLE,
        "received_at": TIMESTAMP_TEXT,
        "respond_by": TIMESTAMP_TEXT,
        "responded_at": TIMESTAMP_TEXT,
        "resolved_at": TIMESTAMP_TEXT,
        "loaded_at": TIMESTAMP,
    },
    "payments": {
        "id": BIGINT,
        "organization_id": BIGINT,
        "counterparty_id": BIGINT,
        "payment_method_id": BIGINT,
        "delivery_method_id": BIGINT,
        "processor_id": BIGINT_TEXT,
        "created_by_user_id": BIGINT_TEXT,
        "approved_by_user_id": BIGINT_TEXT,
        "sanctions_screening_id": BIGINT_TEXT,
        "direction": STRING,
        "status": STRING,
        "currency_code": STRING,
        "amount": DOUBLE,
        "amount_usd": DOUBLE,
        "platform_fee_amount": DOUBLE,
        "third_party_fee_amount": DOUBLE_TEXT,
        "memo": STRING,
        "risk_review_required": BOOLEAN,
        "risk_decision": STRING,
        "initiated_at": TIMESTAMP,
        "completed_at": TIMESTAMP_TEXT,
        "failed_at": TIMESTAMP_TEXT,
        "scheduled_for": TIMESTAMP_TEXT,
        "loaded_at": TIMESTAMP,
    },
    "subscriptions": {
        "id": BIGINT,
        "organization_id": BIGINT,
        "plan_id": BIGINT,
        "upgraded_from_subscription_id": BIGINT_TEXT,
        "status": STRING,
        "mrr_usd": DOUBLE,
        "arr_usd": DOUBLE,
        "discount_percent": DOUBLE,
        "auto_renew": BOOLEAN,
        "renewal_count": BIGINT,
        "cancel_reason": STRING,
        "custom_pricing_json": STRING,
        "started_at": TIMESTAMP_TEXT,
        "canceled_at": TIMESTAMP_TEXT,
        "converted_to_paid_at": TIMESTAMP_TEXT,
        "trial_started_at": TIMESTAMP_TEXT,
        "trial_ended_at": TIMESTAMP_TEXT,
    },
    "customer_health_scores": {
        "id": BIGINT,
        "organization_id": BIGINT,
        "score_date": DATE_TEXT,
        "health_score": BIGINT,
        "health_band": STRING,
        "churn_risk_score": DOUBLE,
        "primary_risk_signal": STRING,
        "login_count_7d": BIGINT,
        "login_count_30d": BIGINT,
        "payments_count_30d": BIGINT,
        "payment_volume_30d_usd": DOUBLE,
        "support_ticket_count_30d": BIGINT,
        "nps_latest": BIGINT,
        "days_since_last_payment": BIGINT,
        "days_since_last_login": BIGINT,
    },
    "kyc_kyb_check_steps": {
        "id": BIGINT,
        "kyc_kyb_check_id": BIGINT,
        "user_id": BIGINT_TEXT,
        "step_number": BIGINT,
        "step_name": STRING,
        "status": STRING,
        "failure_reason": STRING,
        "duration_seconds": BIGINT,
        "started_at": TIMESTAMP_TEXT,
        "completed_at": TIMESTAMP_TEXT,
    },
    "sanctions_screenings": {
        "id": BIGINT,
        "target_type": STRING,
        "target_id": BIGINT_TEXT,
        "organization_id": BIGINT,
        "reviewer_user_id": BIGINT_TEXT,
        "screening_list_version": STRING,
        "outcome": STRING,
        "match_score": DOUBLE,
        "matched_list": STRING,
        "review_outcome": STRING,
        "caused_payment_delay": BOOLEAN,
        "delay_seconds": BIGINT,
        "screened_at": TIMESTAMP_TEXT,
        "reviewed_at": TIMESTAMP_TEXT,
    },
    "support_tickets": {
        "id": BIGINT,
        "organization_id": BIGINT,
        "created_by_user_id": BIGINT_TEXT,
        "assigned_user_id": BIGINT_TEXT,
        "linked_release_id": BIGINT_TEXT,
        "channel": STRING,
        "subject": STRING,
        "category": STRING,
        "sub_category": STRING,
        "feature_area": STRING,
        "priority": STRING,
        "status": STRING,
        "sentiment": STRING,
        "csat_score": DOUBLE_TEXT,
        "message_count": BIGINT,
        "reopened_count": BIGINT,
        "escalated": BOOLEAN,
        "time_to_first_response_seconds": BIGINT,
        "time_to_resolution_seconds": BIGINT,
        "sla_breached": BOOLEAN,
        "created_at": TIMESTAMP_TEXT,
        "first_response_at": TIMESTAMP_TEXT,
        "resolved_at": TIMESTAMP_TEXT,
        "closed_at": TIMESTAMP_TEXT,
    },
    "marketing_campaigns": {
        "id": BIGINT,
        "name": STRING,
        "campaign_type": STRING,
        "channel": STRING,
        "target_segment": STRING,
        "utm_source": STRING,
        "utm_medium": STRING,
        "utm_campaign": STRING,
        "budget_usd": DOUBLE_TEXT,
        "spend_usd": DOUBLE_TEXT,
        "signups_count": BIGINT,
        "activated_count": BIGINT_TEXT,
        "churned_within_90d_count": BIGINT_TEXT,
        "cac_usd": DOUBLE_TEXT,
        "started_at": DATE_TEXT,
        "ended_at": DATE_TEXT,
    },
}

# Tables that store multiple sources, with `source_name` as the discriminator column.
SHARED_TABLES: dict[str, dict[str, ColumnTypes]] = {
    "lookups": {
        "plans": {
            "id": BIGINT,
            "tier": STRING,
            "base_price_usd": DOUBLE,
            "included_payments_count": BIGINT,
        },
        "partnerships": {
            "id": BIGINT,
            "name": STRING,
            "partner_short_code": STRING,
            "partnership_type": STRING,
        },
        "industries": {
            "id": BIGINT,
            "name": STRING,
            "sector": STRING,
            "typical_chargeback_rate": DOUBLE,
        },
        "processors": {"id": BIGINT, "name": STRING, "processor_type": STRING},
        "mcc_codes": {"id": BIGINT, "category": STRING, "risk_band": STRING},
    },
    "org_records": {
        "campaign_attributions": {
            "id": BIGINT,
            "organization_id": BIGINT,
            "marketing_campaign_id": BIGINT,
            "attribution_model": STRING,
            "touchpoint_at": TIMESTAMP,
        },
        "kyc_kyb_checks": {"id": BIGINT, "organization_id": BIGINT},
        "payment_methods": {
            "id": BIGINT,
            "organization_id": BIGINT,
            "created_at": TIMESTAMP_TEXT,
        },
        "users": {"id": BIGINT, "primary_organization_id": BIGINT},
        "counterparties": {"id": BIGINT, "organization_id": BIGINT},
        "registry_counterparties": {"id": BIGINT},
        "bills": {"id": BIGINT, "organization_id": BIGINT, "status": STRING},
        "invoices": {"id": BIGINT, "organization_id": BIGINT, "status": STRING},
    },
}

# Tables used only by the billing jobs. Builds do not read or require them.
BILLING_TABLES: dict[str, ColumnTypes] = {
    "billing_documents": {
        "id": BIGINT,
        "counterparty_id": BIGINT,
        "currency_code": STRING,
        "amount": DOUBLE,
        "issued_on": DATE,
        "due_on": DATE,
    },
    "billing_payments": {
        "id": BIGINT,
        "document_id": BIGINT,
        "payment_id": BIGINT,
        "amount": DOUBLE,
        "paid_on": DATE,
        "loaded_at": TIMESTAMP,
    },
    "fx_rates": {
        "id": BIGINT,
        "currency_code": STRING,
        "rate_date": DATE,
        "usd_per_unit": DOUBLE,
    },
}

SOURCE_COLUMNS: dict[str, ColumnTypes] = STANDALONE_TABLES | {
    source: columns
    for sources in SHARED_TABLES.values()
    for source, columns in sources.items()
}

SOURCE_TO_TABLE: dict[str, str] = {source: source for source in STANDALONE_TABLES} | {
    source: table for table, sources in SHARED_TABLES.items() for source in sources
}

TABLE_COLUMNS: dict[str, ColumnTypes] = (
    STANDALONE_TABLES
    | BILLING_TABLES
    | {
        table: {"source_name": STRING}
        | {
            name: col_type
            for cols in sources.values()
            for name, col_type in cols.items()
        }
        for table, sources in SHARED_TABLES.items()
    }
)


def text_columns(columns: ColumnTypes) -> ColumnTypes:
    """Return the columns that are stored as strings but have a different logical type."""
    return {name: col_type for name, col_type in columns.items() if col_type.as_text}


def stored_schema(table: str) -> StructType:
    """Return the physical schema of a table, with its `as_text` columns typed as strings."""
    return StructType(
        [
            StructField(name, StringType() if col_type.as_text else col_type.type)
            for name, col_type in TABLE_COLUMNS[table].items()
        ]
    )
