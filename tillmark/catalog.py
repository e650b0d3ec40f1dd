"""Registry of the 17 models, with their inputs, build functions and storage layouts."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame

from tillmark.marts.activation_funnel import activation_funnel
from tillmark.marts.campaign_churn import campaign_cohort_churn
from tillmark.marts.card_interchange import INTERCHANGE_GRAIN, card_interchange
from tillmark.marts.chargeback_rate import chargeback_rate
from tillmark.marts.org_summary import org_summary
from tillmark.marts.support_load import SUPPORT_GRAIN, support_load
from tillmark.marts.time_spine import time_spine
from tillmark.staging.accounts import (
    stage_campaigns,
    stage_health_scores,
    stage_organizations,
    stage_subscriptions,
)
from tillmark.staging.compliance import stage_kyc_steps, stage_screenings
from tillmark.staging.support import stage_tickets
from tillmark.staging.transactions import (
    stage_card_transactions,
    stage_chargebacks,
    stage_payments,
)
from tillmark.storage.tables import TableLayout

STAGING = "staging"
MART = "mart"

ORG_SUMMARY = "mart_org_summary"
CAMPAIGN_CHURN = "mart_campaign_cohort_churn"
ACTIVATION_FUNNEL = "mart_activation_funnel"
CARD_INTERCHANGE = "mart_card_interchange_by_processor_month"
CHARGEBACK_RATE = "mart_chargeback_rate_by_industry_month"
SUPPORT_LOAD = "mart_support_tickets_by_feature_week"
TIME_SPINE = "time_spine"


@dataclass(frozen=True)
class Model:
    """A staging view or a materialized mart.

    `build` takes the DataFrames named in `inputs`, in that order, and whichever of `spark`, `as_of`
    and `settings` it declares. `grain` lists the columns that identify a mart row, and `control_column`
    is summed to reconcile a stored table.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    area: str | None = None
    layout: TableLayout = TableLayout()
    control_column: str | None = None
    grain: tuple[str, ...] = ()

    @property
    def tags(self) -> set[str]:
        return {self.layer, self.area} - {None}

    def apply(self, inputs: Sequence[DataFrame], **options: Any) -> DataFrame:
        """Build the model from its inputs, passing only the options that `build` accepts."""
        parameters = signature(self.build).parameters
        return self.build(
            *inputs,
            **{key: value for key, value in options.items() if key in parameters},
        )


# Topologically sorted: every model is listed after its dependencies.
_MODELS = (
    Model("stg_organizations", STAGING, stage_organizations, ("organizations",)),
    Model("stg_payments", STAGING, stage_payments, ("payments",)),
    Model(
        "stg_card_transactions",
        STAGING,
        stage_card_transactions,
        ("card_transactions",),
    ),
    Model("stg_chargebacks", STAGING, stage_chargebacks, ("chargebacks",)),
    Model("stg_subscriptions", STAGING, stage_subscriptions, ("subscriptions",)),
    Model(
        "stg_customer_health_scores",
        STAGING,
        stage_health_scores,
        ("customer_health_scores",),
    ),
    Model("stg_kyc_check_steps", STAGING, stage_kyc_steps, ("kyc_kyb_check_steps",)),
    Model(
        "stg_sanctions_screenings", STAGING, stage_screenings, ("sanctions_screenings",)
    ),
    Model("stg_support_tickets", STAGING, stage_tickets, ("support_tickets",)),
    Model(
        "stg_marketing_campaigns", STAGING, stage_campaigns, ("marketing_campaigns",)
    ),
    Model(
        ORG_SUMMARY,
        MART,
        org_summary,
        inputs=(
            "stg_organizations",
            "stg_subscriptions",
            "stg_customer_health_scores",
            "plans",
            "partnerships",
            "industries",
        ),
        area="acquisition",
        layout=TableLayout(
            "org_created_month",
            ("account_status", "plan_tier", "partner_short_code"),
            "org_id",
        ),
        control_column="mrr_usd",
        grain=("org_id",),
    ),
    Model(
        CAMPAIGN_CHURN,
        MART,
        campaign_cohort_churn,
        inputs=("stg_marketing_campaigns", "campaign_attributions", ORG_SUMMARY),
        area="acquisition",
        control_column="attributed_orgs",
        grain=("campaign_id",),
    ),
    Model(
        ACTIVATION_FUNNEL,
        MART,
        activation_funnel,
        inputs=(
            ORG_SUMMARY,
            "stg_kyc_check_steps",
            "stg_payments",
            "kyc_kyb_checks",
            "payment_methods",
        ),
        area="activation",
        layout=TableLayout(
            None, ("partner_short_code", "signup_source", "plan_tier"), "org_id"
        ),
        control_column="legal_details_attempts",
        grain=("org_id",),
    ),
    Model(
        CARD_INTERCHANGE,
        MART,
        card_interchange,
        inputs=(
            "stg_card_transactions",
            "organizations",
            "processors",
            "mcc_codes",
            "plans",
            "partnerships",
        ),
        area="finance",
        layout=TableLayout("txn_month", ("processor_name", "mcc_category")),
        control_column="volume_usd",
        grain=INTERCHANGE_GRAIN,
    ),
    Model(
        CHARGEBACK_RATE,
        MART,
        chargeback_rate,
        inputs=(
            "stg_card_transactions",
            "stg_chargebacks",
            "organizations",
            "industries",
        ),
        area="risk",
        layout=TableLayout("txn_month", ("industry_name",)),
        control_column="chargeback_count",
        grain=("txn_month", "industry_name", "sector"),
    ),
    Model(
        SUPPORT_LOAD,
        MART,
        support_load,
        inputs=("stg_support_tickets",),
        area="product",
        layout=TableLayout("ticket_week", ("feature_area", "category")),
        control_column="ticket_count",
        grain=SUPPORT_GRAIN,
    ),
    Model(TIME_SPINE, MART, time_spine),
)

MODELS = {model.name: model for model in _MODELS}


def get_models_by_tag(*tags: str) -> list[Model]:
    """Return the models that match any of the tags (layers or business areas)."""
    return [model for model in _MODELS if model.tags.intersection(tags)]


def with_dependents(names: Iterable[str]) -> list[Model]:
    """Return the named models and all their direct and transitive dependents."""
    selected = set(names)
    unknown = selected - MODELS.keys()
    if unknown:
        raise KeyError(f"unknown model(s) {', '.join(sorted(unknown))}")
    for model in _MODELS:
        if selected.intersection(model.inputs):
            selected.add(model.name)
    return [model for model in _MODELS if model.name in selected]


def group_by_dependency_level(models: Iterable[Model]) -> list[list[Model]]:
    """Group models into build levels: staging, independent marts, then marts that depend on other marts.

    Models in the same level do not depend on each other and can be built concurrently.
    """
    models = list(models)
    mart_names = {model.name for model in models if model.layer == MART}
    levels = (
        [model for model in models if model.layer == STAGING],
        [
            model
            for model in models
            if model.layer == MART and mart_names.isdisjoint(model.inputs)
        ],
        [model for model in models if not mart_names.isdisjoint(model.inputs)],
    )
    return [level for level in levels if level]
