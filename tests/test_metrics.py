from datetime import date

import pytest

from tests.helpers import assert_same_results, rows
from tillmark.marts.tables import mart_chargeback_rate_by_industry_month
from tillmark.metrics.dashboards import metrics_chargeback
from tillmark.metrics.definitions import METRIC_SETS
from tillmark.metrics.query import MetricQuery, query_metrics
from tillmark.operators.frames import create_local_df
from tillmark.warehouse import Warehouse


@pytest.fixture
def rates(spark):
    data = [
        (date(2025, 1, 1), "retail", 1, 0.1),
        (date(2025, 2, 1), "retail", 1, 0.001),
        (None, None, 5, None),
    ]
    return create_local_df(
        spark,
        data,
        "txn_month date, sector string, chargeback_count bigint, chargeback_rate double",
    )


def test_metric_names_are_unique():
    names = [name for metric_set in METRIC_SETS for name in metric_set.metrics]
    assert len(names) == len(set(names)) == 25


@pytest.mark.parametrize("offer", METRIC_SETS, ids=lambda metric_set: metric_set.mart)
def test_every_metric_and_dimension_exists_in_its_mart(spark, empty, offer):
    query = MetricQuery(
        list(offer.metrics), [offer.entity, *offer.dimensions], offer.grain
    )
    result = query.over(Warehouse(spark, empty)[offer.mart])
    assert result.columns == [
        "metric_time",
        offer.entity,
        *offer.dimensions,
        *offer.metrics,
    ]


def test_average_rate_is_unweighted(rates):
    assert rows(MetricQuery(["avg_chargeback_rate"]).over(rates)) == [(0.0505,)]


def test_grand_total_is_distinguishable_from_null_group(rates):
    assert rows(
        MetricQuery(["total_chargebacks"], ["sector"], "year", with_total=True).over(
            rates
        )
    ) == [
        (False, None, None, 5),
        (False, date(2025, 1, 1), "retail", 2),
        (True, None, None, 7),
    ]
    assert rows(MetricQuery(["total_chargebacks"], with_total=True).over(rates)) == [
        (True, 7)
    ]


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ({"where": {"sector": "retail"}}, 2),
        ({"where": {"sector": None}}, 5),
        ({"where": {"sector": ["retail", None]}}, 7),
        ({"between": (date(2025, 2, 1), date(2025, 12, 1))}, 1),
    ],
)
def test_filters(rates, choice, expected):
    assert rows(MetricQuery(["total_chargebacks"], **choice).over(rates)) == [
        (expected,)
    ]


@pytest.mark.parametrize(
    ("choice", "named"),
    [
        ({"metrics": []}, "at least one"),
        ({"metrics": ["revenue"]}, "revenue"),
        ({"metrics": ["total_mrr", "avg_cac"]}, "avg_cac"),
        ({"metrics": ["total_mrr"], "group_by": ["sector"]}, "sector"),
        ({"metrics": ["total_mrr"], "where": {"city": "Oslo"}}, "city"),
        ({"metrics": ["total_mrr"], "grain": "week"}, "week"),
        ({"metrics": ["avg_csat_score"], "grain": "day"}, "day"),
        ({"metrics": ["avg_cac"], "grain": "hour"}, "hour"),
    ],
)
def test_rejects_unknown_names_and_unsupported_grains(choice, named):
    with pytest.raises(ValueError, match=named):
        MetricQuery(**choice)


def test_stored_mart_query_matches_dashboard_with_overrides(
    spark, awkward, empty, target
):
    mart_chargeback_rate_by_industry_month(spark, awkward, target)
    kwargs = {
        "metrics": ["total_chargeback_losses"],
        "group_by": ["industry_name"],
        "grain": "year",
    }
    assert_same_results(
        query_metrics(spark, empty, **kwargs, target=target),
        metrics_chargeback(spark, awkward, **kwargs),
    )
