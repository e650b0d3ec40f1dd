"""Hand-computed cases for exchange rates, balances, reconciliation and payouts."""

from datetime import date

import pytest

from tests.helpers import at, collect_as_dict, rows
from tillmark.billing.balances import billing_month_end_close, receivables_aging
from tillmark.billing.cash_flow import cash_flow_outlook, settlement_curves
from tillmark.billing.reconciliation import payment_application_reconciliation
from tillmark.billing.settlement import chargebacks_in_usd, merchant_payout_ledger

day = date.fromisoformat

# EUR/USD is 2 from May 1 (published twice that day) and 3 from May 20. A zero rate is treated as missing.
RATES = [
    {"currency_code": "EUR", "rate_date": day(rate_date), "usd_per_unit": rate}
    for rate_date, rate in (
        ("2026-05-01", 9.0),
        ("2026-05-01", 2.0),
        ("2026-05-10", 0.0),
        ("2026-05-20", 3.0),
    )
]


def test_converts_chargebacks_at_fx_rates_effective_on_utc_dates(spark, tables):
    timestamps = {
        "received_at": "2026-05-20T01:00:00+02:00",
        "resolved_at": "2031-01-01",
    }
    eur_dispute = {
        "id": 1,
        "currency_code": "EUR",
        "dispute_amount": 10.0,
        "lost_amount": 4.0,
        **timestamps,
    }
    overrides = [
        {"received_at": "2026-04-30"},
        {"currency_code": "eur"},
        {"currency_code": "USD", "resolved_at": "n/a"},
    ]
    disputes = [
        eur_dispute,
        eur_dispute,
        *[
            eur_dispute | override | {"id": id_}
            for id_, override in enumerate(overrides, 2)
        ],
    ]
    result = chargebacks_in_usd(spark, tables(chargebacks=disputes, fx_rates=RATES))
    assert rows(
        result, "chargeback_id", "disputed_usd", "won_usd", "lost_usd", "fx_effect_usd"
    ) == [
        (1, 20.0, None, 12.0, 4.0),
        (2, None, None, 12.0, None),
        (3, None, None, None, None),
        (4, 10.0, None, 4.0, 0.0),
    ]


def test_ages_open_receivables_net_of_payments_before_as_of_date(spark, tables):
    document = {
        "currency_code": "EUR",
        "amount": 10.0,
        "issued_on": day("2026-01-01"),
        "due_on": day("2026-06-30"),
    }
    overrides = [
        {},
        {"due_on": day("2026-05-31")},
        {"due_on": day("2026-05-30")},
        {"due_on": day("2026-03-31")},
    ]
    overrides += [
        {"due_on": None, "currency_code": "CHF"},
        {"amount": 0.305},
        {"issued_on": day("2026-06-30")},
    ]
    payment = {"id": 1, "document_id": 1, "amount": 4.0, "paid_on": day("2026-06-29")}
    source_dir = tables(
        invoices=[{"organization_id": 1, "status": "sent"}] * len(overrides),
        billing_documents=[document | override for override in overrides],
        billing_payments=[
            *[payment, payment, payment | {"id": 2, "paid_on": day("2026-06-30")}],
            *[payment | {"id": 3, "document_id": 6, "amount": 0.3}],
        ],
        fx_rates=RATES,
    )
    assert rows(
        receivables_aging(spark, source_dir),
        "bucket",
        "document_count",
        "balance_usd",
        "unconverted_count",
    ) == [
        ("1-30", 1, 30.0, 0),
        ("31-60", 1, 30.0, 0),
        ("current", 1, 18.0, 0),
        ("over_90", 1, 30.0, 0),
        ("undated", 1, 0.0, 1),
    ]


def test_month_end_close_revalues_balance_and_rerun_restates_for_late_payment(
    spark, tables, target
):
    def run_close(*payments):
        source_dir = tables(
            bills=[{"organization_id": 1}, {"organization_id": 1, "status": "voided"}],
            billing_documents=[
                {"currency_code": "EUR", "amount": 10.0, "issued_on": day("2026-05-05")}
            ]
            * 2,
            billing_payments=[
                {"document_id": 1, "amount": amount, "paid_on": day(paid_on)}
                for amount, paid_on in payments
            ],
            fx_rates=RATES,
        )
        return [
            row[2:]
            for row in rows(
                billing_month_end_close(spark, source_dir, target, at("2026-08-01"))
            )
        ]

    may, june, july = (date(2026, month, 1) for month in (5, 6, 7))
    assert run_close() == [
        (may, 0, 20, 0, 10, 30),
        (june, 30, 0, 0, 0, 30),
        (july, 30, 0, 0, 0, 30),
    ]
    restated = run_close((1.0, "2026-01-01"), (9.0, "2026-07-31"))
    assert restated == [
        (may, 0, 20, 2, 9, 27),
        (june, 27, 0, 0, 0, 27),
        (july, 27, 0, 27, 0, 0),
    ]


def test_shortfall_carries_forward_until_covered_by_sales(spark, tables, target):
    settlements = {
        "2026-06-01": 10.0,
        "2026-06-03": 5.0,
        "2026-06-04": 9.0,
        "2026-06-05": -1.0,
        "2026-06-30": 99.0,
    }
    transactions = [
        {
            "id": id_,
            "organization_id": 1,
            "outcome": "approved",
            "settled_at": settled_at,
            "net_settlement_amount": amount,
        }
        for id_, (settled_at, amount) in enumerate(settlements.items())
    ]
    lost_dispute = {
        "organization_id": 1,
        "currency_code": "EUR",
        "lost_amount": 4.0,
        "resolved_at": "2026-06-02",
    }
    source_dir = tables(
        card_transactions=transactions * 2, chargebacks=[lost_dispute], fx_rates=RATES
    )
    merchant_payout_ledger(spark, source_dir, target)
    ledger = rows(
        merchant_payout_ledger(spark, source_dir, target),
        "ledger_date",
        "payout_usd",
        "shortfall_usd",
    )
    assert [row[1:] for row in ledger] == [(10, 0), (0, 12), (0, 7), (2, 0), (0, 1)]


def test_reconciliation_classifies_each_payment_discrepancy(spark, tables):
    payment = {"organization_id": 1, "direction": "outbound", "status": "completed"}
    payment |= {"currency_code": "USD", "amount": 0.3}
    # Each case is (expected finding, payment overrides, amounts applied to bill 1, invoice 2 or an unknown document).
    cases = [
        ("matched", {}, [(1, 0.1), (1, 0.2)]),
        ("matched", {"amount": 0.305}, [(1, 0.3)]),
        ("unapplied", {}, []),
        ("unapplied", {"status": "returned"}, [(1, 0.3), (1, -0.3)]),
        ("not_completed", {"status": None}, [(9, 0.3)]),
        ("unknown_document", {}, [(1, 0.1), (None, 0.2)]),
        ("wrong_document", {}, [(1, 0.1), (2, 0.2)]),
        ("wrong_document", {"currency_code": None}, [(1, 0.3)]),
        ("over_applied", {"amount": None}, [(1, 0.01)]),
        ("under_applied", {}, [(1, 0.29)]),
    ]
    applications = [
        (id_, *entry)
        for id_, (_, _, amounts) in enumerate(cases, 1)
        for entry in amounts
    ] + [(99, 1, 0.3)]
    source_dir = tables(
        payments=[payment | override for _, override, _ in cases]
        + [payment | {"status": "failed"}],
        bills=[{"id": 1, "organization_id": 1}],
        invoices=[{"id": 2, "organization_id": 1}],
        billing_documents=[{"currency_code": "USD"}] * 2,
        billing_payments=[
            dict(zip(("payment_id", "document_id", "amount"), entry))
            for entry in applications
        ],
    )
    result = payment_application_reconciliation(spark, source_dir)
    expected = {id_: finding for id_, (finding, _, _) in enumerate(cases, 1)} | {
        99: "unknown_payment"
    }
    assert collect_as_dict(result, "payment_id", "finding") == expected
    assert rows(
        result.where("payment_id = 1"), "application_count", "applied_amount"
    ) == [(2, pytest.approx(0.3))]


def test_cash_flow_outlook_assigns_overdue_amounts_to_first_week_and_accumulates_net(
    spark, tables
):
    amounts_due = [
        ("2026-01-01", 1.0),
        ("2026-07-06", 2.0),
        ("2026-07-07", 4.0),
        ("2026-07-14", 8.0),
        (None, 16.0),
    ]
    document = {"currency_code": "EUR", "issued_on": day("2026-01-01")}
    documents = [
        document | {"due_on": due_on and day(due_on), "amount": amount}
        for due_on, amount in amounts_due
    ]
    source_dir = tables(
        bills=[
            {"id": id_, "organization_id": 1, "status": "approved"} for id_ in (1, 2)
        ],
        invoices=[
            {"id": id_, "organization_id": 1, "status": "sent"} for id_ in (3, 4, 5, 6)
        ],
        billing_documents=[*documents, documents[2] | {"currency_code": "CHF"}],
        fx_rates=RATES,
    )
    assert rows(cash_flow_outlook(spark, source_dir, weeks=2)) == [
        (1, day("2026-06-30"), 0.0, 9.0, 0, -9.0),
        (1, day("2026-07-07"), 12.0, 0.0, 1, 3.0),
    ]


def test_settlement_curve_caps_overpayments_and_ends_at_age_reached_by_entire_cohort(
    spark, tables
):
    payments = [
        (1, 50.0, "2026-05-15"),
        (2, 5.0, "2026-05-16"),
        (2, 25.0, "2026-06-29"),
        (2, -30.0, "2026-06-30"),
    ]
    document = {"currency_code": "USD", "issued_on": day("2026-04-30")}
    source_dir = tables(
        invoices=[{"organization_id": 1}] * 2,
        billing_documents=[document | {"amount": amount} for amount in (10.0, 30.0)],
        billing_payments=[
            {"document_id": id_, "amount": amount, "paid_on": day(paid_on)}
            for id_, amount, paid_on in payments
        ],
    )
    curve = rows(
        settlement_curves(spark, source_dir),
        "days_after",
        "settled_count",
        "paid_share",
    )
    assert curve == [(15, 1, 0.25), (30, 1, 0.375), (45, 1, 0.375), (60, 2, 1.0)]
