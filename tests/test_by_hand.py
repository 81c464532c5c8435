"""Edge-case tests for individual jobs, with hand-computed expected results. All rows are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ordermart.analytics import jobs as analytics
from ordermart.schemas import ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, TRANSLATION
from ordermart.transforms import jobs as transforms
from tests import shops
from tests.helpers import rows_of


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, csv_by_table: dict):
        return job(
            spark,
            shops.write(
                {
                    table: shops.parse_csv_rows(table, text)
                    for table, text in csv_by_table.items()
                },
                tmp_path,
            ),
        )

    return run_job


def parse_amounts(text: str) -> list[Decimal]:
    return list(map(Decimal, text.split()))


def test_installments_truncate_toward_zero_with_remainder_in_last(run):
    payments = """
        a,1,card,3,10.00
        a,1,card,3,10.00
        b,1,card,3,-10.00
        c,1,card,3,0.02
        d,1,card,2,0.00
        e,1,card,0,5.00
        f,1,card,-1,5.00
    """
    rows = rows_of(run(transforms.split_payments, {PAYMENTS: payments}))
    assert [
        f"{order_id}{installment}" for order_id, _, installment, _ in rows
    ] == "a1 a2 a3 b1 b2 b3 c1 c2 c3 d1 d2".split()
    assert [row[-1] for row in rows] == parse_amounts(
        "3.33 3.33 3.34  -3.33 -3.33 -3.34  0 0 0.02  0 0"
    )


def test_allocation_rounds_half_away_from_zero_and_splits_evenly_when_total_weight_is_zero(
    run,
):
    items = """
        a,1,p,s,,1.00,0.00
        a,7,p,s,,0.50,0.50
        b,1,p,s,,1.00,0.00
        b,2,p,s,,1.00,0.00
        c,1,p,s,,5.00,0.00
        c,2,p,s,,-5.00,0.00
        c,3,p,s,,0.00,0.00
        d,1,p,s,,3.00,0.00
        d,1,p,s,,3.00,0.00
        d,2,p,s,,-1.00,0.00
        unpaid,1,p,s,,1.00,0.00
    """
    payments = """
        a,1,card,1,0.05
        b,1,card,1,-0.05
        c,1,card,1,0.60
        c,2,card,1,0.40
        d,1,card,1,10.00
        d,1,card,1,10.00
    """
    rows = rows_of(
        run(transforms.allocate_payments_to_items, {ITEMS: items, PAYMENTS: payments})
    )
    assert [row[-1] for row in rows] == parse_amounts(
        "0.03 0.02  -0.03 -0.02  0.33 0.33 0.34  15 -5"
    )


def test_equal_values_get_equal_rfm_scores(run):
    orders = """
        o1,a,delivered,2024-01-10 00:00:00,,,,
        o2,b,canceled,2024-01-10 23:59:59,,,,
        o3,b,delivered,2024-01-01 10:00:00,,,,
        o3,b,delivered,2024-01-01 10:00:00,,,,
        o4,c,delivered,2024-01-09 23:59:59,,,,
        o5,d,delivered,2024-01-01 10:00:00,,,,
        o6,e,delivered,2024-02-30 10:00:00,,,,
    """
    payments = "o1,1,card,1,5.00\no2,1,card,1,2.00\no3,1,card,1,3.00\no4,1,card,1,-1.00"
    assert rows_of(run(analytics.rfm_scores, {ORDERS: orders, PAYMENTS: payments})) == [
        ("a", 0, 1, 5, 3, 1, 3),
        ("b", 0, 2, 5, 3, 4, 3),
        ("c", 1, 1, -1, 2, 1, 1),
        ("d", 9, 1, 0, 1, 1, 2),
    ]


def test_survival_counts_customer_as_at_risk_on_censoring_day(run):
    purchase_days = {"a": [1, 1, 3, 4], "b": [4, 4], "c": [1, 6], "d": [1], "e": [6]}
    purchases = [
        (customer_id, n, day)
        for customer_id in purchase_days
        for n, day in enumerate(purchase_days[customer_id])
    ]
    orders = [
        f"{customer_id}{n},{customer_id},delivered,2024-01-0{day} 1{n}:00:00,,,,"
        for customer_id, n, day in purchases
    ]
    assert rows_of(run(analytics.repurchase_survival, {ORDERS: "\n".join(orders)})) == [
        (0, 5, 0, 1, 1.0),
        (2, 4, 1, 1, pytest.approx(3 / 4)),
        (5, 2, 1, 1, pytest.approx(3 / 8)),
    ]


def test_backlog_excludes_orders_delivered_before_purchase(run):
    orders = """
        late,c,delivered,2024-01-01 10:00:00,,,2024-01-04 00:00:00,2024-01-02 23:00:00
        backwards,c,delivered,2024-01-03 10:00:00,,,2024-01-01 10:00:00,2023-12-01 10:00:00
        same_day,c,delivered,2024-01-05 10:00:00,,,2024-01-05 11:00:00,2024-01-01 10:00:00
        lost,c,CANCELED,2024-01-02 10:00:00,,,n/a,2023-12-01 10:00:00
        undated,c,shipped,2024-01-04 10:00:00,,,,n/a
        canceled,c,canceled,2024-01-09 10:00:00,,,,2024-01-01 10:00:00
    """
    payments = "late,1,card,1,10.00\nlate,1,card,1,10.00\nlost,1,card,1,-1.00\nbackwards,1,card,1,99.00"
    expected = [(1, 10, 0), (2, 9, 1), (2, 9, 2), (2, -1, 1), (2, -1, 1)]
    assert rows_of(
        run(analytics.open_order_backlog, {ORDERS: orders, PAYMENTS: payments})
    ) == [
        (date(2024, 1, day), *metrics) for day, metrics in enumerate(expected, start=1)
    ]


def test_sales_cube_distinguishes_null_state_from_subtotal(run):
    shop = {
        SELLERS: "placed,,,AA\nnowhere,,,",
        TRANSLATION: "toys,toys",
        PRODUCTS: "p,toys,,,,,,,",
        ITEMS: """
            o1,1,p,placed,2024-03-31 23:59:59,10.00,1.00
            o1,2,p,nowhere,2024-04-01 00:00:00,20.00,2.00
            o1,2,p,nowhere,2024-04-01 00:00:00,20.00,2.00
            o2,1,p,nowhere,2024-04-01 00:00:00,-5.00,0.00
        """,
    }
    cube_df = run(analytics.sales_cube, shop)
    assert cube_df.count() == 14
    assert rows_of(cube_df.filter("level IN (3, 6, 7)")) == [
        (3, "2024-Q1", None, None, 1, 1, 10, 1),
        (3, "2024-Q2", None, None, 2, 2, 15, 2),
        (6, None, None, None, 2, 2, 15, 2),
        (6, None, None, "AA", 1, 1, 10, 1),
        (7, None, None, None, 3, 2, 25, 3),
    ]
