"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ordermart import schemas
from ordermart.analytics import estimates
from ordermart.quality.profiles import column_profile
from tests.helpers import create_df


@pytest.fixture(scope="module")
def visits() -> list[tuple[str, str, date]]:
    """Return (order ID, customer ID, date) rows with a skewed customer key, a sparse start and a five-week gap."""
    rng = random.Random(3)
    days = [
        date(2023, 1, 1) + timedelta(days=n)
        for n in (*range(40, 200), *range(235, 450))
    ]
    customers = [f"c{n}" for n in range(20_000)] + ["guest"] * 10_000
    random_visits = [
        (f"o{n}", rng.choice(customers), rng.choice(days)) for n in range(45_000)
    ]
    return [("first", "", date(2023, 1, 1)), *random_visits]


@pytest.fixture(scope="module")
def orders(spark, visits):
    rows = [
        (order, customer, "delivered", f"{day} 10:00:00")
        for order, customer, day in visits
    ]
    return create_df(
        spark,
        schemas.ORDERS,
        [*rows, *rows[:500], ("undated", "nobody", "delivered", "n/a")],
    )


def is_close(estimate: int, exact: int) -> bool:
    return (
        estimate == 0 if exact == 0 else abs(estimate - exact) <= max(2, 0.05 * exact)
    )


def test_active_customers(orders, visits):
    actual = estimates.active_customers(
        estimates.daily_customer_sketches(orders)
    ).collect()
    customers_by_day = defaultdict(set)
    for _, customer, day in visits:
        customers_by_day[day].add(customer)
    assert len({row[:2] for row in actual}) == len(actual) == 450 * 3
    for day, window, estimate in actual:
        exact = set().union(
            *(
                customers_by_day[day - timedelta(days=offset)]
                for offset in range(window)
            )
        )
        assert is_close(estimate, len(exact)), (day, window)


def test_order_value_quantiles(spark, orders, visits):
    rng = random.Random(4)
    amounts = {
        order: Decimal(rng.choice([0, -500, rng.randrange(10**9)])) / 100
        for order, *_ in visits[:30_000]
    }
    payments = create_df(
        spark,
        schemas.PAYMENTS,
        [(order, 1, "cash", 1, value) for order, value in amounts.items()] * 2,
    )
    values_by_period = defaultdict(list)
    for order, _, day in visits[:30_000]:
        for period in (f"{day:%Y-%m}", "all"):
            values_by_period[period].append(amounts[order])

    actual = estimates.order_value_quantiles(orders, payments).collect()
    assert len(actual) == 5 * len(values_by_period)
    for period, percentile, count, estimate in actual:
        assert count == len(values_by_period[period])
        assert (
            sum(value <= estimate for value in values_by_period[period])
            >= (percentile - 0.5) / 100 * count
        )
        assert (
            sum(value < estimate for value in values_by_period[period])
            <= (percentile + 0.5) / 100 * count
        )


def test_heavy_hitters_at_threshold(spark):
    products = (
        ["hot"] * 7000
        + ["just"] * 200
        + ["almost"] * 199
        + [f"p{n}" for n in range(12_601)]
    )
    random.Random(5).shuffle(products)
    rows = [
        ("o1", 1, product, f"s{n % 100 if n % 100 < 3 else n}")
        for n, product in enumerate(products)
    ]
    actual = estimates.heavy_hitters(
        create_df(spark, schemas.ITEMS, rows).repartition(5)
    ).collect()
    expected_sellers = [("seller", f"s{n}", 200) for n in range(3)]
    assert sorted(actual) == [
        ("product", "hot", 7000),
        ("product", "just", 200),
        *expected_sellers,
    ]


def test_sampled_retention(orders, visits):
    active_months = Counter(
        customer
        for customer, _ in {
            (customer, day.replace(day=1)) for _, customer, day in visits
        }
    )
    exact_rate = sum(count > 1 for count in active_months.values()) / len(active_months)
    sample_size, rate, standard_error = result = estimates.sampled_retention(
        orders
    ).first()
    assert abs(sample_size - len(active_months) / 10) <= 1.5 * math.sqrt(
        len(active_months)
    )
    assert abs(rate - exact_rate) <= 2 / math.sqrt(sample_size)
    assert standard_error == pytest.approx(math.sqrt(rate * (1 - rate) / sample_size))
    assert estimates.sampled_retention(orders.repartition(5)).first() == result


def test_column_profile_distinct_counts(orders):
    rows = orders.collect()
    for column in column_profile({schemas.ORDERS: orders}).collect():
        assert is_close(
            column.distinct_estimate,
            len({row[column.column_name] for row in rows} - {None}),
        )
