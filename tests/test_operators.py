"""Test the operators against native window functions, hand-computed results and brute-force implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    last,
    lead,
    lit,
    nullif,
    row_number,
)

from ordermart.operators import baskets, constraints, joins, relational, windows
from ordermart.operators.components import connected_components
from ordermart.operators.numbering import BLOCK_ROWS, repeat_rows, add_surrogate_key
from ordermart.operators.quantiles import quantile, rank_values
from ordermart.operators.spelling import commonest_neighbour
from ordermart.operators.timeline import fill_gaps, join_as_of
from tests.helpers import sort_rows, rows_of


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


def test_top_k_breaks_ties_without_exceeding_k(spark):
    sales_df = spark.createDataFrame(
        [("b", 5), ("c", 5), ("a", 5), ("z", 9)], "name string, amount int"
    )
    assert [
        row.name for row in relational.top_k(sales_df, "amount", 2, "name").collect()
    ] == ["z", "a"]


def test_lookup_key_drops_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "id string")
    dim_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "b"), (4, None)], "key long, id string"
    )
    assert rows_of(joins.lookup_key(df, dim_df, "id", "key")) == [
        ("a", 1),
        ("b", 2),
        ("b", 3),
    ]


def test_date_lookup_drops_unmatched_rows_unless_optional(spark):
    rows = [(1, "2023-01-01 23:59:59"), (2, "2023-01-02 00:00:00"), (3, None)]
    df = spark.createDataFrame(rows, "id int, at string")
    dim_date = spark.createDataFrame(
        [(20230101, date(2023, 1, 1))], "date_key int, full_date date"
    )
    assert rows_of(joins.lookup_date(df, dim_date, "at", "key").drop("at")) == [
        (1, 20230101)
    ]
    optional_df = joins.lookup_optional_date(df, dim_date, "at", "key")
    assert rows_of(optional_df.drop("at")) == [(1, 20230101), (2, None), (3, None)]


def test_constraint_checks_detect_violations(spark):
    df = spark.createDataFrame(
        [(1, "ab"), (1, "abc "), (2, None), (3, "📦📦")], "id int, code string"
    )
    parent_df = spark.createDataFrame(
        [("ab",), ("ab",), ("📦📦",), (None,)], "name string"
    )
    assert rows_of(constraints.check_primary_key(df, ["id"])) == [(1, 2)]
    assert rows_of(constraints.check_foreign_key(df, ["code"], parent_df, "name")) == [
        ("code", "abc ", 1)
    ]
    assert rows_of(constraints.check_not_null(df, ["id", "code"])) == [
        ("code", "required", 1, None)
    ]
    assert rows_of(constraints.check_width(df, {"code": 2})) == [
        ("code", "width", 1, "abc ")
    ]


@pytest.mark.parametrize("block_rows", [1, 7, 1000, None])
def test_block_windows_match_native_windows(spark, draw, block_rows):
    rows = [
        (draw.choice("aaab" if i else "c"), i, draw.choice([None, None, 0, 1, -5]))
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "owner string, at int, value int")
    result_df = windows.over_blocks(
        df,
        ["owner"],
        ["at"],
        floor(col("at") / block_rows) if block_rows else None,
        number=windows.row_number(),
        running=windows.running_sum("value"),
        whole=windows.group_sum("value"),
        before=windows.lag("value"),
        after=windows.lead("value"),
        known=windows.last_non_null("value"),
    )
    window = Window.partitionBy("owner").orderBy("at")
    expected_df = df.select(
        "*",
        row_number().over(window),
        coalesce(F.sum("value").over(window), lit(0)),
        F.sum("value").over(Window.partitionBy("owner")),
        lag("value").over(window),
        lead("value").over(window),
        last("value", ignorenulls=True).over(window),
    )
    assert rows_of(result_df) == rows_of(expected_df)


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(10_000).select(
        col("id").cast("string"), nullif(col("id") % 3, lit(0)).alias("size")
    )
    keyed = rows_of(add_surrogate_key(df.repartition(3), "key", after=50))
    assert [row[0] for row in keyed] == list(range(51, 10_051))
    assert keyed == rows_of(add_surrogate_key(df.repartition(11), "key", after=50))


def test_duplicate_rows_get_distinct_surrogate_keys(spark):
    counts = {"a": 1, "b": 2 * BLOCK_ROWS + 1, None: 3}
    keyed = rows_of(
        add_surrogate_key(
            spark.createDataFrame(counts.items(), "name string, n long"),
            "key",
            copies="n",
        )
    )
    assert [key for key, _ in keyed] == list(range(1, sum(counts.values()) + 1))
    assert Counter(name for _, name in keyed) == counts


def test_repeat_rows_skips_counts_below_one(spark):
    df = spark.createDataFrame([(2,), (2,), (0,), (-1,), (None,)], "n int")
    assert rows_of(repeat_rows(df, "n", "copy")) == [(2, 1), (2, 2)]


def test_quantiles_match_nearest_rank_method(spark, draw):
    population = [0, 7] * 200 + [draw.randint(-(10**15), 10**15) for _ in range(200)]
    groups = {size: draw.choices(population, k=size) for size in (1, 2, 30, 501)}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    percentiles = (1, 50, 90, 100)
    ranked_df = rank_values(
        spark.createDataFrame(rows, "size int, value long"), ["size"], "value"
    )
    result_df = ranked_df.groupBy("size").agg(
        *(quantile("value", percentile) for percentile in percentiles)
    )
    assert rows_of(result_df) == [
        (
            size,
            *(
                sorted(values)[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles
            ),
        )
        for size, values in groups.items()
    ]


def test_fill_gaps_adds_zero_rows_within_each_group(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 3, 6), ("b", 3, 7)], "name string, step int, amount int"
    )
    assert rows_of(fill_gaps(df, "step", ["name"])) == [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 6),
        ("b", 3, 7),
    ]
    assert rows_of(fill_gaps(df, "step", ["name"], through=lit(4)))[-2:] == [
        ("b", 3, 7),
        ("b", 4, 0),
    ]


def test_as_of_join_matches_brute_force(spark, draw):
    timestamps = [datetime(2023, 1, 1) + timedelta(hours=9 * n) for n in range(30)]
    changes = {
        (draw.choice("ab"), draw.choice(timestamps)): draw.choice([None, 1, 2, 3])
        for _ in range(15)
    }
    changes["a", None] = 0
    events = [(n, draw.choice("abc"), draw.choice(timestamps)) for n in range(150)]

    def lookup_as_of(key, event_ts):
        history = {
            ts or datetime.min: value
            for (change_key, ts), value in changes.items()
            if change_key == key
        }
        return next(
            ((history[ts],) for ts in sorted(history, reverse=True) if ts <= event_ts),
            None,
        )

    change_log = [(*key_and_ts, value) for key_and_ts, value in changes.items()]
    result_df = join_as_of(
        spark.createDataFrame(events, "n int, key string, at timestamp_ntz"),
        spark.createDataFrame(change_log, "key string, since timestamp_ntz, value int"),
        on="key",
        at="at",
        changed_at="since",
        out="change",
    )
    assert rows_of(result_df) == [
        (n, key, event_ts, lookup_as_of(key, event_ts)) for n, key, event_ts in events
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark, draw):
    nodes = draw.sample(range(10**6), 700)
    path = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    components = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [set(cycle), set(star), set(path)]


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_distance", [2, 3])
def test_commonest_neighbour_matches_brute_force(spark, draw, max_distance):
    words = ["".join(draw.choices("ab📦", k=draw.randint(1, 9))) for _ in range(260)]
    words += ["", "\0", "q\nq📦q", "q\nq📧q", "q\0q📧q\0"] * 3
    long_name = "".join(draw.choices("abcdef", k=40))
    for length in range(31, 38):
        name = long_name[:length]
        words += [
            name,
            "xy" + name,
            name[:12] + "é" + name[13:-1],
            name[1:20] + name[21:],
        ]
    word_counts = {(draw.choice("AAB"), word): draw.randint(1, 4) for word in words}

    expected = []
    for (group, word), count in word_counts.items():
        more_common = {
            other: n
            for (other_group, other), n in word_counts.items()
            if other_group == group and n > count
        }
        candidates = [
            (-n, edit_distance(word, other), other) for other, n in more_common.items()
        ]
        if matches := [
            candidate for candidate in candidates if candidate[1] <= max_distance
        ]:
            expected.append((group, word, count, *min(matches)[1:]))

    df = spark.createDataFrame(
        [(*key, n) for key, n in word_counts.items()],
        "group string, text string, uses long",
    )
    assert rows_of(commonest_neighbour(df, max_distance)) == sort_rows(expected)


class TestBaskets:
    """Test the basket operators on three size tiers, with items shared within and across tiers."""

    @pytest.fixture
    def contents(self, draw) -> list[list[str]]:
        sizes = [1] * 10 + [2] * 30 + [3, 4, 6] * 30 + [25, 30, 35, 38, 40]
        item_ids = [draw.sample(range(45), size) for size in sizes] + [
            range(20, 300),
            range(30, 330),
            range(270, 540),
        ]
        return [sorted(f"p{n}" for n in basket) for basket in item_ids] + [
            ["alone"],
            ["p1", "rare"],
        ]

    @pytest.fixture
    def members(self, spark, contents):
        rows = [(f"o{n}", item) for n, items in enumerate(contents) for item in items]
        return spark.createDataFrame(rows, "basket string, item string")

    @pytest.fixture
    def links(self, contents) -> Counter:
        return Counter(pair for items in contents for pair in combinations(items, 2))

    @pytest.mark.parametrize("tile_rows", [2, 20, 128])
    def test_frequent_pairs(self, members, contents, links, tile_rows):
        item_counts = Counter(item for items in contents for item in items)
        expected = [
            (a, b, item_counts[a], item_counts[b], count)
            for (a, b), count in links.items()
            if count >= 3
        ]
        assert rows_of(baskets.frequent_pairs(members, 3, tile_rows)) == sort_rows(
            expected
        )

    @pytest.mark.parametrize("tile_rows", [2, 20, 128])
    def test_neighbour_counts(self, members, links, tile_rows):
        result_df = baskets.neighbour_counts(
            baskets.filter_multi_item_baskets(members), tile_rows
        )
        assert dict(result_df.collect()) == Counter(
            item for pair in links for item in pair
        )

    def test_page_rank(self, members, links):
        weights = defaultdict(dict)
        for (a, b), count in links.items():
            weights[a][b] = weights[b][a] = count
        scores = dict.fromkeys(weights, 1 / len(weights))
        for _ in range(10):
            contribs = {
                item: score / sum(weights[item].values())
                for item, score in scores.items()
            }
            scores = {
                item: 0.15 / len(weights)
                + 0.85
                * sum(contribs[other] * weight for other, weight in neighbours.items())
                for item, neighbours in weights.items()
            }
        result_df = baskets.page_rank(
            baskets.filter_multi_item_baskets(members), iterations=10, damping=0.85
        )
        assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-10)
