from __future__ import annotations

from pathlib import Path

import pytest

from ordermart import schemas
from ordermart.catalog import get_all_jobs
from ordermart.cli import main
from ordermart.sources.csv_files import FILE_NAMES
from tests import shops
from tests.helpers import rows_of

pytestmark = pytest.mark.usefixtures("spark")


def export(shop: shops.Shop, directory: Path, feeds=schemas.FEEDS) -> str:
    directory.mkdir()
    for feed in feeds:
        (directory / FILE_NAMES[feed]).write_text(
            "\n".join(map(shops.csv_line, [feed.columns, *shop[feed]]))
        )
    return str(directory)


def test_csv_to_reports_end_to_end(tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    reports_dir = tmp_path / "reports"
    main(["create", warehouse_dir])
    main(["report", warehouse_dir, str(reports_dir)])
    assert (
        (reports_dir / "customer_retention.txt")
        .read_text()
        .endswith("Retention rate: 0.00%\n")
    )

    main(
        [
            "load",
            export(shops.build_small_shop(), tmp_path / "export"),
            warehouse_dir,
            "--strict",
        ]
    )
    late_payment_shop = shops.build_small_shop({schemas.PAYMENTS: "o2,2,cash,1,0.50"})
    main(
        [
            "append",
            export(late_payment_shop, tmp_path / "late", [schemas.PAYMENTS]),
            warehouse_dir,
        ]
    )
    main(["audit", warehouse_dir])
    main(["report", warehouse_dir, str(reports_dir)])
    assert {
        file.name: file.read_text().splitlines() for file in reports_dir.glob("[!.]*")
    } == {
        "monthly_revenue.csv": [
            "month,payment_value",
            "2023-01-01,77.00",
            "2023-02-01,33.50",
        ],
        "top_categories.csv": [
            "product_category_name,price",
            "livros,70.00",
            "toys,40.00",
        ],
        "customer_retention.txt": [
            "Total customers: 3",
            "Repeat customers (purchased in >1 months): 1",
            "Retention rate: 33.33%",
        ],
    }


def test_reload_month_and_query_with_sql(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    main(
        [
            "load",
            export(shops.build_small_shop(), tmp_path / "export"),
            warehouse_dir,
            "--namespace",
            "from_cli",
        ]
    )
    assert spark.table("from_cli.fact_order_items").count() == 4

    corrected_shop = shops.build_small_shop(
        {schemas.ITEMS: "o2,2,p1,s1,2023-02-06 10:00:00,31.00,0.00"}
    )
    main(
        [
            "reload",
            export(corrected_shop, tmp_path / "corrected"),
            warehouse_dir,
            "2023-02",
        ]
    )
    main(["sql", warehouse_dir, "top_categories", "--output", str(tmp_path / "answer")])
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("livros", 70),
        ("toys", 71),
    ]


def test_strict_load_fails_on_invalid_timestamp(tmp_path):
    shop = shops.build_small_shop(
        {schemas.REVIEWS: "r2,o1,5,,,2023-02-30 10:00:00,2023-03-01 10:00:00"}
    )
    with pytest.raises(
        SystemExit, match="feed_reviews.review_creation_date time: 1 rows"
    ):
        main(
            [
                "load",
                export(shop, tmp_path / "export"),
                str(tmp_path / "warehouse"),
                "--strict",
            ]
        )
    assert not (tmp_path / "warehouse" / "fact_orders").exists()


def test_jobs_are_listed_and_run(spark, tmp_path, capsys):
    main(["jobs"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
    main(
        [
            "run",
            "top_categories",
            shops.write(shops.build_small_shop(), tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result"))) == [
        ("livros", 70),
        ("toys", 40),
    ]
