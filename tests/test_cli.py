"""Tests for the CLI, run in-process against the test Spark session."""

from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq

from cupel.cli import main
from cupel.schemas import LOCATIONS, SALES
from cupel.sources.warehouse import Warehouse
from tests.compare import to_multiset
from tests.deliveries import write_delivery
from tests.odd_tables import to_arrow_table, write_tables

SALES_LINE = "W3", "P-1", 1, "20240301", "0", "0", "5", "1", "5"


def test_builds_warehouse_layer_by_layer(spark, tmp_path, capsys):
    name = f"cli_{uuid4().hex}"
    root = write_delivery(
        tmp_path, {LOCATIONS: ["KN-00000001,US", "bad"]}, ending="\r\n"
    )

    def run_cli(*args):
        return main([*args, "--warehouse", name, "--catalog", "in-memory"])

    assert run_cli("reset") == 0
    assert run_cli("bronze", root, "--mode", "corrected", "--max-errors", "0") == 1
    assert "stopped at erp_loc_a101" in capsys.readouterr().err
    assert (
        run_cli(
            "bronze", root, "--mode", "corrected", "--max-errors", "none", "--resume"
        )
        == 0
    )
    assert capsys.readouterr().out.count("kept") == 4
    assert run_cli("check", "bronze") == 1
    assert run_cli("findings", "bronze", "--rule", "untrimmed") == 0
    assert "1|KN01| Ann|Lee|M|NULL|2020-01-01" in capsys.readouterr().out
    assert run_cli("silver", "--strict", "--as-of", "2026-01-01") == 0
    assert run_cli("check", "silver") == 0
    assert run_cli("gold") == 0
    assert run_cli("summary") == 0
    gold = Warehouse.named(spark, name).gold
    assert gold.row_count("fact_sales") == 2

    extracts_dir = write_tables(
        tmp_path / "extracts", {"crm_sales_updates": [(*SALES_LINE, date.max)]}
    )
    assert run_cli("merge", extracts_dir) == 0
    assert run_cli("update", extracts_dir) == 0
    assert run_cli("compact") == 0
    assert run_cli("keys") == 0
    assert gold.row_count("customer_keys") == 2
    assert run_cli("marts", "--only", "sales_monthly_trend") == 0
    assert to_multiset(
        gold.scan("sales_monthly_trend", ["orders", "amount"])
    ) == to_multiset([(2, 27), (1, 5)])


def test_stream_processes_only_new_files(spark, tmp_path):
    name = f"cli_{uuid4().hex}"
    landing_dir = tmp_path / "landing"
    command = ["stream", "daily_sales", str(landing_dir), str(tmp_path / "progress")]
    landing_dir.mkdir()
    for run_no in (1, 2):
        pq.write_table(
            to_arrow_table([SALES_LINE], SALES.bronze),
            landing_dir / f"{run_no}.parquet",
        )
        assert main([*command, "--warehouse", name, "--catalog", "in-memory"]) == 0
        assert (
            Warehouse.named(spark, name).gold.scan("daily_sales").first().amount
            == 5 * run_no
        )


def test_lists_query_and_writes_its_result(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "preview_categories" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "preview_categories",
                small_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 40
