"""CLI for ``python -m cupel <command>``. A failed load or check exits with status 1."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from cupel.conventions import MeasureType, CleansingMode
from cupel.plans.audit import LoadFailed
from cupel.plans.bronze import DEFAULT_MAX_ERRORS, load_bronze
from cupel.plans.daily import update_warehouse
from cupel.plans.gold import load_gold
from cupel.plans.incremental import merge_extracts
from cupel.plans.keys import key_silver_customers
from cupel.plans.refresh import (
    build_column_inventory,
    refresh_warehouse,
    summarize_tables,
)
from cupel.plans.replay import replay_corrections, build_replay_report
from cupel.plans.silver import load_silver
from cupel.quality.gate import RULES, run_quality_gate, store_failed_rows
from cupel.queries import discover_queries
from cupel.reports.marts import MARTS, load_marts
from cupel.session import session_builder
from cupel.sources.tables import RawTables
from cupel.sources.warehouse import LAYERS, Warehouse
from cupel.streaming.jobs import STREAMS, run_stream

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        return options.run(options) or 0
    except LoadFailed as error:
        _show_audit(error.steps)
        print(error, file=sys.stderr)
        return 1


def _run_reset(options: Namespace) -> None:
    """Drop all three layers and their data, then create empty bronze tables."""
    warehouse = _get_warehouse(options)
    warehouse.reset_layers()
    _show(build_column_inventory(warehouse))


def _run_bronze(options: Namespace) -> None:
    """Overwrite the bronze tables with a delivery of CSV files."""
    audit_df = load_bronze(
        _get_warehouse(options),
        options.source_root,
        options.max_errors,
        delivery_no=options.delivery_no,
        mode=options.mode,
        resume=options.resume,
    )
    _show_audit(audit_df)


def _run_silver(options: Namespace) -> None:
    """Overwrite the silver tables with the cleansed bronze rows."""
    settings = {
        name: getattr(options, name)
        for name in ("mode", "measures", "strict", "resume")
    }
    _show_audit(load_silver(_get_warehouse(options), options.as_of, **settings))


def _run_gold(options: Namespace) -> None:
    """Rebuild the star schema from silver."""
    _show_audit(load_gold(_get_warehouse(options), resume=options.resume))


def _run_refresh(options: Namespace) -> None:
    """Reset the warehouse and rebuild all three layers from a delivery."""
    audit_df = refresh_warehouse(
        _get_warehouse(options),
        options.source_root,
        options.as_of,
        max_errors=options.max_errors,
        delivery_no=options.delivery_no,
        mode=options.mode,
    )
    _show_audit(audit_df)


def _run_merge(options: Namespace) -> None:
    """Merge daily CRM extracts into the silver tables."""
    silver = _get_warehouse(options).silver
    _show_audit(
        merge_extracts(silver, RawTables(silver.spark, options.data_dir).daily_extracts)
    )


def _run_update(options: Namespace) -> None:
    """Merge daily CRM extracts into silver and propagate the changes to the star schema."""
    warehouse = _get_warehouse(options)
    extracts = RawTables(warehouse.silver.spark, options.data_dir).daily_extracts
    _show_audit(update_warehouse(warehouse, extracts))


def _run_compact(options: Namespace) -> None:
    """Compact the changes written by merges into their base tables."""
    for layer in _get_warehouse(options).layers:
        layer.compact()


def _run_replay(options: Namespace) -> None:
    """Load source corrections for lines quarantined by the extract_ingest stream."""
    bronze = _get_warehouse(options).bronze
    replay_corrections(bronze, RawTables(bronze.spark, options.data_dir).corrections())
    _show(
        build_replay_report(bronze)
        .groupBy("delivery_no", "file_name", "outcome")
        .count()
    )


def _keys(options: Namespace) -> None:
    """Assign a surrogate key to each silver customer that does not have one."""
    key_silver_customers(_get_warehouse(options))


def _run_marts(options: Namespace) -> None:
    """Materialize the reports as gold tables."""
    warehouse = _get_warehouse(options)
    _show_audit(
        load_marts(warehouse, options.only, options.as_of, resume=options.resume)
    )


def _run_stream(options: Namespace) -> None:
    """Run a streaming job on all available landing files, then stop."""
    run_stream(_get_warehouse(options), options.job, options.landing, options.progress)


def _run_check(options: Namespace) -> int:
    """Run the quality checks on a layer and store the report in that layer."""
    report_df = run_quality_gate(
        getattr(_get_warehouse(options), options.layer), options.as_of
    )
    _show(report_df.orderBy("rule", "column_name"))
    return 0 if report_df.filter("NOT passed").isEmpty() else 1


def _run_findings(options: Namespace) -> None:
    """Show rows that fail a layer's quality checks and store all of them in that layer."""
    layer = getattr(_get_warehouse(options), options.layer)
    _show(store_failed_rows(layer, options.rule, options.as_of))


def _run_summary(options: Namespace) -> None:
    """Show row counts, null counts and sales totals for the stored tables."""
    _show(summarize_tables(_get_warehouse(options)))


def _run_list(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{getdoc(query).splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    """Run a built-in query on a folder of raw Parquet tables."""
    result_df = discover_queries()[options.name](
        session_builder().getOrCreate(), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _get_warehouse(options: Namespace) -> Warehouse:
    builder = session_builder().config(
        "spark.sql.catalogImplementation", options.catalog
    )
    return Warehouse.named(builder.getOrCreate(), options.warehouse)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_audit(audit_df: DataFrame) -> None:
    sorted_df = audit_df.orderBy(
        array_position(lit(list(LAYERS)), col("layer")), "step"
    )
    metrics = "row_count", "rejected_count", F.round("seconds", 1).alias("seconds")
    _show(sorted_df.select("layer", "step", "table_name", "status", *metrics, "error"))


def _parse_error_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


_ARGUMENTS = {
    "source_root": {"help": "the folder that holds the six CSV files"},
    "layer": {"choices": ["bronze", "silver"]},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "as shown by 'list'",
    },
    "data_dir": {"help": "the folder that holds the raw Parquet tables"},
    "job": {"choices": STREAMS},
    "landing": {"help": "the folder where the job's Parquet files land"},
    "progress": {"help": "a shared folder where the job keeps its progress and state"},
    "--only": {
        "nargs": "+",
        "choices": MARTS,
        "default": list(MARTS),
        "metavar": "report",
    },
    "--warehouse": {
        "default": "sales",
        "help": "the name before _bronze, _silver and _gold",
    },
    "--catalog": {
        "choices": ["hive", "in-memory"],
        "default": "hive",
        "help": "an in-memory catalog forgets the tables when the command ends",
    },
    "--max-errors": {
        "type": _parse_error_limit,
        "default": DEFAULT_MAX_ERRORS,
        "help": "the bad lines allowed per file, or 'none' for no limit",
    },
    "--delivery-no": {
        "type": int,
        "default": 1,
        "help": "the number to quarantine lines under",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the last plausible birth date; default today",
    },
    "--mode": {
        "type": CleansingMode,
        "choices": list(CleansingMode),
        "default": CleansingMode.EXACT,
    },
    "--measures": {
        "type": MeasureType,
        "choices": list(MeasureType),
        "default": MeasureType.WHOLE,
    },
    "--rule": {"choices": RULES, "help": "the one rule to check; default all"},
    "--strict": {"action": "store_true", "help": "fail at numbers that cannot be read"},
    "--resume": {
        "action": "store_true",
        "help": "keep the tables that the last run finished",
    },
    "--output": {"help": "a new folder to write the whole result to, as Parquet"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cupel", description="Load, check and query the sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    warehouse_args = "--warehouse", "--catalog"
    delivery_args = "source_root", "--max-errors", "--delivery-no"
    add_command("reset", _run_reset, *warehouse_args)
    add_command(
        "bronze", _run_bronze, *delivery_args, "--mode", "--resume", *warehouse_args
    )
    add_command(
        "silver",
        _run_silver,
        "--as-of",
        "--mode",
        "--measures",
        "--strict",
        "--resume",
        *warehouse_args,
    )
    add_command("gold", _run_gold, "--resume", *warehouse_args)
    add_command(
        "refresh", _run_refresh, *delivery_args, "--as-of", "--mode", *warehouse_args
    )
    add_command("merge", _run_merge, "data_dir", *warehouse_args)
    add_command("update", _run_update, "data_dir", *warehouse_args)
    add_command("compact", _run_compact, *warehouse_args)
    add_command("replay", _run_replay, "data_dir", *warehouse_args)
    add_command("keys", _keys, *warehouse_args)
    add_command("marts", _run_marts, "--only", "--as-of", "--resume", *warehouse_args)
    add_command("stream", _run_stream, "job", "landing", "progress", *warehouse_args)
    add_command("check", _run_check, "layer", "--as-of", *warehouse_args)
    add_command(
        "findings", _run_findings, "layer", "--rule", "--as-of", *warehouse_args
    )
    add_command("summary", _run_summary, *warehouse_args)
    add_command("list", _run_list)
    add_command("query", _run_query, "name", "data_dir", "--output")
    return parser
