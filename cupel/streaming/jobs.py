"""Run streaming jobs by name against a Parquet landing directory."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from cupel.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from cupel.schemas import CUSTOMERS, SALES
from cupel.sources.tables import ARCHIVE_TABLE, DAILY_EXTRACTS, RAW_SCHEMAS
from cupel.sources.warehouse import Warehouse
from cupel.streaming import sales
from cupel.streaming.customers import latest_customers
from cupel.streaming.feed import Job, run_available_now, read_landing_stream
from cupel.streaming.ingest import ingest_lines


class StreamDefinition(NamedTuple):
    """The raw table that defines a stream's input schema, and a factory that builds its job."""

    raw_table: str
    job: Callable[[Warehouse], Job]


def _build_gold_enrichment_job(warehouse: Warehouse) -> Job:
    gold = warehouse.gold
    return sales.build_enrichment_job(
        gold, gold.scan(DIM_CUSTOMERS), gold.scan(DIM_PRODUCTS)
    )


_SALES_EXTRACTS = DAILY_EXTRACTS[SALES]

STREAMS = {
    "extract_ingest": StreamDefinition(
        ARCHIVE_TABLE, lambda w: partial(ingest_lines, layer=w.bronze)
    ),
    "latest_customers": StreamDefinition(
        CUSTOMERS.name, lambda w: partial(latest_customers, layer=w.silver)
    ),
    "sales_to_gold": StreamDefinition(SALES.name, _build_gold_enrichment_job),
    "daily_sales": StreamDefinition(
        SALES.name, lambda w: partial(sales.daily_totals, layer=w.gold)
    ),
    "sales_dedup": StreamDefinition(
        _SALES_EXTRACTS, lambda w: partial(sales.distinct_lines, layer=w.bronze)
    ),
    "quality_monitor": StreamDefinition(
        _SALES_EXTRACTS, lambda w: partial(sales.quality_monitor, layer=w.bronze)
    ),
}


def run_stream(
    warehouse: Warehouse, name: str, landing_dir: str, checkpoint_dir: str
) -> None:
    """Run a job from :data:`STREAMS` on the files that landed since its last run, then stop."""
    raw_table, build_job = STREAMS[name]
    stream_df = read_landing_stream(
        warehouse.bronze.spark, landing_dir, RAW_SCHEMAS[raw_table]
    )
    run_available_now(build_job(warehouse)(stream_df), checkpoint_dir)
