"""Streaming upserts of raw customer records into the silver customers table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cupel.operators.shaping import find_schema_differences
from cupel.plans.rules import get_latest_customer_records, tidy_customer_records
from cupel.schemas import CUSTOMERS
from cupel.sources.warehouse import Layer


def latest_customers(raw_customers: DataFrame, layer: Layer) -> DataStreamWriter:
    """Cleanse and upsert the latest record for each customer, with a ``records_seen`` count.

    The state holds each customer's top-ranked raw record, so a late record replaces it only if it
    ranks higher. Each micro-batch emits complete rows for the affected customers, which makes the
    upsert idempotent. The state covers only streamed records, so a batch-loaded table is rejected.
    """
    latest_df = get_latest_customer_records(raw_customers, count_as="records_seen")
    customers = tidy_customer_records(latest_df)
    layer.ensure_table(CUSTOMERS.name, customers.schema)
    if differences := find_schema_differences(
        layer.scan(CUSTOMERS.name), customers.schema
    ):
        raise ValueError(
            f"{CUSTOMERS.name} is not this stream's table: {'; '.join(differences)}"
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        layer.replace_keys(CUSTOMERS.name, ["cst_id"], batch_df)

    return customers.writeStream.outputMode("update").foreachBatch(upsert_batch)
