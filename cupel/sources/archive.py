"""Restore archived deliveries as CSV files so that loads can be replayed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from cupel.functions.text import BYTE_ORDER_MARK
from cupel.sources.extracts import is_header


def list_delivery_numbers(lines: DataFrame) -> list[int]:
    """Return the distinct delivery numbers in ``lines``, oldest first."""
    return sorted(
        row.delivery_no for row in lines.select("delivery_no").distinct().collect()
    )


def source_root(output_dir: str, delivery_no: int) -> str:
    """Return the partition directory that :func:`restore_files` writes a delivery to."""
    return f"{output_dir}/delivery_no={delivery_no}"


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines as files under a new ``output_dir``, with one source root per delivery.

    Each file becomes a directory of part files. The header goes in its own partition, which sorts
    first, so the remaining lines can be written without a shuffle. A file archived without a header
    gets an empty one.
    """
    text = col("line_text")
    header_or_blank = when(is_header(), text).otherwise("").alias("line_text")
    # max() on strings uses a sort-based aggregate, so first deduplicate to two rows per file.
    headers = (
        lines.select("delivery_no", "file_name", header_or_blank)
        .distinct()
        .groupBy("delivery_no", "file_name")
        .agg(F.max(text).alias("line_text"), lit(0).alias("piece"))
    )
    # Readers strip a BOM at the start of a part file; prepend a blank line to preserve it as data.
    escaped = when(text.startswith(BYTE_ORDER_MARK), concat(lit("\n"), text)).otherwise(
        text
    )
    body = lines.filter(~is_header()).select(
        "delivery_no", "file_name", escaped.alias("line_text"), lit(1).alias("piece")
    )
    all_lines = headers.unionByName(body)
    all_lines.write.partitionBy("delivery_no", "file_name", "piece").text(
        output_dir, lineSep="\n"
    )
