"""Replay upstream corrections to quarantined lines without re-reading the source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from cupel.functions.columns import first_match
from cupel.operators.joins import join_lookup
from cupel.operators.shaping import with_labels, concat_columns, union_all
from cupel.plans.routing import STREAM_QUARANTINE, append_lines
from cupel.schemas import (
    ARCHIVED_LINES,
    CORRECTED_LINES,
    SOURCE_TABLES,
    TEXT,
    extend_schema,
)
from cupel.sources.extracts import is_blank, validate_lines
from cupel.sources.scratch import checkpoint
from cupel.sources.warehouse import BATCH_COLUMN, Layer

# One row per corrected line: the correction that resolved it, or the latest one if none did.
OUTCOMES_TABLE = "replay_outcomes"
OUTCOME_COLUMNS = extend_schema(CORRECTED_LINES, reason=TEXT, outcome=TEXT)

_LINE_KEY_COLUMNS = ["delivery_no", "file_name", "line_no"]
_UNRESOLVED_OUTCOME = "quarantined"


def replay_corrections(bronze: Layer, corrections_df: DataFrame) -> None:
    """Apply corrections to unresolved lines rejected by :func:`~cupel.plans.routing.append_lines`.

    A line's corrections are evaluated in order of ``batch_no`` and text. The first one not
    rejected resolves the line: a blank correction withdraws it, and any other becomes a bronze row.

    Each run writes its own batch, with IDs descending from -1, and is complete only once its
    outcomes are committed. If a run fails before that, the next run overwrites its batch.
    """
    attempt = struct("batch_no", "line_text")
    previous_df = _read_outcomes(bronze).select(
        *_LINE_KEY_COLUMNS, "outcome", attempt.alias("last_attempt")
    )
    unresolved_df = (
        bronze.scan(STREAM_QUARANTINE, _LINE_KEY_COLUMNS)
        .join(previous_df, _LINE_KEY_COLUMNS, "left")
        .filter(coalesce("outcome", lit(_UNRESOLVED_OUTCOME)) == _UNRESOLVED_OUTCOME)
    )
    pending_df = join_lookup(
        corrections_df, unresolved_df, _LINE_KEY_COLUMNS, "inner"
    ).filter(col("last_attempt").isNull() | (attempt > col("last_attempt")))

    reason = when(~is_blank(), col("fault.reason"))
    result = attempt.withField("reason", reason)
    outcome = first_match(
        [(isnotnull("reason"), _UNRESOLVED_OUTCOME), (is_blank(), "withdrawn")],
        "replayed",
    )
    outcomes_df = checkpoint(
        validate_lines(
            pending_df.select(*CORRECTED_LINES.names), SOURCE_TABLES, with_skipped=True
        )
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(
            coalesce(F.min(when(reason.isNull(), result)), F.max(result)).alias(
                "deciding"
            )
        )
        .select(*_LINE_KEY_COLUMNS, "deciding.*")
        .withColumn("outcome", outcome)
    )
    replayed_df = outcomes_df.filter(col("outcome") == "replayed").select(
        *ARCHIVED_LINES.names
    )
    append_lines(bronze, replayed_df, batch_id=-1 - bronze.change_count(OUTCOMES_TABLE))
    bronze.replace_keys(OUTCOMES_TABLE, _LINE_KEY_COLUMNS, outcomes_df)


def build_replay_report(bronze: Layer) -> DataFrame:
    """Report each rejected line's outcome, its replayed row and its file's loaded row count."""
    bronze_df = union_all(
        with_labels(bronze.scan(table.name), file_name=table.file_name).select(
            *_LINE_KEY_COLUMNS,
            BATCH_COLUMN,
            concat_columns(table.bronze.names, ",", null="").alias("row_text")
        )
        for table in SOURCE_TABLES
    )
    replayed_df = bronze_df.filter(col(BATCH_COLUMN) < 0)
    counts_df = bronze_df.groupBy("delivery_no", "file_name").agg(
        count("*").alias("table_rows")
    )
    rejected_df = bronze.scan(STREAM_QUARANTINE).select(
        *_LINE_KEY_COLUMNS, col("reason").alias("first_reason")
    )
    return (
        join_lookup(rejected_df, counts_df, ["delivery_no", "file_name"])
        .join(_read_outcomes(bronze), _LINE_KEY_COLUMNS, "left")
        .join(replayed_df, _LINE_KEY_COLUMNS, "left")
        .withColumn("reason", nvl2("outcome", "reason", "first_reason"))
        .withColumn("batch_no", when(isnull("reason"), col("batch_no")))
        .select(
            *_LINE_KEY_COLUMNS,
            "outcome",
            "batch_no",
            "reason",
            "row_text",
            "table_rows"
        )
        .fillna({"outcome": _UNRESOLVED_OUTCOME, "table_rows": 0})
    )


def _read_outcomes(bronze: Layer) -> DataFrame:
    bronze.ensure_table(OUTCOMES_TABLE, OUTCOME_COLUMNS)
    return bronze.scan(OUTCOMES_TABLE)
