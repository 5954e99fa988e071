"""Run a layer's load steps and record an audit trail that supports resuming after a failure."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DoubleType, TimestampType

from cupel.functions.measures import null_cells
from cupel.operators.shaping import from_records
from cupel.schemas import BIGINT, INT, TEXT, columns
from cupel.sources.warehouse import Layer

AUDIT_TABLE = "load_audit"

# Step-level rows have the status loaded, failed, skipped or kept. Each run also has two run-level
# rows with a null step: started, then succeeded or failed with the total duration.
AUDIT_COLUMNS = columns(
    layer=TEXT,
    run_no=INT,
    source=TEXT,
    step=INT,
    table_name=TEXT,
    status=TEXT,
    rows_read=BIGINT,
    row_count=BIGINT,
    rejected_count=BIGINT,
    null_cells=BIGINT,
    started_at=TimestampType(),
    seconds=DoubleType(),
    error=TEXT,
    sql_state=TEXT,
    error_message=TEXT,
)

Counts = dict[str, int]


@dataclass(frozen=True)
class LoadStep:
    """A step that loads one table and returns its counts, keyed by audit column.

    ``inputs`` holds the :meth:`~cupel.sources.warehouse.Layer.versions` of its input tables.
    """

    table: str
    load: Callable[[], Counts]
    inputs: str = ""


class StepFailed(Exception):
    """Raised when a step's input or output fails validation. ``code`` is the audit error code."""

    def __init__(
        self, code: str, message: str, rejected_count: int | None = None
    ) -> None:
        super().__init__(message)
        self.code = code
        self.rejected_count = rejected_count


class LoadFailed(RuntimeError):
    """Raised when a load fails at ``table``. ``steps`` holds the run's audit rows."""

    def __init__(
        self, layer: Layer, table: str, cause: Exception, steps: DataFrame
    ) -> None:
        super().__init__(f"The {layer.name} load stopped at {table}: {cause}")
        self.table = table
        self.steps = steps


def write_with_counts(
    df: DataFrame, write: Callable[[DataFrame], None], subset: Sequence[str] = ()
) -> Counts:
    """Call ``write`` on ``df`` and return row and null counts observed in the same pass.

    Nulls are counted in the ``subset`` columns, or in all columns by default.
    """
    observation = Observation()
    metrics = count("*").alias("row_count"), null_cells(subset or df.columns).alias(
        "null_cells"
    )
    write(df.observe(observation, *metrics))
    return observation.get


def run_audited_load(
    layer: Layer, steps: Sequence[LoadStep], source: str, resume: bool = False
) -> DataFrame:
    """Run ``steps`` in order and return their audit rows, which are written after each step.

    The first failure skips the remaining steps and raises :class:`LoadFailed`. ``source``
    describes the input and settings. With ``resume``, tables that the layer's previous run
    completed with the same source and ``inputs`` are not reloaded.
    """
    run = _AuditRun(layer, source)
    num_completed = run.finished_before(steps) if resume else 0
    numbered_steps = list(enumerate(steps, start=1))
    run.record(
        {"status": "started", "started_at": run.clock.started_at},
        *(
            run.untouched(step_no, step, "kept")
            for step_no, step in numbered_steps[:num_completed]
        ),
    )
    for step_no, step in numbered_steps[num_completed:]:
        timer = _Timer()
        try:
            counts = step.load()
        except Exception as exc:
            run.record(
                run.untouched(step_no, step, "failed")
                | timer.timing()
                | _describe_error(exc),
                *(
                    run.untouched(i, skipped, "skipped")
                    for i, skipped in numbered_steps[step_no:]
                ),
                {"status": "failed"} | run.clock.timing(),
            )
            raise LoadFailed(layer, step.table, exc, run.steps()) from exc
        run_entries = (
            [{"status": "succeeded"} | run.clock.timing()]
            if step_no == len(steps)
            else []
        )
        run.record(
            run.entry(step_no, step, "loaded") | counts | timer.timing(), *run_entries
        )
    if num_completed == len(steps):
        run.record({"status": "succeeded"} | run.clock.timing())
    return run.steps()


class _Timer:
    def __init__(self) -> None:
        self.started_at = datetime.now(UTC)
        self._start = time.perf_counter()

    def timing(self) -> dict[str, Any]:
        return {
            "started_at": self.started_at,
            "seconds": time.perf_counter() - self._start,
        }


class _AuditRun:
    """Audit table access for a single run. Assumes no concurrent loads of the same layer."""

    def __init__(self, layer: Layer, source: str) -> None:
        self.clock = _Timer()
        self._layer = layer
        self._source = source
        self._number = 1
        if layer.has_table(AUDIT_TABLE):
            self._number += layer.scan(AUDIT_TABLE).agg(F.max("run_no")).first()[0] or 0
        layer.ensure_table(AUDIT_TABLE, AUDIT_COLUMNS)

    def finished_before(self, steps: Sequence[LoadStep]) -> int:
        """Count the leading steps the previous run completed with the same source and inputs."""
        previous_df = self._steps_of(self._number - 1).filter(
            col("status").isin("loaded", "kept")
        )
        source_by_table = dict(previous_df.select("table_name", "source").collect())
        stale_flags = (
            source_by_table.get(step.table) != self._source_of(step) for step in steps
        )
        return next(
            (i for i, is_stale in enumerate(stale_flags) if is_stale), len(steps)
        )

    def entry(self, step_no: int, step: LoadStep, status: str) -> dict[str, Any]:
        """Build the audit fields common to all steps."""
        source = self._source_of(step)
        return {
            "step": step_no,
            "table_name": step.table,
            "status": status,
            "source": source,
        }

    def untouched(self, step_no: int, step: LoadStep, status: str) -> dict[str, Any]:
        """Build the entry for a step that wrote nothing, using its table's current row count."""
        return self.entry(step_no, step, status) | {
            "row_count": self._layer.row_count(step.table)
        }

    def record(self, *entries: dict[str, Any]) -> None:
        run_fields = {
            "layer": self._layer.name,
            "run_no": self._number,
            "source": self._source,
        }
        records = [run_fields | entry for entry in entries]
        self._layer.append(
            AUDIT_TABLE, from_records(self._layer.spark, records, AUDIT_COLUMNS)
        )

    def steps(self) -> DataFrame:
        return self._steps_of(self._number)

    def _source_of(self, step: LoadStep) -> str:
        return f"{self._source} {step.inputs}".rstrip()

    def _steps_of(self, run_no: int) -> DataFrame:
        audit_df = self._layer.scan(AUDIT_TABLE)
        return audit_df.filter((col("run_no") == run_no) & col("step").isNotNull())


def _describe_error(exc: Exception) -> dict[str, Any]:
    entry = {"error": type(exc).__name__, "error_message": str(exc)}
    if isinstance(exc, StepFailed):
        entry |= {"error": exc.code, "rejected_count": exc.rejected_count}
    elif isinstance(exc, PySparkException) and exc.getCondition():
        entry |= {"error": exc.getCondition(), "sql_state": exc.getSqlState()}
    return entry
