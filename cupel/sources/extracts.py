"""Read and validate CSV extracts from the source systems.

The format is simpler than Spark's CSV reader assumes: LF is the only line terminator, every comma
is a delimiter, fields map to columns by position, and quotes are literal. Lines are therefore read
as text and parsed with column expressions, which also gives each invalid line a rejection reason.
"""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, split
from pyspark.sql.types import StructField

from cupel.conventions import CleansingMode
from cupel.functions.columns import with_pushdown_barrier
from cupel.functions.parsing import ID_DIGITS, iso_date, whole_number
from cupel.functions.sql import case_when, with_codegen_split, string_literal, record
from cupel.schemas import DATE, TEXT, SourceTable
from cupel.sources.tables import get_first_file_and_count

# Targets for lines that are not loaded into any table.
REJECTED, SKIPPED = "rejected", "skipped"

_IS_HEADER = "line_no <=> 1"
_IS_BLANK = "trim(LEADING ' ' || chr(13) FROM line_text) = ''"

# The lower 33 bits of this ID hold the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


class MissingExtractError(FileNotFoundError):
    """Raised when an extract file is missing from a delivery or is empty."""


def read_extract(
    spark: SparkSession,
    source_root: str,
    table: SourceTable,
    *,
    mode: CleansingMode = CleansingMode.EXACT,
) -> DataFrame:
    """Read and validate an extract, for :func:`get_accepted_rows` and :func:`get_rejected_lines`.

    For CRLF files, exact mode keeps the CR in the last column if it is a text column. Corrected
    mode strips it as part of the line ending.
    """
    return validate_lines(
        read_lines(spark, source_root, table.file_name, mode=mode), [table]
    )


def read_lines(
    spark: SparkSession,
    source_root: str,
    file_name: str,
    *,
    mode: CleansingMode = CleansingMode.EXACT,
) -> DataFrame:
    """Read each line after a file's header as ``line_text``, with ``file_name`` and ``path``.

    The input may also be a directory of consecutive part files, where the first by name contains
    the header. Files are read in parallel splits, so ``line_no`` is null until
    :func:`with_line_numbers` derives it from ``split_start`` and ``row_id``.
    """
    reader = spark.read.schema("line_text string").option("lineSep", "\n")
    raw = reader.text(
        _resolve_file_path(spark, source_root, file_name), recursiveFileLookup=True
    )
    first_file, file_count = get_first_file_and_count(raw)
    in_first_file = (
        f"endswith(_metadata.file_path, {string_literal(urlsplit(first_file).path)})"
    )
    is_corrected = CleansingMode(mode) is CleansingMode.CORRECTED
    exprs = (
        f"{string_literal(file_name)} AS file_name",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "bigint(NULL) AS line_no",
        (
            r"regexp_replace(line_text, r'\r\z', '') AS line_text"
            if is_corrected
            else "line_text"
        ),
    )
    # Scan the first part file separately so that its header is the first row of a partition.
    is_first_row = f"_metadata.file_block_start = 0 AND {_ROW_INDEX_IN_PARTITION} = 0"
    lines = (
        raw.filter(in_first_file)
        .filter(f"NOT ({is_first_row})")
        .selectExpr(*exprs, "1 AS headers")
    )
    remaining_lines = raw.filter(f"NOT {in_first_file}").selectExpr(
        *exprs, "0 AS headers"
    )
    return lines.union(remaining_lines) if file_count > 1 else lines


def with_line_numbers(subset: DataFrame, lines: DataFrame) -> DataFrame:
    """Set ``line_no`` within each ``path`` for a ``subset`` of ``lines``.

    ``lines`` must be the materialized output of :func:`read_lines`.
    """
    split_keys = ["path", "split_start"]
    running_count = F.sum("lines").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(*split_keys, (running_count - col("last_id")).alias("shift"))
    )
    return subset.join(offsets, split_keys).withColumn(
        "line_no", expr("row_id + shift + headers")
    )


def is_header() -> Column:
    """Return a predicate matching header lines."""
    return expr(_IS_HEADER)


def is_blank() -> Column:
    """Return a predicate matching lines that are empty or contain only spaces and CR."""
    return expr(_IS_BLANK)


def is_skipped() -> Column:
    """Return a predicate matching header and blank lines, which are neither loaded nor rejected."""
    return expr(f"{_IS_HEADER} OR {_IS_BLANK}")


def belongs_to(tables: Sequence[SourceTable]) -> Column:
    """Return a predicate matching lines from the source file of any of ``tables``."""
    return expr(" OR ".join(map(_file_filter_sql, tables)))


def validate_lines(
    lines: DataFrame, tables: Sequence[SourceTable], with_skipped: bool = False
) -> DataFrame:
    """Split the tables' data lines into fields and record any validation error in ``fault``."""
    error_cols = {
        f"fault_in_{table.name}": expr(
            with_codegen_split(
                case_when([(_file_filter_sql(table), _validation_error_sql(table))])
            )
        )
        for table in tables
    }
    positions = range(max(len(table.bronze) for table in tables))
    field_exprs = (
        f"get(fields, {position}) AS field_{position}" for position in positions
    )
    return (
        lines.filter(belongs_to(tables) & (~is_skipped() | with_skipped))
        .withColumn("fields", with_pushdown_barrier(split("line_text", ",")))
        .selectExpr("* EXCEPT (fields)", "size(fields) AS field_count", *field_exprs)
        .withColumns(error_cols)
        .withColumn("fault", with_pushdown_barrier(coalesce(*error_cols)))
        .drop(*error_cols)
    )


def get_accepted_rows(
    validated: DataFrame, table: SourceTable, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid lines for ``table`` as typed rows, with the ``keep`` columns first."""
    casts = [
        f"{_cast_field_sql(field, column)} AS {column.name}"
        for field, column in _map_fields_to_columns(table)
    ]
    return validated.filter(f"{_file_filter_sql(table)} AND fault IS NULL").selectExpr(
        *keep, *casts
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with ``reason`` and ``column_name``.

    The reason is the first failed check among ``field_count``, ``bad_value`` (an unparseable ID or
    date) and ``too_long``. The column is the leftmost one that failed that check.
    """
    fields = [name for name in validated.columns if name.startswith("field_")]
    return (
        validated.filter("fault IS NOT NULL")
        .select("*", "fault.*")
        .drop(*fields, "fault")
    )


def assign_line_targets(lines: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Route each line of the tables' files to a ``target``: its table, rejected or skipped.

    Accepted lines populate their table's typed columns. Other lines keep their ``line_text``, with
    ``reason`` and ``column_name`` as in :func:`get_rejected_lines`.
    """
    table_cases = [
        (_file_filter_sql(table), string_literal(table.name)) for table in tables
    ]
    exclusions = [
        (f"{_IS_HEADER} OR {_IS_BLANK}", SKIPPED),
        ("fault IS NOT NULL", REJECTED),
    ]
    target = case_when(
        [
            *((condition, string_literal(name)) for condition, name in exclusions),
            *table_cases,
        ]
    )

    column_cases = defaultdict(list)
    for table in tables:
        for field, column in _map_fields_to_columns(table):
            column_cases[column.name].append(
                (
                    f"target = {string_literal(table.name)}",
                    _cast_field_sql(field, column),
                )
            )
    column_cases["line_text"] = [
        (
            f"target IN ({string_literal(REJECTED)}, {string_literal(SKIPPED)})",
            "line_text",
        )
    ]
    return (
        validate_lines(lines, tables, with_skipped=True)
        .withColumn("target", expr(target))
        .selectExpr(
            *(name for name in lines.columns if name != "line_text"),
            *(f"{case_when(cases)} AS {name}" for name, cases in column_cases.items()),
            "fault.*",
            "target",
        )
    )


def _resolve_file_path(spark: SparkSession, source_root: str, file_name: str) -> str:
    """Locate a file by its plain name or its ``file_name=`` partition directory."""
    for name in (file_name, f"file_name={file_name}"):
        location = f"{source_root}/{name}"
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if (
            file_system.exists(path)
            and file_system.getContentSummary(path).getLength() > 0
        ):
            return location
    raise MissingExtractError(f"{file_name} is missing from {source_root} or empty")


def _file_filter_sql(table: SourceTable) -> str:
    return f"file_name = {string_literal(table.file_name)}"


def _map_fields_to_columns(table: SourceTable) -> list[tuple[str, StructField]]:
    """Pair each positional field name with its column in the bronze schema."""
    return [
        (f"field_{position}", column) for position, column in enumerate(table.bronze)
    ]


def _cast_field_sql(field: str, column: StructField) -> str:
    if column.dataType == TEXT:
        return f"if({field} = '', NULL, {field})"
    stripped = f"replace({field}, chr(13))"
    return (
        iso_date(stripped)
        if column.dataType == DATE
        else whole_number(stripped, ID_DIGITS)
    )


def _validation_error_sql(table: SourceTable) -> str:
    def build_error(reason: str, column: StructField | None = None) -> str:
        name = string_literal(column.name) if column else "string(NULL)"
        return record(reason=string_literal(reason), column_name=name)

    type_checks, length_checks = [], []
    for field, column in _map_fields_to_columns(table):
        if column.dataType == TEXT:
            is_too_long = f"length({field}) > {table.width(column.name)}"
            length_checks.append((is_too_long, build_error("too_long", column)))
        else:
            is_malformed = (
                rf"{_cast_field_sql(field, column)} IS NULL AND {field} RLIKE r'[^ \r]'"
            )
            type_checks.append((is_malformed, build_error("bad_value", column)))
    field_count_check = (
        f"field_count != {len(table.bronze)}",
        build_error("field_count"),
    )
    return case_when([field_count_check, *type_checks, *length_checks])
