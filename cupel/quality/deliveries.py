"""Pre-load data quality checks for archived deliveries."""

from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    lag,
    length,
    lit,
    posexplode,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    upper,
    when,
)

from cupel.functions.columns import with_pushdown_barrier, first_match
from cupel.functions.measures import widen_integer
from cupel.functions.text import BYTE_ORDER_MARK, remove_chars
from cupel.operators.checks import drop_null_keys
from cupel.operators.joins import join_lookup
from cupel.operators.versions import get_latest_per_key
from cupel.plans.rules import tidy_customer_records
from cupel.schemas import CUSTOMERS, SOURCE_TABLES
from cupel.sources.archive import list_delivery_numbers
from cupel.sources.extracts import (
    get_accepted_rows,
    belongs_to,
    is_blank,
    is_header,
    validate_lines,
)
from cupel.sources.scratch import checkpoint

_COMPACT_DATE = r"\b(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])\b"


def check_delivery_files(lines: DataFrame) -> DataFrame:
    """Report presence, header validity and line statistics per delivery and expected file."""
    text = col("line_text")
    blank_lines = count_if(~is_header() & is_blank())
    file_stats = (
        lines.filter(belongs_to(SOURCE_TABLES))
        .groupBy("delivery_no", "file_name")
        .agg(
            lit(True).alias("present"),
            bool_or(is_header() & _matches_expected_header()).alias("header_ok"),
            (count_if(~is_header()) - blank_lines).alias("data_lines"),
            blank_lines.alias("blank_lines"),
            count_if(text.endswith("\r")).alias("cr_lines"),
            F.max(length(text)).alias("longest_line"),
        )
    )
    file_names = lit([table.file_name for table in SOURCE_TABLES])
    expected = (
        lines.select("delivery_no")
        .distinct()
        .withColumn("file_name", explode(file_names))
    )
    report = expected.join(file_stats, ["delivery_no", "file_name"], "left")
    return report.fillna(False).fillna(0, ["data_lines", "blank_lines", "cr_lines"])


def count_reject_causes(rejects: DataFrame) -> DataFrame:
    """Count quarantined lines by their likely ``cause``, to tell the sender what to fix.

    A field count mismatch is classified as ``cut_short`` (truncated line), ``quoted_comma``,
    ``run_together`` (records concatenated directly, by a comma or by a lone CR) or otherwise
    ``extra_fields``. Trailing empty fields always count as ``extra_fields``. A
    ``repeated_header`` causes no data loss. All other lines keep their original reject reason.
    """
    expected = size(_declared_columns())
    text = col("line_text")
    actual = size(split(text, ","))
    # A missing line ending merges the last field of one record with the first field of the next.
    is_concatenated = (actual - 1) % (expected - 1) == 0
    quote_aware_count = size(split(regexp_replace("line_text", '"[^"]*"', ""), ","))
    causes = [
        (_matches_expected_header(), "repeated_header"),
        (actual == expected, col("reason")),
        (actual < expected, "cut_short"),
        (quote_aware_count == expected, "quoted_comma"),
        (size(split(rtrim(text, lit(", \r")), ",")) <= expected, "extra_fields"),
        (
            is_concatenated | (actual % expected == 0) | text.rlike(r"\r[^,\r]*,"),
            "run_together",
        ),
    ]
    cause = first_match(causes, "extra_fields").alias("cause")
    return rejects.groupBy("delivery_no", "file_name", cause, "column_name").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def detect_column_drift(lines: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Measure each column's format drift since the previous delivery containing its file.

    Swapped columns and format changes pass validation for string columns, but show up in value
    patterns, such as ``A-999`` for ``KN-417`` or ``YMD`` for ``20240131``. ``distance`` is the
    total variation distance: the fraction of values that would have to change pattern for the two
    distributions to match. A column is flagged as ``drifted`` if this exceeds ``tolerance``.
    """
    patterns = checkpoint(_count_value_patterns(lines))
    column_keys = ["file_name", "column_name"]
    column_window = Window.partitionBy(*column_keys).orderBy("delivery_no")
    column_totals = (
        patterns.groupBy("delivery_no", *column_keys)
        .agg(F.sum("values").alias("line_count"))
        .select(
            "delivery_no",
            *column_keys,
            lag("delivery_no").over(column_window).alias("previous_delivery_no"),
            "line_count",
            lag("line_count").over(column_window).alias("previous_line_count"),
        )
        .filter("previous_delivery_no IS NOT NULL")
    )
    pattern_window = Window.partitionBy(*column_keys, "shape").orderBy("delivery_no")
    lagged = patterns.withColumn(
        "last", lag(struct("delivery_no", "values")).over(pattern_window)
    )
    previous_count = expr("if(last.delivery_no = previous_delivery_no, last.values, 0)")
    # Compare proportions over a common denominator so identical distributions give exactly 0.
    total = widen_integer("line_count")
    previous_total = widen_integer("previous_line_count")
    increase = greatest(col("values") * previous_total - previous_count * total, lit(0))
    return (
        join_lookup(lagged, column_totals, ["delivery_no", *column_keys], "inner")
        .groupBy(*column_totals.columns)
        .agg(
            (F.sum(increase).cast("double") / (total * previous_total)).alias(
                "distance"
            )
        )
        .withColumn("drifted", col("distance") > tolerance)
    )


def diff_customer_snapshots(lines: DataFrame) -> DataFrame:
    """Return the cleansed customers added, removed or changed between consecutive snapshots."""
    delivery_pairs = list(
        pairwise(list_delivery_numbers(lines.filter(belongs_to([CUSTOMERS]))))
    )
    accepted = get_accepted_rows(
        validate_lines(lines, [CUSTOMERS]), CUSTOMERS, keep=["delivery_no"]
    )
    records = drop_null_keys(accepted, ["cst_id"])
    snapshots = tidy_customer_records(
        get_latest_per_key(records, ["delivery_no", "cst_id"], ["cst_create_date"])
    )
    attributes = [name for name in CUSTOMERS.silver.names if name != "cst_id"]
    next_delivery = create_map(*map(lit, chain(*delivery_pairs))).cast("map<int, int>")
    delivery_no = col("delivery_no")
    # Emit each customer twice: as the new row for its delivery and as the old row for the next.
    exploded = snapshots.select(
        posexplode(array(delivery_no, next_delivery[delivery_no])).alias(
            "age", "delivery_no"
        ),
        "cst_id",
        struct(*attributes).alias("customer"),
    ).filter(col("delivery_no").isin([later for _, later in delivery_pairs]))

    def get_version(age: int) -> Column:
        return F.max(when(col("age") == age, col("customer")))

    paired = exploded.groupBy("delivery_no", "cst_id").agg(
        get_version(1).alias("old"), get_version(0).alias("new")
    )
    old, new = col("old"), col("new")
    change = first_match(
        [(old.isNull(), "added"), (new.isNull(), "removed")], "changed"
    )
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in attributes
    )
    return paired.filter(~old.eqNullSafe(new)).select(
        "delivery_no",
        "cst_id",
        change.alias("change"),
        when(change == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def _declared_columns() -> Column:
    """Return the bronze column names of the table that a line belongs to."""
    return first_match(
        (belongs_to([table]), lit(table.bronze.names)) for table in SOURCE_TABLES
    )


def _matches_expected_header() -> Column:
    stripped = remove_chars(
        regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", ""), " \r"
    )
    return upper(stripped) == upper(array_join(_declared_columns(), ","))


def _count_value_patterns(lines: DataFrame) -> DataFrame:
    """Count each column's ``values`` by pattern (``shape``), ignoring spaces and CRs.

    A run of letters becomes ``A``, an eight-digit date ``YMD``, and any other digit ``9``.
    Whole lines are pre-aggregated by pattern so that only a few rows have to be split.
    """
    letters_masked = regexp_replace(remove_chars("line_text", " \r"), r"\p{L}+", "A")
    dates_masked = regexp_replace(letters_masked, _COMPACT_DATE, "YMD")
    line_pattern = regexp_replace(dates_masked, "[0-9]", "9").alias("shape")
    return (
        lines.filter(belongs_to(SOURCE_TABLES) & ~is_header())
        .groupBy("delivery_no", "file_name", line_pattern)
        .count()
        .withColumn("shape", with_pushdown_barrier(split("shape", ",")))
        .withColumn("column_name", _declared_columns())
        .filter(size("shape") == size("column_name"))
        .select(
            "delivery_no",
            "file_name",
            "count",
            inline(arrays_zip("column_name", "shape")),
        )
        .groupBy("delivery_no", "file_name", "column_name", "shape")
        .agg(F.sum("count").alias("values"))
    )
