"""Deduplicate lines across documents, such as menus, footers and licence notices."""

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.llm.batches import Batches, as_bytes, hash_strings, map_chunks
from cupel.llm.corpus import build_lookup, select_texts
from cupel.llm.expressions import let, null_to_empty
from cupel.llm.repeat_filter import might_contain, build_duplicate_filter
from cupel.operators.joins import join_lookup
from cupel.sources.scratch import scratch_table

# Gives a false positive rate of about 1%.
_FILTER_BITS_PER_LINE = 12


class _Lines(NamedTuple):
    keys: pa.Array
    rows: np.ndarray
    numbers: np.ndarray


def drop_duplicate_lines(
    docs: DataFrame,
    min_length: int = 10,
    max_filter_bytes: int = 128 << 20,
    with_counts: bool = True,
) -> DataFrame:
    """Remove from each ``text`` the lines that also occur in a document with a smaller id.

    Lines are split on LF and compared by a normalized key: the line trimmed of ASCII whitespace and
    ASCII-lowercased. Lines with keys shorter than ``min_length`` code points are always kept, as
    are duplicates within the first document. ``with_counts`` adds or replaces ``n_lines`` (the
    original line count) and ``n_dropped``.

    Two Bloom filters identify candidate duplicates. Only those lines are shuffled, as SHA-256
    digests, to confirm each duplicate and find its first document, and only their documents are
    joined to the results. The filters grow with the corpus up to ``max_filter_bytes``. Beyond
    that, the false positive rate rises but the output is unchanged.

    Every row is returned once, with its other columns preserved. A null or empty text counts as one
    empty line and is unchanged. Rows with the same id are treated as one document, and rows with a
    null id are excluded from deduplication.
    """
    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    n_lines = texts.agg(F.sum(size(split("text", "\n")))).first()[0] or 0
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(
            texts,
            lambda chunk: hash_strings(_extract_long_lines(chunk, min_length).keys),
            min(n_lines * _FILTER_BITS_PER_LINE // 8, max_filter_bytes),
        )
    )
    lines_to_drop = build_lookup(
        _find_lines_to_drop(
            _find_duplicate_candidates(texts, bloom_filter, min_length)
        ),
        ["doc_id", "text_hash"],
    )

    @arrow_udf("boolean")
    def has_candidate_line(batch: pa.Array) -> pa.Array:
        row_indices = _extract_candidate_lines(
            batch, bloom_filter.value, min_length
        ).rows
        return pa.array(np.bincount(row_indices, minlength=len(batch)) > 0)

    packed = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    is_candidate = has_candidate_line(null_to_empty("row.text"))
    annotated = lines_to_drop.join(
        packed.filter(is_candidate), like=packed
    ).unionByName(packed.filter(~is_candidate), allowMissingColumns=True)
    updated_row = _remove_lines(col("row"), col("lost"), with_counts)
    return annotated.select(updated_row.alias("row")).select("row.*")


def _extract_long_lines(texts: pa.Array, min_length: int) -> _Lines:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    row_indices = pc.list_parent_indices(lines).to_numpy()[indices]
    return _Lines(
        keys.take(indices), row_indices, indices - lines.offsets.to_numpy()[row_indices]
    )


def _extract_candidate_lines(
    texts: pa.Array, bloom_filter: np.ndarray, min_length: int
) -> _Lines:
    lines = _extract_long_lines(texts, min_length)
    indices = np.flatnonzero(might_contain(bloom_filter, hash_strings(lines.keys)))
    return _Lines(*(column.take(indices) for column in lines))


def _find_duplicate_candidates(
    texts: DataFrame, bloom_filter: Broadcast, min_length: int
) -> DataFrame:
    """Find candidate duplicate lines. ``text_hash`` distinguishes texts that share an id."""

    def find_candidates(chunks: Batches) -> Batches:
        for chunk in chunks:
            lines = _extract_candidate_lines(
                chunk["text"], bloom_filter.value, min_length
            )
            digests = [sha256(key).digest() for key in as_bytes(lines.keys)]
            yield (
                chunk.select(["doc_id", "text_hash"])
                .take(lines.rows)
                .append_column("line_no", pa.array(lines.numbers, pa.int32()))
                .append_column("key", pa.array(digests, pa.binary()))
            )

    hashed = texts.withColumn("text_hash", xxhash64("text"))
    return scratch_table(
        map_chunks(
            hashed,
            find_candidates,
            "doc_id long, text_hash long, line_no int, key binary",
        )
    )


def _find_lines_to_drop(candidates: DataFrame) -> DataFrame:
    """Collect the line numbers to drop from each text into the ``lost`` column."""
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    return (
        join_lookup(candidates, duplicate_keys, "key", "inner")
        .filter(col("doc_id") > col("first_id"))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line_no").alias("lost"))
    )


def _remove_lines(row: Column, lines_to_drop: Column, with_counts: bool) -> Column:
    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), lines_to_drop)
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    lines = split(null_to_empty(row["text"]), "\n")
    fields = {
        "text": when(lines_to_drop.isNull(), row["text"]).otherwise(
            let(lines, rebuild_text)
        )
    }
    if with_counts:
        fields["n_lines"] = size(lines).cast("bigint")
        fields["n_dropped"] = coalesce(array_size(lines_to_drop), lit(0)).cast("bigint")
    for name, value in fields.items():
        row = row.withField(name, value)
    return row
