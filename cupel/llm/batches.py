"""Helpers for processing text within a task as size-bounded Arrow and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: ``distinct[codes[i]]`` occurs in text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, passing it chunks that never split a text."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_iter_chunks(batches)), schema)


def map_texts(
    texts_df: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of texts, returning ``doc_id`` and the columns in ``schema``."""

    def process_chunks(chunks: Batches) -> Batches:
        for chunk in chunks:
            columns = [chunk["doc_id"], *func(chunk["text"])]
            yield pa.record_batch(columns, names=[str(i) for i in range(len(columns))])

    return map_chunks(texts_df, process_chunks, f"doc_id bigint, {schema}")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap, where Spark does not account for them.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into non-empty words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    flattened = parts.flatten()
    is_word = pc.greater(pc.binary_length(flattened), 0)
    encoded = flattened.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(parts).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert each string to UTF-8 encoded Python bytes."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, for order-sensitive hash chaining."""
    product = hashes * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in filter(len, batches):
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        split_indices = np.flatnonzero(np.diff(byte_offsets // CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)
