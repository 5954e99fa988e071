"""BPE encoding and decoding of a corpus, using a precomputed lexicon of its frequent words."""

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, octet_length

from cupel.llm.batches import (
    Batches,
    map_chunks,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from cupel.llm.corpus import select_texts
from cupel.llm.transducer import Transducer
from cupel.llm.vocabulary import Vocabulary
from cupel.sources.scratch import new_folder

_MAX_LEXICON_WORD_LENGTH = 64


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 200_000
) -> Transducer:
    """Build a transducer that maps up to ``max_words`` frequent words to their token ids.

    All texts are scanned, but a word is only counted if it repeats within a chunk of a few
    megabytes. The lexicon is only a cache: its contents do not affect a text's token ids.
    """

    def count_repeated_words(chunks: Batches) -> Batches:
        for chunk in chunks:
            words = split_words(chunk["text"])
            counts = np.bincount(words.codes)
            yield pa.record_batch({"word": words.distinct, "count": counts}).filter(
                counts > 1
            )

    frequent_words_df = (
        map_chunks(select_texts(docs), count_repeated_words, "word string, count long")
        .filter(octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    words = frequent_words_df.select("word").toArrow()["word"].combine_chunks()
    return Transducer.compile_words(
        words, lambda batch: vocabulary.encode_words(batch).to_pylist()
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: Transducer,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, matching the ``tokenizers`` library exactly.

    Executors memory-map the ``lexicon`` and run BPE merges only for words missing from it.
    ``with_decoded`` adds a ``decoded`` column, as in :func:`decode_documents`. There is no shuffle.

    Rows are encoded independently and without truncation, so ids may be null or duplicated. Null,
    empty and blank texts have no tokens. Other columns are ignored; empty input gives empty output.
    """
    spark = docs.sparkSession
    file_name = _distribute_file(spark, lexicon.to_bytes())

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = _encode_texts(
            texts, vocabulary, Transducer.memory_map(SparkFiles.get(file_name))
        )
        return [ids, vocabulary.decode(ids)] if with_decoded else [ids]

    schema = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return map_texts(select_texts(docs), encode, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into space-separated words, adding or replacing ``decoded``.

    A null list decodes to an empty string, and null or unknown ids are skipped.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded_df.withColumn("decoded", decode("token_ids"))


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    words = split_words(texts)
    is_cached, cached_ids = lexicon.look_up(words.distinct)
    uncached_words = (
        words.distinct.filter(~is_cached).to_numpy(zero_copy_only=False).tolist()
    )
    encodings = pa.concat_arrays([cached_ids, vocabulary.encode_words(uncached_words)])
    indices = (
        np.where(
            is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
        )
        - 1
    )
    ids_by_word = encodings.take(indices[words.codes])
    offsets = ids_by_word.offsets.take(
        lengths_to_offsets(np.bincount(words.rows, minlength=len(texts)))
    )
    return pa.ListArray.from_arrays(offsets, ids_by_word.values)


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to shared storage and distribute it to all current and future executors."""
    sc = spark.sparkContext
    uri = f"{new_folder(spark, 'lexicon')}.arrow"
    path = sc._jvm.org.apache.hadoop.fs.Path(uri)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    sc.addFile(uri)
    return path.getName()
