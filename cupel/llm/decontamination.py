"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.llm.corpus import build_lookup, select_texts, semi_join_ids, anti_join_ids
from cupel.llm.expressions import find_matches, null_to_empty
from cupel.operators.skew import salt_count
from cupel.sources.scratch import scratch_table

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SIMHASH_BITS = 64
_SPAN_KEYS = ["doc_id", "text_hash", "size"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window against a benchmark item.

    A window matches if the Hamming distance between the fingerprints is at most ``radius`` and the
    weighted Jaccard similarity of their shingles (``shingle_words`` words each) is at least
    ``min_similarity``. The defaults tolerate one changed word in the middle of an item of at least
    19 words, plus one more per 15 additional words. ``blocks`` trades index size against false
    positives.

    A single word has more effect on a short item's fingerprint, so items of up to ``short_words``
    words get one extra bit of radius per block. With the defaults, a sufficiently similar copy of a
    longer item contains an unchanged excerpt. In rare cases, an edited copy can still fall outside
    the radius.

    To detect truncated or abridged quotations, each n-gram of ``excerpt_words`` words in an item is
    also searched for as a separate item. The default follows Brown et al., "Language Models are
    Few-Shot Learners" (2020). Set it to ``None`` to search for full items only.
    """

    shingle_words: int = 5
    min_similarity: float = 0.5
    radius: int = 14
    blocks: int = 5
    excerpt_words: int | None = 13
    short_words: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.min_similarity <= 1 and 2 <= self.blocks <= _SIMHASH_BITS):
            raise ValueError(
                "min_similarity must lie in (0, 1], and blocks between 2 and 64"
            )
        if self.excerpt_words is not None and self.excerpt_words < self.shingle_words:
            raise ValueError("An excerpt must be at least as long as a shingle")

    @property
    def short_radius(self) -> int:
        """Hamming radius for full items of up to ``short_words`` words."""
        return self.radius + self.blocks

    @property
    def excerpt_radius(self) -> int:
        """Hamming radius for excerpts, capped at one index entry per block as they are numerous."""
        return min(self.radius, self.blocks - 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where the document contains the benchmark item.

    Text is lowercased and tokenized into runs of letters and digits. A window of the item's length
    slides over the text one word at a time and is clipped at the text boundaries. Each window gets
    a SimHash of its words, weighted by word length. Multi-index hashing finds every item of that
    size within the Hamming radius. Their similarity is then computed exactly, with shingles weighted
    by inverse item frequency. Spans that share no shingle with an item of that size are skipped,
    since their windows have similarity 0.

    ``similarity``, ``distance`` (in bits), ``start_word`` and ``end_word`` (zero-based, end
    exclusive) describe the best window, with ties going to the earliest. If no window matches the
    full item, ``is_excerpt`` is true and these columns describe an excerpt match. N-grams shared by
    different items, such as instructions, are not used as excerpts. If an excerpt has enough shared
    shingles to match on those alone, it only matches when quoted in full.

    Texts and items that are null, shorter than a shingle or have a null id never match. Rows with
    the same id are treated as one, and their best match is returned. Other columns are ignored.
    The result is empty if either input is empty.
    """
    items = _prepare_benchmark_items(benchmark, config)
    spans = _find_candidate_spans(select_texts(docs), items, config.shingle_words)
    candidates = _join_within_hamming_radius(
        _compute_window_fingerprints(spans), items, config
    )
    scored = _compute_weighted_jaccard(candidates, spans, items, config.shingle_words)
    match_details = struct(
        "similarity", "distance", "start_word", "end_word", "is_excerpt"
    )
    sort_key = struct(
        "is_excerpt", -col("similarity"), "start_word", "end_word", "distance"
    )
    return (
        scored.filter(col("similarity") >= col("min_similarity"))
        .groupBy("doc_id", "item_id")
        .agg(min_by(match_details, sort_key).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving all other rows unchanged."""
    return anti_join_ids(docs, find_leaks(docs, benchmark, config))


def _words(text: Column | str) -> Column:
    return find_matches(lower(null_to_empty(text)), _WORD_PATTERN)


def _shingle_at(words: Column, start: Column, width: int) -> Column:
    return xxhash64(*(words[start + i] for i in range(width)))


def _shingle_starts(words: Column, width: int) -> Column:
    return when(F.size(words) >= width, sequence(lit(0), F.size(words) - width))


def _hash_shingles(words: Column, width: int) -> Column:
    return transform(
        _shingle_starts(words, width), lambda start: _shingle_at(words, start, width)
    )


def _simhash_bit_weights() -> list[Column]:
    """Build one sum per bit of ``hash``, adding ``weight`` if it is set and subtracting it if not."""
    return [
        expr(f"sum((2 * getbit(hash, {bit}) - 1) * weight)")
        for bit in range(_SIMHASH_BITS)
    ]


def _simhash(bit_weights: Column) -> Column:
    return aggregate(
        bit_weights,
        lit(0).cast("bigint"),
        lambda acc, weight: shiftleft(acc, 1).bitwiseOR((weight > 0).cast("bigint")),
    )


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return distinct items and excerpts with their ``size`` in words, ``shingles`` and SimHash."""
    width = config.shingle_words
    items = (
        benchmark.select(
            "item_id", _words("text").alias("words"), lit(False).alias("is_excerpt")
        )
        .filter(col("item_id").isNotNull() & (F.size("words") >= width))
        .distinct()
        .withColumn("min_similarity", lit(config.min_similarity))
    )
    if config.excerpt_words:
        items = items.unionByName(_extract_excerpts(items, config))
    keyed_items = scratch_table(items.withColumn("item", monotonically_increasing_id()))
    fingerprints = (
        keyed_items.select("item", explode("words").alias("word"))
        .select(
            "item", xxhash64("word").alias("hash"), F.length("word").alias("weight")
        )
        .groupBy("item")
        .agg(_simhash(array(*_simhash_bit_weights())).alias("item_print"))
    )
    return scratch_table(
        keyed_items.join(fingerprints, "item").select(
            "item",
            "item_id",
            "is_excerpt",
            "min_similarity",
            "item_print",
            F.size("words").alias("size"),
            array_distinct(_hash_shingles(col("words"), width)).alias("shingles"),
        )
    )


def _extract_excerpts(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract the n-grams of longer items that are unique to one text, with ``min_similarity``."""
    size = config.excerpt_words
    width = config.shingle_words
    words = col("words")
    hashed = items.withColumn("text_hash", xxhash64(words))

    def find_shared_ngrams(length: int, output_col: str) -> DataFrame:
        ngrams = hashed.select(
            "text_hash", explode(_hash_shingles(words, length)).alias("run")
        )
        flagged = ngrams.groupBy("run").agg(
            (F.min("text_hash") < F.max("text_hash")).alias("many")
        )
        shared_ngrams = build_lookup(flagged.filter("many"), "run").join(ngrams, "semi")
        return shared_ngrams.groupBy("text_hash").agg(
            collect_set("run").alias(output_col)
        )

    is_shared = arrays_overlap(_hash_shingles(words, size), "shared_runs")
    shingles = array_distinct(_hash_shingles(words, width))
    # Shared shingles have lower weights, so this is an upper bound on the similarity they contribute.
    shared_ratio = F.size(array_intersect(shingles, "shared_shingles")) / F.size(
        shingles
    )
    threshold = when(shared_ratio >= config.min_similarity, 1.0).otherwise(
        config.min_similarity
    )
    return (
        hashed.filter(F.size(words) > size)
        .join(find_shared_ngrams(size, "shared_runs"), "text_hash", "left")
        .join(find_shared_ngrams(width, "shared_shingles"), "text_hash", "left")
        .withColumn("at", explode(_shingle_starts(words, size)))
        .withColumn("words", F.slice(words, col("at") + 1, size))
        .filter(~is_shared.eqNullSafe(True))
        .select("item_id", "words", threshold.alias("min_similarity"))
        .distinct()
        .withColumn("is_excerpt", lit(True))
    )


def _find_candidate_spans(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Find the span of words that may contain a match, and its ``offset``, per text and item size."""

    def tokenize(df: DataFrame) -> DataFrame:
        text_hash = xxhash64("text").alias("text_hash")
        return df.select("doc_id", text_hash, _words("text").alias("words"))

    words = col("words")
    item_sizes = items.select(explode("shingles").alias("shingle"), "size").distinct()
    shingles = (
        tokenize(texts)
        .withColumn("at", explode(_shingle_starts(words, width)))
        .withColumn("shingle", _shingle_at(words, col("at"), width))
        .drop("words")
    )
    bounds = scratch_table(
        build_lookup(item_sizes, "shingle")
        .join(shingles, "inner")
        .groupBy(*_SPAN_KEYS)
        .agg(
            greatest(F.min("at") + width - col("size"), lit(0)).alias("offset"),
            (F.max("at") + col("size")).alias("end"),
        )
    )
    span_words = F.slice(words, col("offset") + 1, col("end") - col("offset"))
    return scratch_table(
        tokenize(semi_join_ids(texts, bounds))
        .join(bounds, ["doc_id", "text_hash"])
        .select(*_SPAN_KEYS, "offset", span_words.alias("words"))
        .distinct()
        .withColumn("shingles", _hash_shingles(words, width))
        .withColumn("stretch", monotonically_increasing_id())
    )


def _compute_window_fingerprints(spans: DataFrame) -> DataFrame:
    """Compute a rolling SimHash for the window ending at each word, in time linear in span length.

    A word's bit weights are added when it enters the window and subtracted when it leaves. They
    are many times larger than the word itself, so they are computed after the shuffle and sort.
    """
    position, weight = col("at"), F.length("word")
    deltas = array(
        struct(position.alias("last"), weight.alias("weight")),
        struct((position + col("size")).alias("last"), (-weight).alias("weight")),
    )
    running_window = Window.partitionBy("stretch").orderBy("last")
    running_totals = (
        spans.repartition(salt_count(spans), "stretch")
        .select("stretch", "size", posexplode("words").alias("at", "word"))
        .select("stretch", "size", xxhash64("word").alias("hash"), inline(deltas))
        .sortWithinPartitions("stretch", "last")
        .withColumn(
            "votes",
            array(*(total.over(running_window) for total in _simhash_bit_weights())),
        )
    )
    fingerprint = _simhash(col("votes")).alias("window_print")
    return running_totals.select("stretch", "size", "last", fingerprint).distinct()


def _join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each window to all items of the same size within the Hamming radius of its fingerprint.

    Two such fingerprints have at least one block in which at most ``radius // blocks`` bits differ.
    Items are therefore indexed under all those variants of each block, and windows probe the index
    with their own blocks (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
    2012).
    """
    blocks = [
        range(first_bit, _SIMHASH_BITS, config.blocks)
        for first_bit in range(config.blocks)
    ]

    def build_index(df: DataFrame, radius: int) -> DataFrame:
        variants = ", ".join(
            f"named_struct('mask', {_signed_bitmask(block)}L, 'flip', {_signed_bitmask(flipped)}L)"
            for block in blocks
            for n_flips in range(radius // config.blocks + 1)
            for flipped in combinations(block, n_flips)
        )
        exploded = df.selectExpr(
            "item", "size", "item_print", f"inline(array({variants}))"
        )
        join_key = "xxhash64(size, mask, (item_print & mask) ^ flip) AS block"
        return exploded.selectExpr(
            "item", "item_print", f"{radius} AS radius", join_key
        )

    full_items = items.filter("NOT is_excerpt")
    is_short = col("size") <= config.short_words
    index = (
        build_index(full_items.filter(is_short), config.short_radius)
        .union(build_index(full_items.filter(~is_short), config.radius))
        .union(build_index(items.filter("is_excerpt"), config.excerpt_radius))
    )
    masks = ", ".join(f"{_signed_bitmask(block)}L" for block in blocks)
    probes = windows.selectExpr("*", f"explode(array({masks})) AS mask").selectExpr(
        "stretch",
        "last",
        "window_print",
        "xxhash64(size, mask, window_print & mask) AS block",
    )
    return (
        build_lookup(index, "block")
        .join(probes, "inner")
        .withColumn("distance", expr("bit_count(window_print ^ item_print)"))
        .filter(col("distance") <= col("radius"))
        .select("stretch", "last", "item", "distance")
        .distinct()
    )


def _signed_bitmask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == _SIMHASH_BITS - 1 else 1 << bit for bit in bits)


def _compute_weighted_jaccard(
    candidates: DataFrame, spans: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Compute the weighted Jaccard similarity of the shingles of each candidate window and item.

    Weights are inverse item frequencies, scaled by 1000 and rounded to integers so that sums do not
    depend on row order.
    """
    is_full_item = ~col("is_excerpt")
    n_items = items.filter(is_full_item).count()

    def idf_weight(frequency: Column) -> Column:
        return F.round(1000 * log1p(n_items / frequency)).cast("bigint")

    item_cols = ["item", "item_id", "is_excerpt", "min_similarity"]
    item_shingles = items.select(*item_cols, explode("shingles").alias("shingle"))
    weights = build_lookup(
        item_shingles.groupBy("shingle").agg(
            idf_weight(count_if(is_full_item)).alias("weight")
        ),
        "shingle",
    )
    item_shingle_lookup = build_lookup(
        item_shingles.select("item", "shingle", lit(True).alias("is_shared")),
        ["item", "shingle"],
    )
    item_totals = build_lookup(
        weights.join(item_shingles)
        .groupBy(*item_cols)
        .agg(F.sum("weight").alias("of_item")),
        "item",
    )

    start = greatest(col("last") + 1 - col("size"), lit(0))
    end = least(col("last") + 1, F.size("shingles") + width - 1)
    window_slice = F.slice(
        "shingles", start + 1, greatest(end - start - width + 1, lit(0))
    )
    window_shingles = candidates.join(spans, "stretch").select(
        *candidates.columns,
        "doc_id",
        (col("offset") + start).alias("start_word"),
        (col("offset") + end).alias("end_word"),
        explode(array_distinct(window_slice)).alias("shingle"),
    )
    shingle_weight = coalesce("weight", idf_weight(lit(1)))
    window_totals = (
        item_shingle_lookup.join(weights.join(window_shingles), like=window_shingles)
        .groupBy(*candidates.columns, "doc_id", "start_word", "end_word")
        .agg(
            F.sum(when(col("is_shared"), shingle_weight).otherwise(0)).alias("shared"),
            F.sum(when(col("is_shared"), 0).otherwise(shingle_weight)).alias("foreign"),
        )
    )
    similarity = col("shared") / (col("of_item") + col("foreign"))
    return item_totals.join(window_totals, "inner", like=candidates).withColumn(
        "similarity", similarity
    )
