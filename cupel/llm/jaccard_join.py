"""An exact Jaccard self-join on word shingles, using parity sketches and prefix filtering.

Two similar sets differ in at most ``slack`` shingles, and so in at most ``slack`` sketch blocks.
Under any global ordering of blocks, they must therefore share one of their first ``slack + 1``
blocks. Blocks are ordered rarest first, which keeps boilerplate out of the join.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.llm.batches import Batches, to_list_array, map_chunks
from cupel.llm.corpus import build_lookup, select_texts, semi_join_ids, anti_join_ids
from cupel.llm.parity_sketches import (
    ShingleSets,
    compute_block_keys,
    find_component_roots,
    max_symmetric_difference,
    build_shingle_sets,
    find_similar_sets,
    size_band,
)
from cupel.operators.components import connected_components
from cupel.operators.joins import join_lookup
from cupel.sources.scratch import scratch_table

_SET_KEYS = ["digest", "band"]
_MEMBER_COLUMNS = ["group_id", "doc_id", "n_shingles"]
_SKETCH_FIELDS = (
    "doc_id long, n_shingles long, digest binary, band int, is_own_band boolean, slack long,"
    " blocks array<long>"
)

# Fixed overhead added to each document's shingle count. Limits the short documents per slice.
_DOCUMENT_WEIGHT = 256


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    slice_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Each text is ASCII-lowercased and converted to a set of shingles of ``shingle_words`` words. A
    shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is at
    least ``similarity``, and ``component_id`` is the smallest id in the connected component. There
    are no false negatives; shingles are compared by their 64-bit hashes.

    Identical sets are deduplicated before the join. Candidates are compared within groups, so
    candidate pairs are never materialized. A group larger than ``slice_shingles`` is split into
    slices, which are compared pairwise. The first pass compares each slice with the first slice,
    which connects a large cluster of near duplicates in linear time. Only members still outside the
    group's largest component are then compared with all the other slices.

    A null, empty or blank text has no shingles and no edges. Rows with the same id are treated as
    one document with the edges of all its texts. A row with a null id has a null ``component_id``.
    Other columns are ignored, and empty input gives an empty result.
    """
    join = _JaccardJoin(docs, shingle_words, similarity, slice_shingles)
    first_pass = join.connect(join.slices.withColumn("open_slices", lit(1)))
    components = connected_components(join.copies.union(first_pass))
    if not (large_groups := join.slices.filter(col("slices") > 2)).isEmpty():
        second_pass = join.connect(
            _slices(_mark_largest_component(large_groups, components), slice_shingles)
        )
        components = connected_components(components.union(second_pass))

    doc_sizes = join.sketches.filter("is_own_band").select("doc_id", "n_shingles")
    return doc_sizes.join(
        components, doc_sizes["doc_id"] == components["node"], "left"
    ).select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    slice_shingles: int = 500_000,
) -> DataFrame:
    """Return the similarity graph's edges as ``doc_id``, a smaller ``other_id``, and ``jaccard``.

    Documents with identical shingle sets are paired only with their representative, the one with
    the smallest id. All edges between representatives are returned, so the result can grow
    quadratically with the size of a near-duplicate cluster. Nulls, blank texts and duplicate ids
    are handled as in :func:`find_similar_groups`.
    """
    join = _JaccardJoin(docs, shingle_words, similarity, slice_shingles)
    edges = join.copies.withColumn("jaccard", lit(1.0)).union(join.pair(join.slices))
    edges_by_pair = edges.filter(col("doc_id") != col("other_id")).groupBy(
        "doc_id", "other_id"
    )
    return edges_by_pair.agg(F.max("jaccard").alias("jaccard"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each :func:`find_similar_groups` cluster.

    Retained rows are unchanged. Rows with a null id or no words are always retained.
    """
    groups = find_similar_groups(docs, shingle_words, similarity)
    return anti_join_ids(docs, groups.filter(col("doc_id") != col("component_id")))


class _JaccardJoin:
    """Self-join state: exact-duplicate edges (``copies``) and ``slices`` of candidates to verify."""

    def __init__(
        self, docs: DataFrame, width: int, similarity: float, slice_shingles: int
    ) -> None:
        if not 0 < similarity <= 1 or width < 1:
            raise ValueError(
                "similarity must lie in (0, 1], and shingle_words must be positive"
            )
        self._texts = select_texts(docs)
        self._width = width
        self._threshold = Fraction(similarity).limit_denominator(10_000)

        self.sketches = _build_sketches(self._texts, width, self._threshold)
        eligible = self.sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        distinct_sets = _deduplicate_sets(eligible)
        self.copies = _link_exact_duplicates(eligible, distinct_sets)
        groups = _build_candidate_groups(
            _select_rarest_blocks(_filter_candidate_sketches(eligible, distinct_sets))
        )
        self.slices = _slices(
            groups.withColumn("is_settled", lit(False)), slice_shingles
        )

    def connect(self, slices: DataFrame) -> DataFrame:
        """Return an edge from each document to the root of its component within each tile."""
        return self._verified(
            slices, _find_spanning_edges, "doc_id long, other_id long"
        )

    def pair(self, slices: DataFrame) -> DataFrame:
        """Return all similar pairs within each tile."""
        return self._verified(
            slices, _find_all_edges, "doc_id long, other_id long, jaccard double"
        )

    def _verified(
        self, slices: DataFrame, find_edges: Callable, schema: str
    ) -> DataFrame:
        width = self._width
        threshold = self._threshold
        tiles = _tiles(slices)

        def verify(tile: pa.Table) -> pa.Table:
            sorted_tile = tile.sort_by("doc_id")
            sets = build_shingle_sets(sorted_tile["text"].combine_chunks(), width)
            return find_edges(sorted_tile["doc_id"].to_numpy(), sets, threshold)

        tiles_with_text = tiles.join(
            semi_join_ids(self._texts, slices).distinct(), "doc_id"
        )
        return tiles_with_text.groupBy("tile").applyInArrow(verify, schema)


def _build_sketches(texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Build a sketch of each shingle set for every size band it can match in.

    A pair is compared in the band of its smaller set, so sets are also sketched for lower bands.
    """

    def sketch_partition(chunks: Batches) -> Batches:
        for chunk in chunks:
            sets = build_shingle_sets(chunk["text"], width)
            digests = pa.array(map(xxhash.xxh3_128_digest, sets.each()), pa.binary())
            own_bands = size_band(sets.sizes)
            min_bands = size_band(
                -(-sets.sizes * similarity.numerator // similarity.denominator)
            )
            for band in range(min_bands.min(), own_bands.max() + 1):
                in_band = (min_bands <= band) & (band <= own_bands)
                sizes = sets.sizes[in_band]
                keys = compute_block_keys(sets.only(in_band), band, similarity).view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].filter(in_band),
                        "n_shingles": sizes,
                        "digest": digests.filter(in_band),
                        "band": np.full(len(sizes), band, np.int32),
                        "is_own_band": own_bands[in_band] == band,
                        "slack": max_symmetric_difference(
                            np.minimum(sizes, 1 << band), similarity
                        ),
                        "blocks": to_list_array(
                            keys.ravel(), np.full(len(sizes), keys.shape[1])
                        ),
                    }
                )

    sketches = map_chunks(texts, sketch_partition, _SKETCH_FIELDS)
    return scratch_table(
        sketches.withColumn("sketch_id", monotonically_increasing_id())
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return the smallest document id, its sketch id and the count of ``copies`` per set and band."""
    return scratch_table(
        sketches.groupBy(*_SET_KEYS).agg(
            F.min("doc_id").alias("other_id"),
            min_by("sketch_id", "doc_id").alias("sketch_id"),
            F.max("slack").alias("slack"),
            count("*").alias("copies"),
        )
    )


def _link_exact_duplicates(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    duplicates = distinct_sets.filter(col("copies") > 1).select(
        *_SET_KEYS, "other_id", "copies"
    )
    matched = join_lookup(
        sketches.filter("is_own_band"),
        duplicates,
        _SET_KEYS,
        "inner",
        counted_by="copies",
    )
    return matched.select("doc_id", "other_id")


def _filter_candidate_sketches(
    sketches: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Keep one sketch per set and band, dropping those with more than ``slack`` unshared blocks."""
    unshared_counts = (
        sketches.select("sketch_id", explode("blocks").alias("block"))
        .groupBy("block")
        .agg(count("*").alias("holders"), F.min("sketch_id").alias("sketch_id"))
        .filter(col("holders") == 1)
        .groupBy("sketch_id")
        .agg(count("*").alias("unshared"))
    )
    candidate_sets = distinct_sets.join(unshared_counts, "sketch_id", "left").filter(
        zeroifnull("unshared") <= col("slack")
    )
    candidates = build_lookup(candidate_sets.select("sketch_id"), "sketch_id").join(
        sketches, "semi"
    )
    return scratch_table(
        candidates.select("sketch_id", "doc_id", "n_shingles", "slack", "blocks")
    )


def _select_rarest_blocks(candidates: DataFrame) -> DataFrame:
    """Select the shared blocks among each sketch's ``slack + 1`` rarest blocks.

    Each row includes the sketch's ``leader``: the smallest id of a sketch with any of those blocks.
    """
    blocks = candidates.select(
        "sketch_id",
        "doc_id",
        "n_shingles",
        (size("blocks") - col("slack") - 1).cast("int").alias("spare"),
        explode("blocks").alias("block"),
    )
    shared_blocks = (
        blocks.groupBy("block")
        .agg(count("*").alias("holders"), F.min("sketch_id").alias("first_holder"))
        .filter(col("holders") > 1)
    )
    rarest_first = sort_array(collect_list(struct("holders", "block", "first_holder")))
    prefixes = (
        join_lookup(blocks, shared_blocks, "block", "inner", counted_by="holders")
        .groupBy("sketch_id", "doc_id", "n_shingles", "spare")
        .agg(rarest_first.alias("shared"))
        .filter(size("shared") > col("spare"))
        .withColumn("shared", F.slice("shared", 1, size("shared") - col("spare")))
        .withColumn("leader", array_min("shared.first_holder"))
    )
    return scratch_table(
        prefixes.select(
            "doc_id", "n_shingles", "leader", explode("shared.block").alias("block")
        )
    )


def _build_candidate_groups(blocks: DataFrame) -> DataFrame:
    """Assign documents to groups so that any two with a common block share a ``group_id``.

    Near duplicates have many blocks in common. Grouping each block's documents under their smallest
    ``leader`` means they are compared roughly once instead of once per block.
    """
    block_groups = (
        blocks.groupBy("block")
        .agg(count("*").alias("holders"), F.min("leader").alias("group_id"))
        .filter(col("holders") > 1)
    )
    members = join_lookup(blocks, block_groups, "block", "inner", counted_by="holders")
    return scratch_table(members.select(*_MEMBER_COLUMNS).distinct())


def _mark_largest_component(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Flag members of each group's largest component, to skip comparing them with each other again."""
    labelled = groups.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).withColumn("component", coalesce("component", "doc_id"))
    largest_components = (
        labelled.groupBy("group_id", "component")
        .count()
        .groupBy("group_id")
        .agg(
            max_by("component", "count").alias("largest"),
            F.sum("count").alias("members"),
        )
    )
    is_settled = (col("component") == col("largest")).alias("is_settled")
    joined = join_lookup(labelled, largest_components, "group_id", counted_by="members")
    return scratch_table(joined.select(*_MEMBER_COLUMNS, is_settled))


def _slices(groups: DataFrame, slice_shingles: int) -> DataFrame:
    """Hash-partition each group into ``slices``, storing each member's slice index in ``own``.

    The first ``open_slices`` slices contain the members whose ``is_settled`` flag is false.
    """
    is_settled = col("is_settled")
    doc_hash = xxhash64("doc_id")

    def count_slices(condition: Column) -> Column:
        weight = when(condition, col("n_shingles") + _DOCUMENT_WEIGHT).otherwise(0)
        return ceil(F.sum(weight) / slice_shingles)

    sizes = groups.groupBy("group_id").agg(
        count_slices(~is_settled).alias("open_slices"),
        (count_slices(~is_settled) + count_slices(is_settled)).alias("slices"),
        count("*").alias("members"),
    )
    n_open = col("open_slices")
    slice_index = when(is_settled, n_open + pmod(doc_hash, col("slices") - n_open))
    joined = join_lookup(
        groups, sizes.filter(n_open > 0), "group_id", "inner", counted_by="members"
    )
    return scratch_table(
        joined.withColumn("own", slice_index.otherwise(pmod(doc_hash, n_open)))
    )


def _tiles(slices: DataFrame) -> DataFrame:
    """Assign documents to tiles, pairing each open slice with every slice in its group."""
    n_partners = expr("if(own < open_slices, slices, open_slices)")
    tile = xxhash64("group_id", least("own", "other"), greatest("own", "other"))
    slice_pairs = slices.withColumn("other", explode(sequence(lit(0), n_partners - 1)))
    return slice_pairs.select(tile.alias("tile"), "doc_id")


def _find_spanning_edges(
    ids: np.ndarray, sets: ShingleSets, similarity: Fraction
) -> pa.Table:
    root_ids = ids[find_component_roots(sets, similarity)]
    return pa.table({"doc_id": ids, "other_id": root_ids}).filter(ids != root_ids)


def _find_all_edges(
    ids: np.ndarray, sets: ShingleSets, similarity: Fraction
) -> pa.Table:
    pairs = np.array(list(find_similar_sets(sets, similarity)), float).reshape(-1, 3)
    doc_ids, other_ids = ids[pairs[:, :2].astype(int)].T
    return pa.table({"doc_id": doc_ids, "other_id": other_ids, "jaccard": pairs[:, 2]})
