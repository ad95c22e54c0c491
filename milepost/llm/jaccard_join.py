"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets are collapsed to one representative, the smallest id.
2. Prefix filtering: each document's shingles are ordered from rare to common. Two matching
   documents share a shingle in both prefixes, so only documents with a common shingle block in
   their prefixes are compared.
3. Each block is split into tiles of bounded size, where an R-tree over count vectors generates
   the candidate pairs whose overlap may reach the threshold.
4. Candidate pairs are verified against their sets of 64-bit shingle hashes.

Rows are deduplicated by `doc_id`, keeping the greatest text. Rows with a null id are dropped. A
text that is null or has no words has an empty shingle set and matches nothing. Columns other than
`doc_id` and `text` are ignored.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from milepost.llm.count_tree import (
    NUM_GROUPS,
    CountTree,
    Sets,
    count_vector,
    meets_jaccard_threshold,
)
from milepost.llm.shingles import (
    SAMPLE_INTERVAL,
    ShingleBlockIndex,
    block_document_frequency,
    shingle_sets,
)
from milepost.llm.tasks import (
    add_computed_columns,
    column,
    shuffle_partitions,
    flat_map_slices,
    make_table_builder,
    sanitized_text,
)
from milepost.llm.text_arrays import sizes_to_offsets, get_utf8_buffers
from milepost.operators.graph import with_connected_component
from milepost.operators.ranges import broadcast_if_small
from milepost.sources.scratch import materialize

# Blocks with more documents than this are pre-clustered before candidate pairs are generated.
_LARGE_BLOCK_THRESHOLD = 16
_SHINGLES_PER_BATCH = 500_000


class JaccardJoin:
    """Find documents whose `words`-word shingle sets have Jaccard similarity >= `threshold`.

    `members` holds each document's `doc_id`, `n_shingles` and `representative`. `tile_docs` and
    `sample_every` only affect how the work is partitioned, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        words: int = 5,
        tile_docs: int = 512,
        sample_every: int = SAMPLE_INTERVAL,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._tile_docs = tile_docs
        docs = deduplicate_by_id(
            docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
        )
        block_index = ShingleBlockIndex(docs, words, sample_every)
        self.members = _assign_representatives(block_index.profiles)
        self._entries = materialize(self._prefix_entries(block_index.shared()))
        self._sets = materialize(_sets(docs, self._entries, words))
        total_shingles = self._sets.agg(F.sum("size")).first()[0] or 0
        min_batches = shuffle_partitions(docs.sparkSession)
        self._batches = max(
            min_batches, math.ceil(total_shingles / _SHINGLES_PER_BATCH)
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives `a` < `b`, with their `jaccard` similarity.

        The pair count is quadratic in the size of a near-duplicate cluster. `components` avoids
        enumerating all pairs.
        """
        return self._verified(
            self._candidates(self._entries.withColumn("group", col("doc_id")))
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, the connected component's smallest id.

        Documents in a large block are first compared with the block's hub documents. The R-trees
        then only search for matches between documents that are not already connected.
        """
        hub_edges = self._verified(self._spokes())
        grouped = materialize(
            with_connected_component(self._entries, "doc_id", hub_edges, "group")
        )
        known_edges = grouped.select(col("group").alias("a"), col("doc_id").alias("b"))
        edges = (
            self._verified(self._candidates(grouped))
            .select("a", "b")
            .union(known_edges)
        )
        labelled = with_connected_component(
            self.members, "representative", edges, "component_id"
        )
        return labelled.select("doc_id", "n_shingles", "component_id")

    def _prefix_entries(self, shared_blocks: DataFrame) -> DataFrame:
        """Return each representative's prefix blocks, those where a match can first occur.

        `rest` is the document's shingle count from that block onward, an upper bound on the overlap
        of a pair whose first common block it is. `typicality` is high if its shingles are common.
        """
        representatives = self.members.filter(col("doc_id") == col("representative"))
        doc_window = Window.partitionBy("doc_id")
        weight = F.sum(col("n") * log(block_document_frequency(col("block")))).over(
            doc_window
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        entries = materialize(
            shared_blocks.join(
                representatives.select("doc_id", col("n_shingles").alias("size")),
                "doc_id",
            )
            .select(
                "block",
                "doc_id",
                "size",
                F.sum("n").over(doc_window.orderBy(desc("block"))).alias("rest"),
                (weight / col("size")).alias("typicality"),
            )
            .filter(denominator * col("rest") >= numerator * col("size"))
        )
        # Prune against the block's smallest document, since it requires the least overlap to match.
        block_stats = entries.groupBy("block").agg(
            count("*").alias("n"), F.min("size").alias("least")
        )
        return (
            _join_group_totals(entries, block_stats.filter("n > 1"), "block")
            .filter(
                meets_jaccard_threshold(
                    col("rest"), col("size") + col("least"), self._threshold
                )
            )
            .select(*entries.columns)
        )

    def _spokes(self) -> DataFrame:
        """Pair each document in a large block with the block's two hub documents.

        One hub has the highest typicality, the other the highest size-weighted typicality.
        """
        typicality = col("typicality")
        hubs = [
            min_by("doc_id", struct(-score, "doc_id"))
            for score in (typicality, typicality * sqrt("size"))
        ]
        large_blocks = (
            self._entries.groupBy("block")
            .agg(count("*").alias("n"), array(*hubs).alias("hubs"))
            .filter(col("n") > _LARGE_BLOCK_THRESHOLD)
        )
        return (
            _join_group_totals(self._entries, large_blocks, "block")
            .select(explode("hubs").alias("a"), col("doc_id").alias("b"))
            .filter("a != b")
            .distinct()
            .withColumn("batch", self._batch_of("b"))
        )

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Return the distinct cross-group candidate pairs that pass the R-tree filter."""
        threshold = self._threshold
        entry = struct("doc_id", "group", "size", "rest", "asks", "is_indexed", "point")
        tiles = (
            self._tiled(entries)
            .join(self._sets.select("doc_id", "point").hint("merge"), "doc_id")
            .groupBy("block", "row", "column")
            .agg(collect_list(entry).alias("entries"))
            .select("entries", self._batch_of("block", "row", "column").alias("batch"))
        )

        def search_tiles(tile_entries: pa.ListArray, batches: pa.Array) -> np.ndarray:
            candidates = _generate_candidate_pairs(
                tile_entries, batches.to_numpy(), threshold
            )
            return np.concatenate([np.zeros((3, 0), np.int64), *candidates], axis=1)

        pairs = flat_map_slices(
            tiles,
            search_tiles,
            "a LONG, b LONG, batch LONG",
            slice_size=self._tile_docs,
        )
        return pairs.groupBy("a", "b").agg(F.min("batch").alias("batch"))

    def _tiled(self, entries: DataFrame) -> DataFrame:
        """Replicate each entry to its tiles, where a tile pairs a `row` and a `column` chunk.

        In a large block, the largest group gets dedicated trailing chunks. These are never paired
        with each other, so a block that is a single group of near-duplicates produces no tiles.
        """
        total, largest = F.sum("count"), F.max("count")
        settled_size = when(
            (total > _LARGE_BLOCK_THRESHOLD) | (largest == total), largest
        ).otherwise(0)
        block_chunks = (
            entries.groupBy("block", "group")
            .count()
            .groupBy("block")
            .agg(
                when(settled_size > 0, max_by("group", struct("count", "group"))).alias(
                    "settled"
                ),
                ceil((total - settled_size) / self._tile_docs).alias("open_chunks"),
                ceil(settled_size / self._tile_docs).alias("settled_chunks"),
            )
            .filter("open_chunks > 0")
        )
        is_settled = col("group") == col("settled")
        doc_hash = xxhash64("doc_id")
        n_open = col("open_chunks")
        n_settled = col("settled_chunks")
        settled_chunk = n_open + pmod(doc_hash, n_settled)
        open_chunk = pmod(doc_hash, n_open)
        chunk = when(is_settled, settled_chunk).otherwise(open_chunk)
        n_tiles = when(is_settled, n_open).otherwise(n_open + n_settled)
        other_chunk = col("other")
        return (
            _join_group_totals(entries, block_chunks, "block")
            .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
            .withColumns(
                {
                    "row": least(chunk, other_chunk),
                    "column": greatest(chunk, other_chunk),
                }
            )
            .withColumns(
                {"asks": chunk <= other_chunk, "is_indexed": chunk >= other_chunk}
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the Jaccard threshold.

        Each shingle set is shuffled once per batch, however many pairs in that batch use it.
        """
        pairs = materialize(pairs)
        threshold = self._threshold
        sets = (
            pairs.select(
                col("batch").alias("to"), explode(array("a", "b")).alias("doc_id")
            )
            .distinct()
            .join(self._sets.select("doc_id", "shingles").hint("merge"), "doc_id")
        )
        schema = "a LONG, b LONG, overlap LONG, sizes LONG"
        make_table = make_table_builder(schema)

        def compute_overlaps(batch_pairs: pa.Table, batch_sets: pa.Table) -> pa.Table:
            views = (
                np.frombuffer(value.as_buffer(), np.uint64)
                for value in batch_sets["shingles"]
            )
            shingles_by_id = dict(zip(batch_sets["doc_id"].to_numpy().tolist(), views))
            a, b = (batch_pairs[side].to_numpy().tolist() for side in "ab")
            set_pairs = [
                (shingles_by_id[left], shingles_by_id[right])
                for left, right in zip(a, b)
            ]
            sizes = [len(left) + len(right) for left, right in set_pairs]
            return make_table(
                a, b, [_intersection_size(*pair) for pair in set_pairs], sizes
            )

        overlap, sizes = col("overlap"), col("sizes")
        return (
            pairs.groupBy("batch")
            .cogroup(sets.groupBy("to"))
            .applyInArrow(compute_overlaps, schema)
            .filter(meets_jaccard_threshold(overlap, sizes, threshold))
            .select("a", "b", (overlap / (sizes - overlap)).alias("jaccard"))
        )

    def _batch_of(self, *key_cols: str) -> Column:
        return pmod(xxhash64(*key_cols), lit(self._batches))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns."""
    components = JaccardJoin(docs, threshold, words).components()
    duplicates = components.filter(col("doc_id") != col("component_id"))
    return _filter_by_ids(deduplicate_by_id(docs), duplicates, "anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text per `doc_id`. Only duplicate ids are aggregated."""
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    best_row = max_by(struct(*map(column, docs.columns)), struct("text")).alias("best")
    deduplicated = (
        _filter_by_ids(docs, duplicate_ids, "semi")
        .groupBy("doc_id")
        .agg(best_row)
        .select("best.*")
    )
    return _filter_by_ids(docs, duplicate_ids, "anti").union(deduplicated)


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `doc_id`, broadcasting small id sets to avoid shuffling the texts."""
    ids = materialize(ids.select("doc_id"))
    ids = broadcast_if_small(ids, ids.count())
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def _join_group_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join per-group totals to `df`. They must be materialized for Spark to split skewed keys."""
    totals = materialize(totals)
    return df.join(broadcast_if_small(totals, totals.count()), key, how)


def _assign_representatives(profiles: DataFrame) -> DataFrame:
    duplicate_digests = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
        .filter("n > 1")
    )
    return _join_group_totals(profiles, duplicate_digests, "digest", "left").select(
        "doc_id", "n_shingles", coalesce("first_id", "doc_id").alias("representative")
    )


def _sets(docs: DataFrame, entries: DataFrame, words: int) -> DataFrame:
    """Compute the shingle set and count vector of each document that has a prefix entry."""

    def compute_sets(texts: pa.Array) -> list[tuple]:
        sets = shingle_sets(texts, words)
        return list(
            zip(*((len(s), s.tobytes(), count_vector(s).tobytes()) for s in sets))
        )

    candidate_docs = _filter_by_ids(docs, entries.select("doc_id").distinct(), "semi")
    schema = "size LONG, shingles BINARY, point BINARY"
    return add_computed_columns(
        candidate_docs, sanitized_text(), compute_sets, schema, keep=["doc_id"]
    )


def _generate_candidate_pairs(
    tiles: pa.ListArray, batches: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield candidate pairs as 3 x n arrays of smaller ids, larger ids and batch numbers."""
    entries = tiles.flatten()
    offsets = sizes_to_offsets(tiles.value_lengths().to_numpy())
    ids, groups, sizes, suffix_sizes, is_query, is_indexed = (
        field.to_numpy(zero_copy_only=False) for field in entries.flatten()[:-1]
    )
    points = (
        get_utf8_buffers(entries.flatten()[-1])[0]
        .view(np.int32)
        .reshape(-1, NUM_GROUPS)
    )
    sets = Sets(points, sizes, suffix_sizes)
    for start, end, batch in zip(offsets, offsets[1:], batches):
        queries, indexed = (
            start + np.flatnonzero(mask[start:end]) for mask in (is_query, is_indexed)
        )
        for query_idx, match_idx in CountTree(sets.take(indexed)).candidates(
            sets.take(queries), threshold
        ):
            left = queries[query_idx]
            right = indexed[match_idx]
            is_new = (groups[left] != groups[right]) & (
                (left < right) | ~is_indexed[left]
            )
            a, b = ids[left[is_new]], ids[right[is_new]]
            yield np.array([np.minimum(a, b), np.maximum(a, b), np.full(len(a), batch)])


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
