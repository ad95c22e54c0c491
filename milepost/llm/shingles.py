"""Compute word shingles and index the ones shared across documents."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from milepost.llm.tasks import (
    add_computed_columns,
    shuffle_partitions,
    flat_map_slices,
    make_table_builder,
    sanitized_text,
)
from milepost.llm.text_arrays import (
    sizes_to_offsets,
    cut_bytes,
    hash_spans,
    lookup_sorted,
    mix64,
    find_run_offsets,
    get_utf8_buffers,
    find_word_spans,
)
from milepost.sources.scratch import materialize

# A block ID packs its shingles' document frequency in the high bits and a signature in the low bits.
_SIGNATURE_BITS = 40
_MAX_FREQUENCY = (1 << 63 - _SIGNATURE_BITS) - 1

# A shingle is hot if at least `_HOT_SAMPLE_THRESHOLD` documents in a 1/`sample_every` sample contain it.
SAMPLE_INTERVAL = 256
_HOT_SAMPLE_THRESHOLD = 4
_MAX_HOT_SHINGLES = 1_000_000

_POSTINGS_PER_PART = 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `words` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but
    fewer than `words` yields a single shingle.
    """
    data, bounds = get_utf8_buffers(pc.ascii_lower(texts))
    starts, ends, bounds = find_word_spans(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds
    )
    word_counts = np.diff(bounds)
    padding = np.where(word_counts > 0, words - word_counts, 0).clip(0)
    word_hashes = np.insert(
        hash_spans(data, starts, ends), np.repeat(bounds[1:], padding), 0
    )
    shingle_hashes = word_hashes.copy()
    for shift in range(1, words):
        shingle_hashes[:-shift] = mix64(shingle_hashes[:-shift]) + word_hashes[shift:]
    offsets = sizes_to_offsets(word_counts + padding)
    sizes = (word_counts + padding - words + 1).clip(0)
    return [
        _deduplicate_values(shingle_hashes[offset : offset + size])
        for offset, size in zip(offsets, sizes)
    ]


def block_document_frequency(block: Column) -> Column:
    """Return the approximate document frequency of a block's shingles."""
    return shiftright(block, _SIGNATURE_BITS)


class ShingleBlockIndex:
    """Groups shingles shared by multiple documents into blocks, with IDs ordered by frequency.

    Shingles that occur in the same set of documents, such as those of a copied passage, form one
    block. Exact results only require that a shingle maps to the same block in every document, so
    hash collisions and hot-shingle sampling can hurt performance but never cause a missed match.

    `docs` must have one row per `doc_id`. `profiles` holds each document's `n_shingles` and a
    `digest` that is identical for identical shingle sets.
    """

    def __init__(
        self, docs: DataFrame, words: int, sample_every: int = SAMPLE_INTERVAL
    ):
        self._docs, self._words = docs, words
        self._hot = docs.sparkSession.sparkContext.broadcast(
            self._hot_blocks(sample_every)
        )
        self.profiles = materialize(self._profiles())

    def shared(self) -> DataFrame:
        """Return the shingle count `n` for each (`doc_id`, `block`) pair."""
        hot_df = self.profiles.select(
            "doc_id", inline(arrays_zip("hot_blocks", "hot_counts"))
        )
        rare_df = self._rare_postings().withColumn("n", lit(1))
        return (
            rare_df.union(hot_df).groupBy("doc_id", "block").agg(F.sum("n").alias("n"))
        )

    def _hot_blocks(self, sample_every: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hot shingles and their block IDs. Hot shingles skip the postings shuffle."""
        words = self._words

        def compute_shingles(texts: pa.Array) -> list[list]:
            return [
                [shingles.view(np.int64) for shingles in shingle_sets(texts, words)]
            ]

        sample_df = self._docs.filter(xxhash64("doc_id") % sample_every == 0)
        frequency = least(col("sightings") * sample_every, lit(_MAX_FREQUENCY))
        signature = shiftrightunsigned("holders", 64 - _SIGNATURE_BITS)
        hot_table = (
            add_computed_columns(
                sample_df,
                sanitized_text(),
                compute_shingles,
                "shingles ARRAY<LONG>",
                keep=["doc_id"],
            )
            .select("doc_id", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                count("*").alias("sightings"),
                bit_xor(xxhash64("doc_id")).alias("holders"),
            )
            .filter(col("sightings") >= _HOT_SAMPLE_THRESHOLD)
            .select(
                "shingle",
                (shiftleft(frequency, _SIGNATURE_BITS) + signature).alias("block"),
            )
            .orderBy(desc("block"))
            .limit(_MAX_HOT_SHINGLES)
            .toArrow()
        )
        shingles = hot_table["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        return shingles[order], hot_table["block"].to_numpy()[order]

    def _profiles(self) -> DataFrame:
        words, hot_lookup = self._words, self._hot

        def build_profile(shingles: np.ndarray) -> tuple:
            blocks = lookup_sorted(*hot_lookup.value, shingles, 0)
            block_counts = (
                np.unique(blocks[blocks > 0], return_counts=True)
                if blocks.any()
                else ([], [])
            )
            return len(shingles), xxhash.xxh3_128_digest(shingles), *block_counts

        def compute_profiles(texts: pa.Array) -> list[tuple]:
            return list(zip(*map(build_profile, shingle_sets(texts, words))))

        schema = "n_shingles LONG, digest BINARY, hot_blocks ARRAY<LONG>, hot_counts ARRAY<LONG>"
        return add_computed_columns(
            self._docs, sanitized_text(), compute_profiles, schema, keep=["doc_id"]
        )

    def _rare_postings(self) -> DataFrame:
        """Return a (`doc_id`, `block`) row for each posting of a shingle that is neither hot nor unique.

        Most shingles are unique, and identifying them takes the only large shuffle. To reduce its
        size, each row packs many postings, each as four bytes of the hash and a document ID offset.
        """
        words, hot_lookup = self._words, self._hot
        total_shingles = self.profiles.agg(F.sum("n_shingles")).first()[0] or 0
        min_partitions = shuffle_partitions(self._docs.sparkSession)
        n_partitions = max(
            min_partitions, math.ceil(total_shingles / _POSTINGS_PER_PART)
        )

        def pack_rare_postings(texts: pa.Array, doc_ids: pa.Array) -> list:
            doc_shingles = shingle_sets(texts, words)
            shingles = np.concatenate(doc_shingles)
            is_rare = lookup_sorted(*hot_lookup.value, shingles, 0) == 0
            posting_doc_ids = np.repeat(
                doc_ids.to_numpy(), list(map(len, doc_shingles))
            )
            return _pack_postings(
                shingles[is_rare], posting_doc_ids[is_rare], n_partitions
            )

        schema = "doc_id LONG, block LONG"
        make_table = make_table_builder(schema)
        packed_schema = "part INT, least_id LONG, hashes BINARY, offsets BINARY"
        return (
            flat_map_slices(
                self._docs.select(sanitized_text(), "doc_id"),
                pack_rare_postings,
                packed_schema,
            )
            .groupBy("part")
            .applyInArrow(
                lambda table: make_table(
                    *_find_shared_postings(*_unpack_postings(table))
                ),
                schema,
            )
        )


def _deduplicate_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    duplicate_indices = np.flatnonzero(values[1:] == values[:-1])
    return np.delete(values, duplicate_indices) if len(duplicate_indices) else values


def _pack_postings(
    shingles: np.ndarray, doc_ids: np.ndarray, n_partitions: int
) -> list:
    if not len(shingles):
        return [[], [], [], []]
    partition_ids = ((shingles >> 32) * n_partitions >> 32).astype(
        np.min_scalar_type(n_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    bounds = find_run_offsets(partition_ids[order])
    offsets = (doc_ids - doc_ids.min()).view(np.uint64)
    return [
        partition_ids[order[bounds[:-1]]].astype(np.int32),
        np.full(len(bounds) - 1, doc_ids.min()),
        cut_bytes(shingles.astype(np.uint32)[order], bounds),
        cut_bytes(offsets.astype(np.min_scalar_type(offsets.max()))[order], bounds),
    ]


def _unpack_postings(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, doc_ids = [], []
    for row in table.to_pylist():
        hashes.append(np.frombuffer(row["hashes"], np.uint32))
        offsets = np.frombuffer(
            row["offsets"], f"u{len(row['offsets']) // len(hashes[-1])}"
        )
        doc_ids.append(offsets.astype(np.int64) + row["least_id"])
    return np.concatenate(hashes), np.concatenate(doc_ids)


def _find_shared_postings(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ID and block ID of each posting whose hash occurs more than once."""
    sort_keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    matches_next = np.append(sort_keys[1:] ^ sort_keys[:-1] < 1 << 32, False)
    sort_keys = sort_keys[matches_next | np.roll(matches_next, 1)]
    doc_ids = doc_ids[sort_keys.astype(np.uint32)]
    bounds = find_run_offsets(sort_keys >> 32)
    frequencies = np.diff(bounds)
    signatures = (
        np.add.reduceat(mix64(~doc_ids.view(np.uint64)), bounds[:-1])
        >> 64 - _SIGNATURE_BITS
    )
    blocks = frequencies.clip(0, _MAX_FREQUENCY) << _SIGNATURE_BITS | signatures.astype(
        np.int64
    )
    return doc_ids, np.repeat(blocks, frequencies)
