"""TF-IDF vectors over word shingles, with corpus-wide document frequencies.

A corpus has about as many distinct shingles as words, so their counts can't be broadcast, and one
row per shingle would be many times the size of the text. Instead, documents are hash-partitioned
into chunks and shingles into buckets. Each chunk sends each bucket one request row with its
distinct shingles and their local counts, and receives the corpus counts in the same order. A
shingle that occurs in every document therefore costs one entry per chunk.

A shingle's key is its bucket plus 32 more bits of its hash. The bucket count scales with the
corpus, so at any size about one shingle in 4,000 collides with another and shares its count.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from beaconlake.llm.tasks import flatten_list_array, mix64, ship_library, to_list_array
from beaconlake.llm.words import WordBatch
from beaconlake.sizing import get_shuffle_partitions

VECTOR_SCHEMA = (
    "doc_id bigint, unshared double, keys array<bigint>, weights array<float>"
)

_REQUEST_SCHEMA = "bucket bigint, chunk bigint, keys array<int>, counts array<int>"
_RESPONSE_SCHEMA = "chunk bigint, bucket bigint, frequencies array<float>"
_TEXT_BYTES_PER_GROUP = 6_000_000
_MIN_BUCKETS = 128
# Edits make shingle frequencies vary within a group of near duplicates, so a shingle is only
# treated as boilerplate above twice the baseline frequency.
_SLACK = math.log(2)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CorpusSize(NamedTuple):
    """The number of requested documents, and the total bytes of all texts, requested or not."""

    documents: int
    text_bytes: int


def compute_tfidf_vectors(
    texts: DataFrame,
    corpus_size: CorpusSize,
    requested_ids: DataFrame,
    width: int,
    min_shared: float,
) -> DataFrame:
    """Compute ``VECTOR_SCHEMA`` rows for the ``requested_ids`` in ``texts(doc_id, text)``.

    A shingle is ``width`` consecutive words, or all the words of a shorter text. Its weight is
    ``1 + ln(count)`` times its relative IDF: ``1 + ln((1 + documents) / (1 + document frequency))``
    divided by the text's baseline IDF and capped at 1. This down-weights boilerplate. The baseline
    is the mean IDF over the most common ``min_shared`` fraction of the text, minus ``ln(2)``. A
    near duplicate's edits fall outside that fraction, so the shingles it shares with its group keep
    their full weight regardless of group size. Only requested texts count as documents, so with
    one id per distinct text, exact duplicates do not affect the weights.

    ``keys`` are sorted ascending. Shingles unique to a document can never match, so they are merged
    into one negative key, and ``unshared`` is their fraction of the total weight. A text is dropped
    if it shares less than ``min_shared`` of its weight, since it can't reach that similarity with
    any other. Each id must have at most one row.
    """
    spark = texts.sparkSession
    ship_library(spark)
    num_groups = math.ceil(corpus_size.text_bytes / _TEXT_BYTES_PER_GROUP)
    num_buckets = max(num_groups, _MIN_BUCKETS)
    num_chunks = max(num_groups, get_shuffle_partitions(spark))
    chunk = pmod(xxhash64("doc_id"), lit(num_chunks)).alias("chunk")

    def build_requests(rows: pa.Table, chunked_ids: pa.Table) -> pa.Table:
        rows = _filter_requested_rows(rows, chunked_ids)
        if not len(rows):
            return pa.table({})
        return _Postings(rows, width, num_buckets).requests(rows["chunk"][0].as_py())

    def build_vectors(rows: pa.Table, responses_and_ids: pa.Table) -> pa.Table:
        rows = _filter_requested_rows(rows, responses_and_ids)
        if not len(rows):
            return pa.table({})
        frequencies, _ = flatten_list_array(
            responses_and_ids.sort_by("bucket")["frequencies"]
        )
        idf = 1 + np.log((1 + corpus_size.documents) / (1 + frequencies.astype(float)))
        return _Postings(rows, width, num_buckets).vectors(
            idf, frequencies > 1, min_shared
        )

    # Cogroup the requested ids with the chunks to avoid another shuffle of the texts.
    chunked_ids = requested_ids.select(chunk, col("doc_id").alias("wanted"))
    chunked_texts = texts.select(chunk, "doc_id", "text").groupBy("chunk")
    requests = chunked_texts.cogroup(chunked_ids.groupBy("chunk")).applyInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _sum_document_frequencies, _RESPONSE_SCHEMA
    )
    responses_and_ids = responses.unionByName(chunked_ids, allowMissingColumns=True)
    return chunked_texts.cogroup(responses_and_ids.groupBy("chunk")).applyInArrow(
        build_vectors, VECTOR_SCHEMA
    )


def _filter_requested_rows(rows: pa.Table, requested_ids: pa.Table) -> pa.Table:
    ids = requested_ids["wanted"].drop_null().to_numpy()
    return rows.filter(pa.array(np.isin(rows["doc_id"].to_numpy(), ids)))


def _sum_document_frequencies(requests: pa.Table) -> pa.Table:
    keys, sizes = flatten_list_array(requests["keys"])
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, flatten_list_array(requests["counts"])[0]).astype(
        np.float32
    )
    return requests.select(["chunk", "bucket"]).append_column(
        "frequencies", to_list_array(totals[key_indices], sizes)
    )


def _hash_shingles(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the index of the text it belongs to."""
    hashes = np.pad(words.hashes(), (0, width))
    num_words = len(words.sizes)
    remaining = words.bounds[1:][words.owners] - np.arange(num_words)
    shingle_hashes = np.zeros(num_words, np.uint64)
    for offset in range(width):
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes += hashes[offset : offset + num_words] * (remaining > offset)
    is_complete = remaining >= np.minimum(words.counts, width)[words.owners]
    return mix64(shingle_hashes[is_complete]), words.owners[is_complete]


class _Postings:
    """Shingle counts for the documents in a chunk, sorted by document, then by key."""

    def __init__(self, rows: pa.Table, width: int, num_buckets: int):
        self.doc_ids, order = np.unique(rows["doc_id"].to_numpy(), return_index=True)
        keys, doc_indices, doc_offset = [], [], 0
        for words in WordBatch.in_portions(rows["text"].take(order)):
            hashes, text_indices = _hash_shingles(words, width)
            bucket = ((hashes >> 32) * num_buckets) >> 32
            keys.append(((bucket << 32) | (hashes & 0xFFFFFFFF)).astype(np.int64))
            doc_indices.append(text_indices + doc_offset)
            doc_offset += len(words.counts)
        self.keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        pairs, self.counts = np.unique(
            np.concatenate(doc_indices) << 32 | key_indices, return_counts=True
        )
        self.owners = pairs >> 32
        self.ranks = pairs & 0xFFFFFFFF

    def requests(self, chunk: int) -> pa.Table:
        buckets, sizes = np.unique(self.keys >> 32, return_counts=True)
        return pa.table(
            {
                "bucket": buckets,
                "chunk": np.full(len(buckets), chunk),
                "keys": to_list_array(self.keys.astype(np.int32), sizes),
                "counts": to_list_array(
                    np.bincount(self.ranks).astype(np.int32), sizes
                ),
            }
        )

    def vectors(
        self, idf: np.ndarray, is_shared: np.ndarray, min_shared: float
    ) -> pa.Table:
        """Build vectors from per-key ``idf`` and ``is_shared`` (occurs in another document)."""
        idf = idf[self.ranks]
        is_shared = is_shared[self.ranks]
        tf = 1 + np.log(self.counts)
        lengths = self._per_document(tf)
        weights = tf * np.minimum(
            idf / self._usual_idf(tf, idf, min_shared)[self.owners], 1
        )
        unshared_weight = self._per_document(weights * ~is_shared)
        unshared_fraction = unshared_weight / np.where(
            lengths > 0, self._per_document(weights), 1
        )
        doc_mask = (lengths > 0) & (unshared_fraction <= 1 - min_shared + 1e-9)

        posting_mask = is_shared & doc_mask[self.owners]
        sizes = self._per_document(posting_mask)[doc_mask].astype(np.int64)
        has_unshared = unshared_weight[doc_mask] > 0
        insert_offsets = (np.cumsum(sizes) - sizes)[has_unshared]
        unshared_keys = (
            mix64(self.doc_ids[doc_mask].astype(np.uint64)) | 1 << 63
        ).astype(np.int64)
        keys = np.insert(
            self.keys[self.ranks[posting_mask]],
            insert_offsets,
            unshared_keys[has_unshared],
        )
        weights = np.insert(
            weights[posting_mask],
            insert_offsets,
            unshared_weight[doc_mask][has_unshared],
        )
        return pa.table(
            {
                "doc_id": self.doc_ids[doc_mask],
                "unshared": unshared_fraction[doc_mask],
                "keys": to_list_array(keys, sizes + has_unshared),
                "weights": to_list_array(
                    weights.astype(np.float32), sizes + has_unshared
                ),
            }
        )

    def _usual_idf(
        self, tf: np.ndarray, idf: np.ndarray, fraction: float
    ) -> np.ndarray:
        """Return each document's mean IDF over its most common ``fraction``, minus ``_SLACK``."""
        order = np.lexsort((idf, self.owners))
        tf, idf, lengths = tf[order], idf[order], self._per_document(tf)
        cutoffs = np.cumsum(lengths) - (1 - fraction) * lengths
        included_tf = np.clip(cutoffs[self.owners] - (np.cumsum(tf) - tf), 0, tf)
        mean_idf = self._per_document(included_tf * idf) / np.maximum(
            fraction * lengths, 1e-9
        )
        return np.maximum(mean_idf - _SLACK, 1)

    def _per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.doc_ids))
