"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Benchmark items and documents are tokenized and normalized the same way. One automaton holds every
word n-gram of the items and scans each text once, map-side, without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from beaconlake.functions.expressions import total, with_column_no_pushdown
from beaconlake.llm.frames import materialize_with_cleanup, find_unused_column_name
from beaconlake.llm.spans import replace_spans
from beaconlake.llm.tasks import ship_library
from beaconlake.llm.words import WordBatch, extract_words

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)
OVERLAP_SCHEMA = (
    "struct<n_words: bigint, item_ids: array<string>,"
    " spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    output: str = "contamination",
    *,
    item_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 8_000_000,
) -> DataFrame:
    """Add an ``output`` column (``OVERLAP_SCHEMA``) with the benchmark overlap of each ``text``.

    ``benchmark`` has an ``item_id`` and the ``item_columns``, such as a question and its answer.
    Each value is split into n-grams of ``window_words`` words; a shorter value forms one n-gram.
    ``item_ids`` are sorted. ``spans`` are the maximal ranges covered by matching n-grams, given as
    word offsets and as code point offsets into the original text.

    An automaton uses about 50 bytes of memory per byte of n-grams. If the n-grams exceed
    ``automaton_bytes``, they are sharded across automata and the corpus is scanned once per shard.

    A null text has no words, and an item without words matches nothing. A null item id is reported
    as the empty string, and duplicate items count once. All rows of ``docs`` are kept, and an
    existing ``output`` column is replaced.
    """
    spark = docs.sparkSession
    ship_library(spark)
    ngrams = materialize_with_cleanup(
        _extract_ngrams(benchmark, item_columns, window_words)
    )
    total_bytes = ngrams.agg(total(octet_length("window"))).first()[0]
    num_shards = max(1, math.ceil(total_bytes / automaton_bytes))
    marked_df = docs.withColumn(output, lit(None).cast(OVERLAP_SCHEMA))
    for shard in range(num_shards):
        shard_ngrams = ngrams.filter(
            pmod(xxhash64("window", "item_id"), lit(num_shards)) == shard
        )
        overlap = _scan(shard_ngrams, col("text"), col(output))
        marked_df = (
            materialize_with_cleanup(marked_df) if shard else marked_df
        ).withColumn(output, overlap)
    return marked_df


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return, unchanged, the rows in which ``mark_contamination`` finds no overlap."""
    overlap_col = find_unused_column_name(docs, "found")
    marked_df = mark_contamination(docs, benchmark, overlap_col, **options)
    return marked_df.filter(size(col(overlap_col).spans) == 0).drop(overlap_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return all rows, with the spans found by ``mark_contamination`` removed from ``text``."""
    overlap_col = find_unused_column_name(docs, "found")
    clean_text = replace_spans(col("text"), col(overlap_col).spans, lambda *_: lit(""))
    return (
        mark_contamination(docs, benchmark, overlap_col, **options)
        .withColumn("text", clean_text)
        .drop(overlap_col)
    )


def _extract_ngrams(
    benchmark: DataFrame, item_columns: Sequence[str], n: int
) -> DataFrame:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    fields = benchmark.select(item_id, explode(array(*item_columns)).alias("field"))
    tokenized_df = with_column_no_pushdown(fields, "words", extract_words(col("field")))
    ngrams = transform(
        sequence(lit(0), greatest(size("words") - n, lit(0))),
        lambda start: concat_ws(
            " ", *(get("words", start + offset) for offset in range(n))
        ),
    )
    non_empty_df = tokenized_df.filter(size("words") > 0)
    return non_empty_df.select(explode(ngrams).alias("window"), "item_id").distinct()


def _scan(ngrams: DataFrame, text: Column, previous_overlap: Column) -> Column:
    scanner = ngrams.sparkSession.sparkContext.broadcast(
        _NgramScanner(ngrams.collect())
    )

    @arrow_udf(OVERLAP_SCHEMA)
    def find_benchmark_windows(
        texts: pa.Array, previous_overlaps: pa.Array
    ) -> pa.Array:
        return scanner.value.scan(texts, previous_overlaps)

    return find_benchmark_windows(text, previous_overlap)


class _NgramScanner:
    """A matcher that is broadcast as an n-gram table and builds one automaton per Python worker."""

    def __init__(self, ngrams: Iterable[tuple[str, str]]):
        self._items = defaultdict(list)
        for ngram, item_id in ngrams:
            self._items[ngram].append(item_id)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in self._items.items():
            # Use one character per byte, so match positions are offsets into ``WordBatch.normal``.
            key = f" {ngram} ".encode().decode("latin-1")
            automaton.add_word(key, (ngram.count(" ") + 1, tuple(item_ids)))
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array, previous_overlaps: pa.Array) -> pa.Array:
        """Return each text's overlap, merged with the overlap found by previous automata."""
        previous_iter = iter(previous_overlaps.to_pylist())
        overlaps = []
        for words in WordBatch.in_portions(texts):
            hits = self._hits(words)
            for text_index in range(len(words.counts)):
                overlaps.append(
                    _build_overlap(
                        words, text_index, hits.get(text_index, []), next(previous_iter)
                    )
                )
        return pa.array(overlaps, _OVERLAP_ARROW_TYPE)

    def _hits(self, words: WordBatch) -> dict[int, list[tuple[int, int, tuple]]]:
        """Return the n-gram matches as ``(first word, end word, item ids)``, by text index."""
        matches = (
            list(self._automaton.iter(words.normal.decode("latin-1")))
            if self._items
            else []
        )
        ends = np.searchsorted(words.gaps, [offset for offset, _ in matches])
        text_indices = np.searchsorted(words.bounds, ends) - 1
        ends -= words.bounds[text_indices]
        hits = defaultdict(list)
        for text_index, end, (_, (num_words, item_ids)) in zip(
            text_indices.tolist(), ends.tolist(), matches
        ):
            starts_in_same_text = end >= num_words
            if starts_in_same_text:
                hits[text_index].append((end - num_words, end, item_ids))
        return hits


def _build_overlap(
    words: WordBatch, text_index: int, hits: list, previous_overlap: dict | None
) -> dict:
    intervals = [(start, end) for start, end, _ in hits]
    item_ids = set().union(*{ids for _, _, ids in hits})
    if previous_overlap:
        intervals += [
            (span["first_word"], span["end_word"]) for span in previous_overlap["spans"]
        ]
        item_ids.update(previous_overlap["item_ids"])
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    offset = words.bounds[text_index]
    spans = [
        (start, end, *words.locate(offset + start, offset + end))
        for start, end in merged
    ]
    return {
        "n_words": words.counts[text_index],
        "item_ids": sorted(item_ids),
        "spans": spans,
    }
