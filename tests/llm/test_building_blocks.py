"""Tests for the word, span and connected-component utilities shared by several operators."""

import itertools
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, greatest

from beaconlake.llm.components import connected_components
from beaconlake.llm.spans import replace_spans, prefix_scan
from beaconlake.llm.words import WordBatch, extract_words
from tests.llm.corpus import (
    index_by_id,
    documents,
    reference_connected_components,
    plain_words,
    find_word_matches,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB9 _.\n\x00éÉ😀\u00a0", max_size=40) | st.text(), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_offsets_match_regex_reference(texts):
    batch = WordBatch(pa.array(texts, pa.string()))
    expected = [match for text in texts for match in find_word_matches(text)]
    assert batch.counts.tolist() == [len(plain_words(text)) for text in texts]
    assert batch.normal.decode().split(" ")[1:-1] == [match[0] for match in expected]
    assert [batch.locate(i, i + 1) for i in range(len(expected))] == [
        m.span() for m in expected
    ]
    hash_word_pairs = set(
        zip(batch.hashes().tolist(), (match[0] for match in expected))
    )
    assert (
        len(hash_word_pairs)
        == len({h for h, _ in hash_word_pairs})
        == len({word for _, word in hash_word_pairs})
    )


def test_extract_words_matches_reference(spark):
    texts = ["Don't_stop É😀 A1-b2\x00c", "", "..."]
    actual = index_by_id(
        documents(spark, texts).select("doc_id", extract_words(col("text"))), 1
    )
    assert actual == dict(enumerate(map(plain_words, texts)))


def test_prefix_scan_accumulates_across_blocks(spark):
    arrays = [
        random.Random(size).choices(range(99), k=size)
        for size in (0, 1, 256, 257, 1000)
    ]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    actual = df.select(
        prefix_scan(col("values")), prefix_scan(col("values"), greatest)
    ).collect()
    assert actual == [
        (list(itertools.accumulate(values)), list(itertools.accumulate(values, max)))
        for values in arrays
    ]


def test_replace_spans_resolves_overlaps_and_preserves_surrounding_text(spark):
    cases = [
        ("a😀cdefgh", [(5, 7), (1, 4), (2, 3), (3, 5)], "a<3><1><2>h"),
        ("\ufeffab\ufeff", [(1, 3)], "\ufeff<2>\ufeff"),
        ("ab", [(0, 2), (0, 1)], "<2>"),
        ("ab", [], "ab"),
        (None, [], None),
    ]
    schema = (
        "text string, spans array<struct<start: bigint, end: bigint>>, expected string"
    )
    replaced_text = replace_spans(
        col("text"), col("spans"), lambda _, length: format_string("<%d>", length)
    )
    actual = spark.createDataFrame(cases, schema).select(replaced_text).collect()
    assert actual == [case[2:] for case in cases]


def test_connected_components_spanning_multiple_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    rng.shuffle(edges)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(edges * 2, "a bigint, b bigint")
    actual = connected_components(edges_df, links_per_task=150).collect()
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
