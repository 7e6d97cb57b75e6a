import hashlib
import random

import pytest

from beaconlake.llm.decontamination import remove_contaminated_spans, mark_contamination
from beaconlake.llm.queries import benchmark_overlap
from beaconlake.llm.tables import SCHEMAS
from tests.llm import corpus
from tests.llm.corpus import index_by_id, documents, plain_words


def reference_overlaps(texts, items, ngram_size=10):
    """Yield each text's word count, matched positions and item IDs by brute-force n-gram search."""
    ngram_index = {}
    for item_id, item in items:
        words = plain_words(item)
        for start in range(max(len(words) - ngram_size, 0) + 1) if words else ():
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                str(item_id)
            )
    sizes = set(map(len, ngram_index))
    for words in map(plain_words, texts):
        positions, item_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield len(words), positions, sorted(item_ids)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, SCHEMAS["benchmark"])


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_finds_all_ngrams_with_single_or_sharded_automaton(spark, automaton_bytes):
    rng = random.Random(3)

    def make_random_text(num_words):
        return "".join(rng.choices(["a ", "B, ", "ab-", "é\n", "É "], k=num_words))

    items = list(enumerate(map(make_random_text, [0, 3, 4, 4, 9, 12, 20, 5, 6, 4, 4])))
    items += [items[4], (99, items[5][1]), (98, None)]
    texts = [make_random_text(rng.randrange(30)) for _ in range(300)] + [
        None,
        "",
        make_random_text(300_000),
    ]
    options = {"window_words": 4, "automaton_bytes": automaton_bytes}
    marked_df = mark_contamination(
        documents(spark, texts), make_benchmark_df(spark, items), **options
    )
    actual = index_by_id(marked_df, "contamination")
    for doc_id, expected in enumerate(reference_overlaps(texts, items, 4)):
        positions = [
            i
            for span in actual[doc_id].spans
            for i in range(span.first_word, span.end_word)
        ]
        assert (
            actual[doc_id].n_words,
            set(positions),
            actual[doc_id].item_ids,
        ) == expected
        assert len(positions) == len(set(positions))


def test_spans_use_original_offsets_and_do_not_cross_documents(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = spark.createDataFrame(
        [(None, "What is the capital?", "Zürich, of course")], schema
    )
    texts = [
        "😀 é: WHAT  is\nthe - Capital!? Well.",
        "what is",
        "the capital",
        "(Zürich of course)",
    ]
    docs = corpus.with_clashing_columns(documents(spark, texts))
    cleaned_df = remove_contaminated_spans(
        docs.union(docs), benchmark_df, item_columns=("question", "answer")
    )
    assert index_by_id(cleaned_df, "text") == {
        0: "😀 é: !? Well.",
        1: "what is",
        2: "the capital",
        3: "()",
    }
    assert cleaned_df.count() == 8 and corpus.preserves_clashing_columns(cleaned_df)


def test_empty_benchmark_matches_nothing(spark):
    marked_df = mark_contamination(
        documents(spark, ["two words", None]), make_benchmark_df(spark, [])
    )
    assert index_by_id(marked_df, 2) == {0: (2, [], []), 1: (0, [], [])}


def test_benchmark_overlap_matches_brute_force_reference(spark, medium_data):
    rows = corpus.read_stored_rows(medium_data, "documents")
    items = [
        tuple(row.values()) for row in corpus.read_stored_rows(medium_data, "benchmark")
    ]
    result_df = benchmark_overlap(spark, medium_data)
    actual = index_by_id(result_df)
    for row, (n_words, positions, item_ids) in zip(
        rows, reference_overlaps([r["text"] for r in rows], items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[row["doc_id"]][1:6] == (
            n_words,
            len(positions),
            len(item_ids),
            digest,
            bool(positions),
        )
    assert any(row.contaminated for row in actual.values())
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
