import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from beaconlake.llm.queries import text_duplicates
from beaconlake.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from beaconlake.llm.weighted_minhash import compute_minhash_signature, weighted_jaccard
from tests.llm import corpus
from tests.llm.corpus import (
    index_by_id,
    documents,
    replace_random_words,
    plain_words,
    random_words,
)


def reference_duplicate_clusters(texts):
    """Return each text's cluster ID, using weighted Jaccard on all pairs that share a shingle."""
    shingle_bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words)
        for words in map(plain_words, texts)
    ]
    postings = defaultdict(list)
    first_id_by_text = {
        text or "": doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    for doc_id in sorted(first_id_by_text.values()):
        for shingle in shingle_bags[doc_id]:
            postings[shingle].append(doc_id)

    def compute_weights(bag):
        idf = {
            key: 1 + math.log((1 + len(first_id_by_text)) / (1 + len(postings[key])))
            for key in bag
        }
        tf = {key: 1 + math.log(count) for key, count in bag.items()}
        tf_budget = remaining_tf = 0.8 * sum(tf.values())
        trimmed_mean_idf = 0
        for key in sorted(bag, key=idf.get):
            trimmed_mean_idf += min(tf[key], remaining_tf) * idf[key] / tf_budget
            remaining_tf = max(remaining_tf - tf[key], 0)
        idf_cap = max(trimmed_mean_idf - math.log(2), 1)
        return Counter({key: tf[key] * min(idf[key] / idf_cap, 1) for key in bag})

    vectors = list(map(compute_weights, shingle_bags))
    totals = [vector.total() for vector in vectors]

    def is_similar(a, b):
        left, right = vectors[a], vectors[b]
        intersection = sum(
            min(left[key], right[key]) for key in left.keys() & right.keys()
        )
        return intersection / (totals[a] + totals[b] - intersection) >= 0.8 - 1e-6

    groups = set(map(tuple, postings.values()))
    candidate_pairs = {
        pair for group in groups for pair in itertools.combinations(group, 2)
    }
    exact_pairs = [
        (doc_id, first_id_by_text[text or ""]) for doc_id, text in enumerate(texts)
    ]
    return corpus.reference_connected_components(
        range(len(texts)), exact_pairs + [p for p in candidate_pairs if is_similar(*p)]
    )


@pytest.mark.parametrize("change", [0.1, 0.5, 2.0])
def test_minhash_agreement_approximates_weighted_jaccard(change):
    rng = np.random.default_rng(0)
    keys = np.arange(-20, 300)
    weights = rng.lognormal(size=320)
    left = keys[:310], weights[:310]
    right = keys[10:], weights[10:] * rng.lognormal(sigma=change, size=310)
    agreement = np.mean(
        compute_minhash_signature(*left, 4001)
        == compute_minhash_signature(*right, 4001)
    )
    assert agreement == pytest.approx(weighted_jaccard(*left, *right), abs=0.025)


def test_finds_all_duplicates_in_skewed_buckets(spark, nothing_is_small):
    rng = random.Random(4)
    base_words = random_words("origin", 200)
    variants = [
        replace_random_words(base_words, seed, rng.randrange(1, 9))
        for seed in range(60)
    ]
    texts = [
        *variants,
        *(replace_random_words(text.split(), text, 2) for text in variants),
    ]
    chain_words = random_words("drifting", 150)
    for step in range(12):
        texts.append(replace_random_words(chain_words, f"step {step}", 2))
        chain_words = texts[-1].split()
    texts += [corpus.text("copied", 50)] * 100
    texts += [
        f"{corpus.text('footer', 60)} {corpus.text(seed, 40)}" for seed in range(60)
    ]
    rng.shuffle(texts)
    expected = reference_duplicate_clusters(texts)
    result = find_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_shingles=1500)
    )
    assert index_by_id(result, "class_id") == expected
    assert 70 < len(set(expected.values())) < 130


def test_finds_duplicates_among_non_pivot_documents(spark, monkeypatch):
    def stub_pivot_links(members, *_):
        return members.select("doc_id", "pivot").limit(0)

    monkeypatch.setattr("beaconlake.llm.text_dedup._pivot_links", stub_pivot_links)
    base_words = random_words("origin", 300)
    texts = [
        " ".join(base_words),
        *(replace_random_words(base_words, seed, 1) for seed in range(12)),
    ]
    result = find_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_shingles=900)
    )
    assert index_by_id(result, "class_id") == {0: 0} | dict.fromkeys(range(1, 13), 1)


def test_boilerplate_is_downweighted(spark):
    header = corpus.text("header", 45)
    body = corpus.text("body", 100)
    texts = [
        body,
        f"{header} {body}",
        *(f"{header} {corpus.text(n, 30)}" for n in range(150)),
    ]
    actual = index_by_id(find_duplicate_classes(documents(spark, texts)), "class_id")
    assert actual == {doc_id: doc_id for doc_id in range(len(texts))} | {1: 0}


def test_near_duplicate_clusters_with_heavily_duplicated_text(spark):
    base_words = random_words("origin", 100)
    texts = [" ".join(base_words)] * 1000 + [
        " ".join([*base_words[:50], "changed", *base_words[51:]])
    ]
    texts += [corpus.text(seed, 10) for seed in range(1999)]
    actual = index_by_id(find_duplicate_classes(documents(spark, texts)), "class_id")
    assert actual == {doc_id: 0 if doc_id <= 1000 else doc_id for doc_id in range(3000)}


def test_many_near_duplicates_cluster_with_original(spark):
    def make_variant(seed, positions):
        return " ".join(
            f"{word}{seed}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    # A variant shares 176 of 216 shingles with the original after four edits, but only 171 of 221 after five.
    base_words = random_words("origin", 200)
    texts = [
        " ".join(base_words),
        *(make_variant(n, range(4 + n % 38, 156, 38)) for n in range(400)),
    ]
    texts += [make_variant(n, range(4 + n % 38, 194, 38)) for n in range(400, 410)]
    texts += [corpus.text(seed, 10) for seed in range(600)]
    actual = index_by_id(find_duplicate_classes(documents(spark, texts)), "class_id")
    assert actual == {
        doc_id: 0 if doc_id <= 400 else doc_id for doc_id in range(len(texts))
    }


def test_repeated_line_does_not_merge_or_split_clusters(spark):
    line = corpus.text("line", 6) + "\n"
    body = corpus.text("body", 400)
    texts = [
        line * 900 + body,
        line * 300 + body,
        line * 900 + corpus.text("other", 400),
    ]
    assert index_by_id(find_duplicate_classes(documents(spark, texts)), "class_id") == {
        0: 0,
        1: 0,
        2: 2,
    }


def test_deduplicates_edge_case_rows(spark):
    long_doc_words = random_words("long", 120_000)
    rows = [(1, None), (2, ""), (3, "?!"), (4, "?!"), (5, "...")]
    rows += [(6, "Hi there"), (7, "hi, THERE!")]
    rows += [
        (8, "hi"),
        (9, "twice"),
        (9, "twice"),
        (None, "hi"),
        (-5, "one"),
        (-5, "other"),
    ]
    rows += [
        (10, " ".join(long_doc_words)),
        (11, replace_random_words(long_doc_words, 0, 500)),
        (12, " ".join(long_doc_words[:60_000])),
    ]
    docs = corpus.with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [1, 3, 5, 6, 8, 9, None, -5, 10, 12]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)
    assert (
        deduplicated_df.columns == docs.columns
        and corpus.preserves_clashing_columns(deduplicated_df)
    )


def test_rows_sharing_hot_id_are_treated_as_one_document(spark, nothing_is_small):
    base_words = random_words("origin", 200)
    rows = [(1, " ".join(base_words))] * 300 + [
        (2, replace_random_words(base_words, 0, 1)),
        (3, corpus.text(3, 200)),
    ]
    result = find_duplicate_classes(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    assert sorted(result.collect()) == [(1, 1, True), (2, 1, False), (3, 3, True)]


def test_text_duplicates_query_matches_all_pairs_reference(spark, medium_data):
    rows = sorted(
        corpus.read_stored_rows(medium_data, "documents"), key=lambda row: row["doc_id"]
    )
    ids = [row["doc_id"] for row in rows]
    clusters = reference_duplicate_clusters([row["text"] for row in rows])
    expected = [(ids[i], ids[root], i == root) for i, root in clusters.items()]
    assert sorted(text_duplicates(spark, medium_data).collect()) == expected
