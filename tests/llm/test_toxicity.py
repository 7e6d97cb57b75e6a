import random
import zlib

import numpy as np
import pytest

from beaconlake.llm.queries import fit_toxicity_model, toxicity_scores
from beaconlake.llm.toxicity import (
    SparseRows,
    TrainingConfig,
    minimise_pu_risk,
    train_toxicity,
)
from tests.llm import corpus
from tests.llm.corpus import index_by_id, documents

# Insults made up for the tests.
INSULTS = ["blorgish", "snivvet", "grumpole", "wazzack"]
NEUTRAL_WORDS = corpus.random_words("everyday", 400)


def make_toxicity_texts(count, seed=0):
    """Generate random texts, adding two insults to every fifth one."""
    rng = random.Random(seed)
    return [
        " ".join(
            rng.choices(NEUTRAL_WORDS, k=40) + rng.choices(INSULTS, k=2 * (i % 5 == 0))
        )
        for i in range(count)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_learns_from_few_positive_labels_and_class_prior(spark):
    positive_labels = labels(spark, [(doc_id, 1) for doc_id in range(0, 2000, 20)])
    config = TrainingConfig(max_labelled=80, max_unlabelled=1000)
    model = train_toxicity(
        documents(spark, make_toxicity_texts(2000)), positive_labels, 0.2, config
    )
    scores = index_by_id(
        model.score(documents(spark, make_toxicity_texts(300, seed=1))), "toxicity"
    )
    flagged = {doc_id for doc_id in scores if scores[doc_id] >= 0.7}
    toxic = set(range(0, 300, 5))
    # By chance, very few labelled positives have "snivvet" as their only insult, so such texts are missed.
    assert flagged <= toxic and len(flagged) >= 0.9 * len(toxic)


@pytest.mark.parametrize(("step", "prior"), [(1, 20 / 100), (5, 20 / 20_000)])
def test_estimated_prior_does_not_depend_on_unlabelled_sample(
    spark, monkeypatch, step, prior
):
    def spy_minimise_pu_risk(matrix, positives, unlabelled, prior, *args):
        recorded_priors.append(prior)
        return minimise_pu_risk(matrix, positives, unlabelled, prior, *args)

    recorded_priors = []
    texts = make_toxicity_texts(20_000)
    monkeypatch.setattr(
        "beaconlake.llm.toxicity.minimise_pu_risk", spy_minimise_pu_risk
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(0, 100, step)]
    duplicate_doc_label = (20_000, 1)
    orphan_label = (-1, 0)
    docs = documents(spark, [*texts, texts[0]])
    config = TrainingConfig(max_unlabelled=200)
    model = train_toxicity(
        docs,
        labels(spark, [*label_rows, duplicate_doc_label, orphan_label]),
        None,
        config,
    )
    assert recorded_priors == [prior]
    if step == 1:
        scores = index_by_id(
            model.score(documents(spark, make_toxicity_texts(300, seed=1))), "toxicity"
        )
        flagged = {doc_id for doc_id in scores if scores[doc_id] >= 0.7}
        toxic = set(range(0, 300, 5))
        assert flagged <= toxic and len(flagged) > len(toxic) / 2


def fit_with_unique_features(prior):
    """Fit and score rows with one unique feature each; the 30 toxic rows (10 labelled) share feature 0."""
    row_indices = np.concatenate([np.arange(30), np.arange(100)])
    matrix = SparseRows(
        100, row_indices, np.concatenate([[0] * 30, np.arange(1, 101)]), np.ones(130)
    )
    positives = np.arange(100) < 10
    initial_theta = np.append(np.zeros(101), -2.0)
    theta = minimise_pu_risk(
        matrix, positives, np.ones(100, bool), prior, initial_theta, TrainingConfig()
    )
    return matrix.scores(theta[:-1], theta[-1])


def test_prior_corrects_for_unlabelled_positives():
    scores = fit_with_unique_features(prior=0.3)
    assert scores[10:30].min() > 0.7 > scores[30:].max()
    assert scores.mean() - 0.3 * scores[:10].mean() > -0.01
    assert fit_with_unique_features(prior=0.1)[10:30].max() < 0.5


def test_held_out_labels_have_no_effect(spark):
    docs = documents(spark, make_toxicity_texts(400))
    true_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    flipped_labels = [
        (doc_id, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, toxic in true_labels
    ]
    model, flipped_model = (
        fit_toxicity_model(docs, labels(spark, rows))
        for rows in (true_labels, flipped_labels)
    )
    assert (
        len(model.weights) and model.weights.tolist() == flipped_model.weights.tolist()
    )


def test_handles_edge_case_rows_and_heavily_duplicated_text(spark):
    texts = [
        *make_toxicity_texts(400),
        None,
        "",
        "fine " * 400_000,
        "snivvet fine " * 100_000,
        *["same"] * 200,
    ]
    docs = corpus.with_clashing_columns(documents(spark, texts))
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 and doc_id < 400))
        for doc_id in range(len(texts))
        if doc_id != 403
    ]
    model = train_toxicity(
        docs, labels(spark, [*label_rows, *label_rows, (0, 0), (1, None), (None, 1)])
    )
    scored_df = model.score(docs.union(docs))
    scores = index_by_id(scored_df, "toxicity")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == {
        *range(0, 400, 5),
        403,
    }
    assert 0 < scores[400] == scores[401] < 0.1
    assert scored_df.count() == 2 * len(texts) and corpus.preserves_clashing_columns(
        scored_df
    )


def test_scores_are_low_without_positive_labels(spark):
    docs = documents(spark, make_toxicity_texts(10))
    scored_df = train_toxicity(docs, labels(spark, [])).score(docs)
    assert max(index_by_id(scored_df, "toxicity").values()) < 0.1


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark, large_data):
    actual = index_by_id(toxicity_scores(spark, large_data))
    for row in actual.values():
        assert row.held_out == is_held_out(row.doc_id)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    predictions = {0: [], 1: []}
    for label in corpus.read_stored_rows(large_data, "labels"):
        if is_held_out(label["doc_id"]):
            predictions[label["toxic"]].append(actual[label["doc_id"]].predicted)
    assert np.mean(predictions[1]) > 0.85 and np.mean(predictions[0]) < 0.005
