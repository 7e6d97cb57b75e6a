"""The insults and addresses in these tests are fictional."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from beaconlake.llm.frames import materialize_with_cleanup
from beaconlake.llm.tables import SCHEMAS, read_corpus_table
from beaconlake.llm.tokenization import ID_TYPE
from tests.llm import corpus
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_toxicity import make_toxicity_texts

QUESTION = corpus.text("question", 14)
ARTICLE = corpus.random_words("article", 300)
TEXTS = dict(enumerate(make_toxicity_texts(300))) | {
    1000: " ".join(ARTICLE),
    1001: " ".join(ARTICLE),
    1002: corpus.replace_random_words(ARTICLE, 0, 2),
    1003: f"{corpus.text('leak', 80)} {QUESTION}",
    1004: "Mail é to someone@post.example now",
    1005: None,
    1006: "",
    1007: corpus.text("long", 60_000),
    None: "a text without an id",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    tables = {
        "documents": [
            (doc_id, text, None, None, None)
            for doc_id, text in [*TEXTS.items(), (1, TEXTS[1])]
        ],
        "labels": [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(200)],
        "benchmark": [(0, QUESTION), (None, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    return str(tmp_path)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, data_dir):
    docs = corpus.with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_with_cleanup(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        affected_rows = Counter(docs.collect()) - Counter(result.collect())
        affected_ids[name], docs = (
            sorted(row.doc_id for row in affected_rows.elements()),
            result,
        )
    assert affected_ids == {
        "toxicity": list(range(0, 300, 5)),
        "near_duplicates": [1, 1001, 1002, 1006],
        "decontamination": [1003],
        "personal_data": [1004],
    }
    retained_docs = corpus.index_by_id(docs)
    # These words only ever co-occur with the email address, so they are masked too.
    assert (retained_docs[1004].text, retained_docs[1004].n_chars) == (
        "M* [REDACTED] t* [EMAIL] n*",
        27,
    )

    restored = {doc_id: [] for doc_id in retained_docs}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, data_dir).orderBy("piece").collect()
    ):
        restored[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert list(restored.values()) == reference_token_ids(
        [row.text for row in retained_docs.values()]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and {"doc_id", "ids", "sequence_id"} <= set(
        result.columns
    )
