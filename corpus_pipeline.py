"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

The data directory contains ``documents``, ``labels`` and ``benchmark``. Each stage takes the
session, the previous stage's output and that directory. All stages but the last preserve their
input columns, including any extra ones. Null and empty texts pass every filter except
deduplication, which treats them as duplicates of each other. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beaconlake.llm.decontamination import drop_contaminated
from beaconlake.llm.frames import materialize_with_cleanup, find_unused_column_name
from beaconlake.llm.packing import pack
from beaconlake.llm.queries import (
    TOXICITY_THRESHOLD,
    build_token_pieces,
    fit_toxicity_model,
)
from beaconlake.llm.sanitisation import sanitise
from beaconlake.llm.tables import read_corpus_table
from beaconlake.llm.text_dedup import drop_near_duplicates
from beaconlake.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on confirmed examples in ``labels``.

    Nothing is dropped if there are no confirmed examples. Duplicate rows get the same score.
    """
    score_col = find_unused_column_name(docs, "score")
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        model.score(docs, score_col)
        .filter(col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Null-ID rows are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a ``benchmark`` item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the terms that disclose them, without dropping any rows.

    ``n_chars`` is recomputed for rows whose text changes.
    """
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their token ``ids``, into 4,096-token sequences.

    ``beaconlake.llm.packing.assemble_sequences`` combines the result into one row per sequence.
    """
    return pack(build_token_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
