"""Corpus tables, each stored as a Parquet file or folder ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.sizing import scale_shuffle_partitions

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, which may have more columns than ``SCHEMAS`` lists."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    scale_shuffle_partitions(df)
    return df
