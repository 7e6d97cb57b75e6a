"""Queries that run each corpus operator on its full table, given a session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from beaconlake.functions.expressions import array_sum
from beaconlake.llm.chat import format_chats
from beaconlake.llm.decontamination import mark_contamination
from beaconlake.llm.embedding_dedup import find_duplicate_embeddings
from beaconlake.llm.frames import text_or_empty
from beaconlake.llm.identifiers import IDENTIFIER_KINDS
from beaconlake.llm.licenses import mark_licenses
from beaconlake.llm.packing import SequenceCapacity, pack
from beaconlake.llm.sanitisation import mark_personal_data
from beaconlake.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    add_region,
)
from beaconlake.llm.tables import read_corpus_table
from beaconlake.llm.text_dedup import find_duplicate_classes
from beaconlake.llm.tokenization import tokenize
from beaconlake.llm.toxicity import ToxicityModel, train_toxicity
from beaconlake.llm.url_filter import Rule, classify_pages

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SHARD_COUNT, RECORD_HEADER_BYTES = 40, 16
TOXICITY_THRESHOLD = 0.7
# Mentions score lower than notices: a text may discuss a licence without being released under it.
MENTION_SCORE = 0.5


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers, and list all spans that sanitisation would replace.

    ``spans`` is a comma-separated list of ``kind:start:end``. ``base_sha256`` is the hash of the same
    list restricted to direct identifiers, excluding the terms that disclose them.
    """
    marked_df = mark_personal_data(_read_texts(spark, data_dir), output="found")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return marked_df.select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    overlap = col("found")
    n_hit = array_sum(
        transform(overlap.spans, lambda span: span.end_word - span.first_word)
    )
    span_strings = transform(
        overlap.spans, lambda span: concat_ws(":", span.start, span.end)
    )
    return mark_contamination(
        _read_texts(spark, data_dir), benchmark_df, "found"
    ).select(
        "doc_id",
        overlap.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        _array_size(overlap.item_ids).alias("n_items"),
        sha2(array_join(overlap.item_ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        array_join(span_strings, ",").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return classify_pages(pages_df, URL_RULES).select("page_id", "judgement.*")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into sequences of at most 4,096 tokens."""
    return pack(build_token_pieces(_read_texts(spark, data_dir)).drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity of at least 0.95 and mark one per group as kept."""
    return find_duplicate_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards by id, across two regions of four racks with five shards each.

    ``grown_shard`` is the document's shard after adding a third region containing a 41st shard.
    """
    text_bytes = text_or_empty().cast("binary")
    records_df = _read_texts(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    tree = build_uniform_tree(SHARD_COUNT)
    shard_after_scale_out = shard_for_key(col("doc_id"), add_region(tree, "region-2"))
    sharded_df = assign_shards(records_df, tree)
    return sharded_df.select(
        *records_df.columns, "shard", "slot", shard_after_scale_out.alias("grown_shard")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document using exact licence name matches and fuzzy notice matches.

    The ``base`` columns cover the exact matches. ``score`` is the highest notice similarity, and at
    least ``MENTION_SCORE`` if a licence is mentioned.
    """
    mentions = col("licenses.mentions")
    notices = col("licenses.notices")

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    mention_score = when(size(mentions) > 0, MENTION_SCORE).otherwise(0.0)
    span_strings = transform(
        notices, lambda span: concat_ws(":", span.label, span.start, span.end)
    )
    return mark_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "licenses.n_words",
        _array_size(mentions).alias("n_base"),
        array_min(mentions.word).alias("first_word"),
        array_max(mentions.word).alias("last_word"),
        format_labels(mentions.label).alias("base_labels"),
        format_labels(concat(mentions.label, notices.label)).alias("labels"),
        greatest(array_max(notices.similarity), mention_score).alias("score"),
        array_join(span_strings, ",").alias("spans"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and mark one per group as kept."""
    return find_duplicate_classes(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the ``held_out`` third."""
    docs_df = _read_texts(spark, data_dir)
    model = fit_toxicity_model(docs_df, read_corpus_table(spark, data_dir, "labels"))
    return model.score(docs_df, "score").select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, excluding partial snapshots of longer conversations."""
    chats_df = format_chats(read_corpus_table(spark, data_dir, "conversations"))
    span_strings = transform(
        "loss_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return chats_df.withColumn("loss_spans", array_join(span_strings, ","))


def build_token_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a CRC32 checksum of each piece's token ids.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE`` and defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize(
        docs_df, tokenizer_path, END_OF_DOCUMENT_ID, SequenceCapacity().longest_piece
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def fit_toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train on two thirds of the document ids, holding out the rest for evaluation."""
    return train_toxicity(
        docs_df.filter(~_is_held_out()), labels_df.filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(items: Column) -> Column:
    return size(items).cast("bigint")
