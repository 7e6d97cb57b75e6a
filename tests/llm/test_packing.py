import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from tokenizers import Tokenizer

from beaconlake.llm.packing import SequenceCapacity, assemble_sequences, best_fit, pack
from beaconlake.llm.queries import TOKENIZER_FILE, packed_pieces
from beaconlake.llm.tokenization import ID_TYPE, CachingEncoder, tokenize
from tests.llm import corpus
from tests.llm.corpus import documents

EDGE_CASE_FRAGMENTS = [
    *"aJ1's. \t\n\x0b\x01\x1c\x85\u00a0\u0301\u030cΣİ😀",
    "<|endoftext|>",
    "'re",
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence ID, asserting each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(prev.length for prev in sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        lengths = np.array([piece.length for piece in sequence])
        assert (
            [lengths.sum(), len(sequence), lengths @ lengths] <= capacity.limits
        ).all()
    return sequences


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("beaconlake.llm.tokenization._MEMO_BYTES", 5000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = CachingEncoder(tokenizer.to_str())

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


@pytest.mark.parametrize(
    "capacity, lengths, sequences",
    [
        (SequenceCapacity(10), [6, 7, 3, 4], [0, 1, 1, 0]),
        (SequenceCapacity(10), [6, 6, 4], [0, 1, 0]),
        (SequenceCapacity(10, documents=2), [2, 2, 2], [0, 0, 1]),
        (SequenceCapacity(10, attention=0.4), [5, 5, 3], [0, 1, 0]),
        (SequenceCapacity(10, 4, weights=(1, 0, 0)), [8, 3, 3, 1], [0, 1, 1, 0]),
        (SequenceCapacity(10, 4, weights=(0, 1, 0)), [8, 3, 3, 1], [0, 1, 1, 1]),
        (SequenceCapacity(10, 4, weights=(0, 0, 1)), [4, 4, 7, 1], [0, 0, 1, 1]),
    ],
)
def test_best_fit_respects_limit_and_weight_of_each_dimension(
    capacity, lengths, sequences
):
    assert best_fit(np.array(lengths), capacity)[0].tolist() == sequences


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [corpus.text(seed, seed % 23) for seed in range(150)] + ["copy"] * 80
    texts += [None, "", "a " * 63, "a " * 64, corpus.text("long", 20_000)]
    capacity = SequenceCapacity(tokens=80, documents=6, attention=0.64)
    docs = corpus.with_clashing_columns(documents(spark, texts))
    pieces = tokenize(docs, tokenizer_file(), 1, capacity.longest_piece)
    packed_df = pack(
        pieces.selectExpr("*", "'own' AS lot", "0 AS offset"), capacity, 500
    ).cache()
    ids_by_sequence = {
        row[0]: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    restored = defaultdict(list)
    packed_df.unpersist()
    assert (
        validate_and_group_sequences(packed_rows, capacity).keys()
        == ids_by_sequence.keys()
    )
    for piece in sorted(packed_rows):
        assert (
            piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
            and piece.lot == "own"
        )
        restored[piece.doc_id] += ids_by_sequence[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert restored == dict(enumerate(reference_token_ids(texts)))


def test_identical_pieces_with_null_ids_are_spread_across_packing_groups(spark):
    columns = (
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "2 AS length",
        "id AS serial",
    )
    packed_rows = pack(
        spark.range(3000).selectExpr(*columns), SequenceCapacity(10), 100
    ).collect()
    assert sorted(piece.serial for piece in packed_rows) == list(range(3000))
    assert len(validate_and_group_sequences(packed_rows, SequenceCapacity(10))) < 630
    assert max(Counter(piece.sequence_id % 30 for piece in packed_rows).values()) < 200


def test_token_ids_are_not_sent_to_packing_udf(spark, monkeypatch, nothing_is_small):
    udf_input_types = []
    original_apply = GroupedData.applyInArrow

    def spy_apply(grouped, *args):
        udf_input_types.extend(dtype for _, dtype in grouped._df.dtypes)
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    columns = "id AS doc_id", "0 AS piece", "2 AS length", "binary(string(id)) AS ids"
    pieces = spark.range(50).selectExpr(*columns, "-id AS place", "-id AS key")
    packed_df = pack(pieces, SequenceCapacity(10))
    assert packed_df.columns == [*pieces.columns, "sequence_id", "offset"]
    assert udf_input_types and "binary" not in udf_input_types
    packed_rows = packed_df.collect()
    assert sorted(piece[:-2] for piece in packed_rows) == pieces.collect()
    assert len(validate_and_group_sequences(packed_rows, SequenceCapacity(10))) == 10


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 11), (2, 0, None)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(pieces, SequenceCapacity(10))


def test_packed_pieces_query_packs_expected_ids_near_optimally(spark, medium_data):
    rows = corpus.read_stored_rows(medium_data, "documents")
    expected = [
        (
            row["doc_id"],
            start // 4096,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, ID_TYPE)),
        )
        for row, ids in zip(rows, reference_token_ids([row["text"] for row in rows]))
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    actual = packed_pieces(spark, medium_data).collect()
    assert sorted(piece[:5] for piece in actual) == sorted(expected)
    min_sequences = math.ceil(sum(piece.length for piece in actual) / 4096)
    assert (
        len(validate_and_group_sequences(actual, SequenceCapacity()))
        <= min_sequences + 1
    )
