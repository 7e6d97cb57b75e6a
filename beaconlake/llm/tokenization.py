"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Token ids are stored as little-endian uint32 bytes, the layout that training loaders memory-map.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from beaconlake.llm.frames import text_or_empty
from beaconlake.llm.tasks import (
    sizes_to_parent_indices,
    sizes_to_local_indices,
    iter_batch_slices,
    ship_library,
)

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_BATCH_BYTES = 4 << 20
_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_MARKER = b"\x01"
_PROBE_TEXT = "It's 42 o'clock,\tCafé  owner's\n\nnew-line. (End) ".encode()


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_piece_tokens: int = 4096,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id`` and return rows of ``PIECE_SCHEMA``.

    Documents longer than ``max_piece_tokens`` are split, and only the last piece may be shorter.
    ``start`` is the piece's token offset in its document. ``tokenizer_file`` is a JSON file from
    the ``tokenizers`` library and only needs to be readable on the driver.

    Null or empty text yields just the EOS token. Duplicate rows yield duplicate pieces, and a null
    ``doc_id`` stays null. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(
        CachingEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                encoded = [
                    ids + eos_bytes
                    for ids in encoder.value.encode(batch["text"][batch_slice])
                ]
                yield _split_into_pieces(
                    batch["doc_id"][batch_slice], encoded, max_piece_tokens
                )

    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(encode_and_split, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: list[bytes], max_piece_tokens: int
) -> pa.RecordBatch:
    stride = max_piece_tokens * ID_TYPE.itemsize
    pieces = [
        ids[start : start + stride]
        for ids in encoded
        for start in range(0, len(ids), stride)
    ]
    piece_counts = np.array([-(-len(ids) // stride) for ids in encoded])
    piece_indices = sizes_to_local_indices(piece_counts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(sizes_to_parent_indices(piece_counts)),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_piece_tokens,
            "length": [len(piece) // ID_TYPE.itemsize for piece in pieces],
            "ids": pieces,
        }
    )


def _as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


class CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of token ids per word.

    Per-word caching is only correct if the tokenizer splits on whitespace and discards it. Other
    tokenizers are detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._memo = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        if not self._works_by_word:
            return [self._encode_one(text).tobytes() for text in _as_bytes(texts)]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.cast(pa.binary()).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return _as_bytes(
            pc.binary_join(
                pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
            )
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        if self._memo.nbytes > _MEMO_BYTES:
            # Evict the newest entries, since common words tend to be cached first.
            self._memo = self._memo[: len(self._memo) // 2]
        match_indices = pc.index_in(self._memo["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = _as_bytes(words.take(miss_indices))
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._encode_words(batch)], pa.binary()
        )
        cached_ids = self._memo["ids"].filter(match_indices.is_valid()).chunks
        new_entries = pa.table(
            [words.take(miss_indices), new_ids], schema=self._memo.schema
        )
        self._memo = (
            pa.concat_tables([self._memo, new_entries]) if new_words else self._memo
        )
        return pa.concat_arrays([*cached_ids, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Join words with a marker, encode them in one call and split the ids on that marker."""
        ids = self._encode_one((b" " + _MARKER + b" ").join(words))
        marker_offsets = (
            np.flatnonzero(ids == self._marker_ids[0]) * ID_TYPE.itemsize
        ).tolist()
        if len(marker_offsets) != len(words) - 1:
            return [self._encode_one(word).tobytes() for word in words]
        id_bytes = ids.tobytes()
        starts = [0, *(offset + ID_TYPE.itemsize for offset in marker_offsets)]
        return [
            id_bytes[start:end]
            for start, end in zip(starts, [*marker_offsets, len(id_bytes)])
        ]

    def _encode_one(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _marker_ids(self) -> np.ndarray:
        return self._encode_one(_MARKER)

    @cached_property
    def _works_by_word(self) -> bool:
        ids_per_word = np.concatenate(
            [self._encode_one(word) for word in _PROBE_TEXT.split()]
        )
        return len(self._marker_ids) == 1 and np.array_equal(
            ids_per_word, self._encode_one(_PROBE_TEXT)
        )
