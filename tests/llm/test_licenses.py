"""The license notices in these tests are misspelled on purpose."""

import random

import pytest

from beaconlake.llm.licenses import LicenseNotice, mark_licenses
from beaconlake.llm.queries import license_labels
from tests.llm import corpus
from tests.llm.corpus import index_by_id, documents, plain_words


def reference_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, using the full DP table."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def test_seed_filter_finds_all_matches_within_max_edits(spark):
    rng = random.Random(2)
    phrase = "licence générale de test"

    def make_corrupted_text():
        chars = list(phrase)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "é", "😀", " "])
        return " ".join(
            [*corpus.random_words(rng.random(), rng.randrange(2)), "".join(chars)]
        )

    texts = [make_corrupted_text() + rng.choice(["", " and more"]) for _ in range(600)]
    actual = index_by_id(
        mark_licenses(documents(spark, texts), [LicenseNotice("test", phrase, 3)], []),
        2,
    )
    for doc_id, text in enumerate(texts):
        edits = reference_substring_edit_distance(
            f" {phrase} ", f" {' '.join(plain_words(text))} "
        )
        assert [notice.edits for notice in actual[doc_id].notices] == [edits] * (
            edits <= 3
        ), text


def test_notices_have_expected_labels_and_offsets(spark):
    cases = {
        "é😀 Released undr the MIT Licence.": [("mit", "undr the MIT Licence", 2)],
        "Released under the MPL License.": [],
        "Licensed under CC BY-NC 4.0": [("cc-by-nc", "Licensed under CC BY-NC", 0)],
        "Licensed under CC BY 4.0": [("cc-by", "Licensed under CC BY", 0)],
        "# GNU Lesser General\n# Public License": [
            ("lgpl", "GNU Lesser General\n# Public License", 0)
        ],
        "ALL RIGHTS RESERVED. Al rights reserved": [
            ("proprietary", "ALL RIGHTS RESERVED", 0),
            ("proprietary", "Al rights reserved", 1),
        ],
        "all rights": [],
        "reserved": [],
        "": [],
        None: [],
    }
    docs = corpus.with_clashing_columns(documents(spark, [*cases, *cases]))
    marked_df = mark_licenses(docs)
    assert marked_df.count() == 2 * len(cases) and corpus.preserves_clashing_columns(
        marked_df
    )
    for row in marked_df.collect():
        notices = row.licenses.notices
        actual = [
            (notice.label, row.text[notice.start : notice.end], notice.edits)
            for notice in notices
        ]
        assert actual == cases[row.text]


def test_finds_all_mentions_in_very_long_text(spark):
    text = (
        "MIT license, " * 20_000
        + "admit license mit licenses "
        + corpus.text(0, 100_000)
    )
    (row,) = mark_licenses(documents(spark, [text + " all rights reservd"])).collect()
    assert [mention.word for mention in row.licenses.mentions] == list(
        range(0, 40_000, 2)
    )
    assert [notice.word for notice in row.licenses.notices] == [140_004]


def test_handles_empty_input_and_rejects_overly_permissive_notice(spark):
    assert mark_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        mark_licenses(documents(spark, []), [LicenseNotice("short", "GPL", 2)])


def test_license_labels_query_counts_exact_mentions(spark, medium_data):
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    actual = index_by_id(license_labels(spark, medium_data))
    for doc in corpus.read_stored_rows(medium_data, "documents"):
        words, row = plain_words(doc["text"]), actual[doc["doc_id"]]
        mentions = {
            pos: label
            for name, label in label_by_name.items()
            for pos in range(len(words))
            if words[pos : pos + name.count(" ") + 1] == name.split()
        }
        first_and_last = min(mentions, default=None), max(mentions, default=None)
        assert row[1:6] == (
            len(words),
            len(mentions),
            *first_and_last,
            ",".join(sorted(set(mentions.values()))),
        )
        assert set(mentions.values()) <= set(row.labels.split(","))
        assert (0.5 <= row.score <= 1) if row.labels else row.score == 0
    assert any(row.labels != row.base_labels for row in actual.values())
