"""Detect short licence notices in text using fuzzy matching.

If a notice is split into ``k + 1`` parts, any match with at most ``k`` edits contains one part
unchanged. An Aho-Corasick automaton finds these seeds in one pass over the normalised words, and
only the window around each seed is verified with the ``regex`` library's fuzzy matching.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from beaconlake.llm.tasks import ship_library
from beaconlake.llm.words import WordBatch, normalize_phrase


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase to match, the licence ``label`` it assigns, and the maximum character edit distance.

    ``name`` is a part of the phrase that must match exactly, since the names of different licences
    often differ by only a letter or two.
    """

    label: str
    wording: str
    max_edits: int = 0
    name: str = ""


# The names of three common licences. Every exact match is reported.
MENTIONS = (
    LicenseNotice("mit", "MIT License"),
    LicenseNotice("apache", "Apache License"),
    LicenseNotice("gpl", "General Public License"),
)

# Standard short notices for public licences, plus "All rights reserved".
NOTICES = (
    LicenseNotice("mit", "under the MIT License", 2, "MIT"),
    LicenseNotice(
        "mit", "Permission is hereby granted, free of charge, to any person", 4
    ),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT", 2, "MIT"),
    LicenseNotice("apache", "under the Apache License", 2),
    LicenseNotice("apache", "Apache License, Version 2.0", 2),
    LicenseNotice("apache", "SPDX-License-Identifier: Apache", 2),
    LicenseNotice("gpl", "GNU General Public License", 3),
    LicenseNotice("gpl", "SPDX-License-Identifier: GPL", 2, "GPL"),
    LicenseNotice("lgpl", "GNU Lesser General Public License", 3),
    LicenseNotice("agpl", "GNU Affero General Public License", 3),
    LicenseNotice("mpl", "Mozilla Public License", 2),
    LicenseNotice("epl", "Eclipse Public License", 2),
    LicenseNotice("bsd", "under the BSD License", 2, "BSD"),
    LicenseNotice("bsd", "Redistribution and use in source and binary forms", 4),
    LicenseNotice(
        "unlicense", "unencumbered software released into the public domain", 4
    ),
    LicenseNotice("cc0", "CC0 1.0 Universal", 1, "CC0"),
    LicenseNotice("cc-by", "licensed under CC BY", 2, "CC BY"),
    LicenseNotice("cc-by", "Creative Commons Attribution", 3),
    LicenseNotice("cc-by-sa", "licensed under CC BY-SA", 2, "SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    LicenseNotice("cc-by-nc", "licensed under CC BY-NC", 2, "NC"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    LicenseNotice("cc-by-nd", "licensed under CC BY-ND", 2, "ND"),
    LicenseNotice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 3),
    LicenseNotice("proprietary", "All rights reserved", 2),
)

_MATCHES_SCHEMA = (
    "array<struct<label: string, word: bigint, start: bigint, end: bigint,"
    " edits: bigint, similarity: double>>"
)
LICENSES_SCHEMA = (
    f"struct<n_words: bigint, mentions: {_MATCHES_SCHEMA}, notices: {_MATCHES_SCHEMA}>"
)
_INTEGER_FIELDS = dict.fromkeys(("word", "start", "end", "edits"), pa.int64())
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"label": pa.string(), **_INTEGER_FIELDS, "similarity": pa.float64()})
)
_LICENSES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": _MATCHES_ARROW_TYPE,
        "notices": _MATCHES_ARROW_TYPE,
    }
)


def mark_licenses(
    docs_df: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    mentions: Sequence[LicenseNotice] = MENTIONS,
    output_col: str = "licenses",
) -> DataFrame:
    """Add ``output_col``, of type ``LICENSES_SCHEMA``, with the mentions and notices in ``text``.

    Differences in case, punctuation and line breaks do not count as edits. Each match has the index
    of its first ``word`` and the code point offsets of the words it overlaps. ``similarity`` is the
    unedited fraction of the phrase. When notices overlap, the one with the most unedited characters
    is kept, with ties broken by position and then label. Mentions may overlap any other match.

    Null text has zero words. All rows are preserved, and an existing ``output_col`` is replaced.
    No shuffle is required.
    """
    ship_library(docs_df.sparkSession)
    matcher = _LicenseMatcher(mentions, notices)

    @arrow_udf(LICENSES_SCHEMA)
    def find_licenses(texts: pa.Array) -> pa.Array:
        results = [
            result
            for batch in WordBatch.in_portions(texts)
            for result in matcher.find(batch)
        ]
        return pa.array(results, _LICENSES_ARROW_TYPE)

    return docs_df.withColumn(output_col, find_licenses("text"))


class _Match(NamedTuple):
    first: int
    end: int
    label: str
    edits: int
    length: int


class _LicenseMatcher:
    def __init__(
        self, mentions: Sequence[LicenseNotice], notices: Sequence[LicenseNotice]
    ):
        self._mentions = len(mentions)
        self._wanted = (*mentions, *notices)
        for notice in self._wanted:
            if len(_normalize_wording(notice.wording).strip()) <= 2 * notice.max_edits:
                raise ValueError(f"too few characters for so many edits: {notice}")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map each seed to its notices and the bytes to search before and after the seed's end."""
        candidates_by_seed = defaultdict(list)
        for notice_index, notice in enumerate(self._wanted):
            wording = _normalize_wording(notice.wording)
            padding = 4 * notice.max_edits
            split_points = np.linspace(0, len(wording), notice.max_edits + 2, dtype=int)
            for start, end in pairwise(split_points):
                bytes_before = len(wording[:end].encode())
                bytes_after = len(wording[end:].encode())
                seed = wording[start:end].encode().decode("latin-1")
                candidates_by_seed[seed].append(
                    (notice_index, bytes_before + padding, bytes_after + padding)
                )
        automaton = ahocorasick.Automaton()
        for seed, candidates in candidates_by_seed.items():
            automaton.add_word(seed, candidates)
        automaton.make_automaton()
        return automaton

    def find(self, batch: WordBatch) -> Iterator[dict]:
        """Yield the word count, mentions and notices for each text, in input order."""
        mentions = defaultdict(set)
        notices = defaultdict(set)
        for text_index, notice_index, match in self._matches(batch):
            (mentions if notice_index < self._mentions else notices)[text_index].add(
                match
            )
        for text_index, n_words in enumerate(batch.counts.tolist()):
            yield {
                "n_words": n_words,
                "mentions": _format_matches(
                    batch, text_index, mentions.get(text_index, ())
                ),
                "notices": _format_matches(
                    batch, text_index, _remove_overlaps(notices.get(text_index, ()))
                ),
            }

    def _matches(self, batch: WordBatch) -> Iterator[tuple[int, int, _Match]]:
        seed_hits = (
            self._automaton.iter(batch.normal.decode("latin-1")) if self._wanted else ()
        )
        text_offsets = batch.gaps[batch.bounds]
        for seed_end, candidates in seed_hits:
            # Adjacent texts share a separator space. A seed ending on it belongs to the earlier text.
            text_index = max(int(np.searchsorted(text_offsets, seed_end)) - 1, 0)
            for notice_index, bytes_before, bytes_after in candidates:
                window_start = max(
                    seed_end + 1 - bytes_before, text_offsets[text_index]
                )
                window = batch.normal[
                    window_start : min(
                        seed_end + bytes_after, text_offsets[text_index + 1]
                    )
                    + 1
                ]
                notice = self._wanted[notice_index]
                if best_match := _find_best_match(notice, window):
                    start, end, edits = best_match
                    start_gap, end_gap = np.searchsorted(
                        batch.gaps, [window_start + start, window_start + end]
                    ).tolist()
                    length = len(_normalize_wording(notice.wording)) - 2
                    yield text_index, notice_index, _Match(
                        start_gap - 1, end_gap, notice.label, edits, length
                    )


@cache
def _normalize_wording(wording: str) -> str:
    return normalize_phrase(wording).decode()


@cache
def _compile_fuzzy_pattern(wording: str, edits: int) -> regex.Pattern:
    literal = regex.escape(_normalize_wording(wording))
    return regex.compile(f"(?:{literal}){{e<={edits}}}" if edits else literal)


@lru_cache(maxsize=4096)
def _find_best_match(
    notice: LicenseNotice, stretch: bytes
) -> tuple[int, int, int] | None:
    """Return the best match's byte offsets, excluding surrounding spaces, and edit count, or None."""
    # The search window may start or end inside a multi-byte character.
    text = stretch.decode(errors="surrogateescape")
    required_name = _normalize_wording(notice.name) if notice.name else ""
    if required_name not in text or not _compile_fuzzy_pattern(
        notice.wording, notice.max_edits
    ).search(text):
        return None
    for edits in range(notice.max_edits + 1):
        if match := _compile_fuzzy_pattern(notice.wording, edits).search(text):
            break
    if required_name not in match[0]:
        return None
    prefix_bytes = text[: match.start()].encode(errors="surrogateescape")
    match_bytes = match[0].encode(errors="surrogateescape")
    start = len(prefix_bytes) + len(match_bytes) - len(match_bytes.lstrip())
    return start, start + len(match_bytes.strip()), edits


def _remove_overlaps(matches: Sequence[_Match]) -> list[_Match]:
    selected, covered_words = [], set()
    for match in sorted(matches, key=lambda match: (match.edits - match.length, match)):
        if covered_words.isdisjoint(range(match.first, match.end)):
            selected.append(match)
            covered_words.update(range(match.first, match.end))
    return selected


def _format_matches(
    batch: WordBatch, text_index: int, matches: Sequence[_Match]
) -> list[tuple]:
    return [
        (
            label,
            first - batch.bounds[text_index],
            *batch.locate(first, end),
            edits,
            1 - edits / length,
        )
        for first, end, label, edits, length in sorted(matches)
    ]
