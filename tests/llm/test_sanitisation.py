"""All addresses, numbers and names in these tests are fictional."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit

from beaconlake.llm.identifiers import find_identifiers
from beaconlake.llm.queries import personal_data_spans
from beaconlake.llm.sanitisation import DisclosurePolicy, mark_personal_data, sanitise
from tests.llm import corpus
from tests.llm.corpus import index_by_id, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_identifiers(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def reference_spans(texts, policy=DisclosurePolicy()):
    """Return the expected PII spans for each text, using brute-force co-occurrence counts."""
    entities = {
        t: {(kind, t[start:end].lower()) for kind, start, end in plain_identifiers(t)}
        for t in set(texts)
    }
    terms = {t: {word.lower() for word in corpus.plain_words(t)} for t in entities}
    doc_freq = Counter(item for t in texts for item in entities[t] | terms[t])
    joint_freq = Counter(
        (entity, term) for t in texts for entity in entities[t] for term in terms[t]
    )
    support = Counter(
        (entity, term) for t in entities for entity in entities[t] for term in terms[t]
    )

    def compute_disclosure_risk(entity, term):
        prior = doc_freq[entity] / len(texts)
        pmi = math.log(joint_freq[entity, term] / doc_freq[term] / prior)
        if (
            support[entity, term] < policy.min_texts
            or support[entity, term] * pmi < policy.min_evidence
        ):
            pmi = math.log(
                (joint_freq[entity, term] + prior / 2)
                / (doc_freq[term] + 1 / 2)
                / prior
            )
        return pmi / -math.log(prior)

    def find_spans(text):
        identifier_spans = plain_identifiers(text)
        context = text
        term_spans = []
        for _, start, end in identifier_spans:
            context = context[:start] + " " * (end - start) + context[end:]
        for word in corpus.find_word_matches(context) if identifier_spans else ():
            risk = max(
                compute_disclosure_risk(entity, word[0].lower())
                for entity in entities[text]
            )
            if risk >= policy.generalise_from:
                should_remove = risk >= policy.remove_from or len(word[0]) == 1
                term_spans.append(
                    ("removed" if should_remove else "generalised", *word.span())
                )
        return identifier_spans + sorted(term_spans)

    return [find_spans(text) for text in texts]


def make_correlated_pii_texts():
    """Build texts where Kowalczyk always, and Tarnów mostly, co-occurs with one email address."""
    pii_texts = [
        f"Write to Kowalczyk in Tarnów at jk@post.example {word}" for word in "abcd"
    ]
    background_texts = [
        f"Write to us in {corpus.text(seed, 3)} at once" for seed in range(120)
    ]
    return [
        *pii_texts,
        "The market of Tarnów",
        "Ask solo@post.example for Nowak",
        None,
        "",
        *background_texts,
    ]


def test_identifiers_match_reference_regexes(spark):
    fragments = [*"0159..  --+@_a(é😀\n", "255", "256", "x.y", "1.2.3"]
    fragments += ["4111 1111 1111 1111", "+48 12 345"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.2.3.99999999999 00.0.0.0000000000001",
    ]
    texts += [None, ""]
    actual = index_by_id(
        documents(spark, texts).select("doc_id", find_identifiers(col("text"))), 1
    )
    expected = list(map(plain_identifiers, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(PATTERNS)
    assert [
        [span[:3] for span in actual[doc_id]] for doc_id in range(len(texts))
    ] == expected


def test_handles_long_character_runs_and_many_identifiers(spark):
    runs = "7" * 300_000 + " x " + "a" * 300_000 + " " + "1-" * 100_000
    texts = [runs + " b@" + "c." * 50_000 + "d", "é 10.0.0.1, " * 30_000]
    actual = index_by_id(sanitise(documents(spark, texts)), "text")
    assert actual == {0: runs + " [EMAIL]", 1: "é [IP], " * 30_000}


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark):
    texts = make_correlated_pii_texts()
    docs = corpus.with_clashing_columns(
        documents(spark, texts).withColumn("n", lit(-1))
    )
    result = sanitise(docs, length_column="n")
    actual = index_by_id(result)
    assert actual[0].text == "Write to [REDACTED] in T* at [EMAIL] a"
    # None of these three words occurs in any other text.
    assert actual[5].text == "A* [EMAIL] f* N*"
    assert [actual[doc_id].text for doc_id in (4, 6, 7, 8)] == [
        texts[doc_id] for doc_id in (4, 6, 7, 8)
    ]
    assert (actual[0].n, actual[4].n) == (len(actual[0].text), -1)
    assert result.columns == docs.columns and corpus.preserves_clashing_columns(result)


def test_masks_names_that_cooccur_with_rare_identifiers(spark):
    filler = "for us " * 200
    cases = {
        "Ask solo@post.example for Nowak": "Ask [EMAIL] for N*",
        "Ask pair@post.example for Mazur": "Ask [EMAIL] for M*",
        "Ask Mazur for pair@post.example": "Ask M* for [EMAIL]",
        f"Ask far@post.example {filler}Wrona": f"Ask [EMAIL] {filler}W*",
        "Ask copied@post.example for Sikora": "Ask [EMAIL] for [REDACTED]",
    }
    texts = [*cases, *["Ask copied@post.example for Sikora"] * 30]
    texts += [f"Ask us for {corpus.text(seed, 2)}" for seed in range(300)]
    actual = index_by_id(sanitise(documents(spark, texts)), "text")
    assert actual == {
        doc_id: cases.get(text, text) for doc_id, text in enumerate(texts)
    }


def test_mirrored_address_list_avoids_entity_term_pair_explosion(spark):
    names = corpus.random_words(0, 20_000)
    address_list = " ".join(f"{name} m{i}@post.example" for i, name in enumerate(names))
    texts = [f"mirror {i} {address_list}" for i in range(3)] + ["mirror 0 1 2"] * 100
    assert index_by_id(sanitise(documents(spark, texts)), "text")[
        0
    ] == "mirror 0" + 20_000 * (" [REDACTED] [EMAIL]")


def test_handles_skewed_entity_and_text_without_broadcast_joins(
    spark, nothing_is_small
):
    texts = (
        make_correlated_pii_texts() + ["Copied from Zabrze by desk@post.example"] * 80
    )
    texts += [
        f"{corpus.text(seed % 7, 2)} desk@post.example {seed}" for seed in range(30)
    ]
    docs = documents(spark, texts)
    marked_df = mark_personal_data(
        docs.union(docs.filter("doc_id = 0").selectExpr("null", "text"))
    )
    expected = reference_spans([*texts, texts[0]])
    actual = {
        doc_id: [span[:3] for span in spans]
        for doc_id, spans in index_by_id(marked_df, 2).items()
    }
    assert actual == dict(zip([*range(len(texts)), None], expected))


def test_personal_data_spans_query_matches_reference(spark, medium_data):
    rows = corpus.read_stored_rows(medium_data, "documents")
    result = personal_data_spans(spark, medium_data)
    actual = index_by_id(result)

    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    assert len(actual) == len(rows)
    for row, spans in zip(rows, reference_spans([row["text"] for row in rows])):
        identifier_spans = plain_identifiers(row["text"])
        counts = [
            sum(span[0] == kind for span in identifier_spans) for kind in PATTERNS
        ]
        digest = hashlib.sha256(format_spans(identifier_spans).encode()).hexdigest()
        assert actual[row["doc_id"]][1:] == (*counts, digest, format_spans(spans))
