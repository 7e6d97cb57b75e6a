"""Information-theoretic sanitisation of personal data, with built-in expressions alone.

The protected entities are the direct identifiers in the corpus. Masking one is not enough if the
words around it, such as a surname, point to it just as well. After Sánchez and Batet's
C-sanitisation (2016), a term ``t`` discloses this share of what there is to know about entity
``c``, with probabilities taken from the documents of the whole corpus::

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

The share is 1 if the term never occurs without the entity, and 0 if the two are independent.

Every entity is scored with every term of its texts, however rare either is. Where the two have met
too seldom to rule out chance, ``p(c | t)`` is smoothed towards ``p(c)``, which lowers the share.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    format_string,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    repeat,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from beaconlake.functions.expressions import with_column_no_pushdown
from beaconlake.llm.frames import (
    with_lookup_column,
    fingerprint,
    skew_safe_left_join,
    materialize_with_cleanup,
    text_or_empty,
    find_unused_column_name,
)
from beaconlake.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from beaconlake.llm.spans import find_matches, replace_spans
from beaconlake.llm.words import WORD_PATTERN
from beaconlake.sizing import prefilter

SPAN_KINDS = (*IDENTIFIER_KINDS, "generalised", "removed")

# Smoothing adds so many documents in which a term occurs independently of the entity.
_SMOOTHING_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term gives too much away.

    From a disclosure of ``generalise_from`` a term is cut down to its initial, and from
    ``remove_from`` it is removed. Counts are taken at face value if term and entity meet in
    ``min_texts`` different texts, and if these meetings add up to ``min_evidence`` nats of mutual
    information. All other pairs are judged by their smoothed disclosure.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.98
    min_texts: int = 3
    min_evidence: float = 10.0


def mark_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    output: str = "personal_data",
) -> DataFrame:
    """Add ``output``, the spans to be hidden in each ``text``.

    It is an ``array<struct<kind, start, end, replacement>>`` in the order of ``SPAN_KINDS``, then
    of ``start``. A term is marked only in texts that hold an entity which it discloses, so a text
    without identifiers has no spans, and nor has a null or empty one. Every row is kept, and
    repeated rows count as documents. A column named ``output`` is replaced.
    """
    findings = _find_sensitive_spans(docs.select(text_or_empty().alias("text")), policy)
    marked = with_lookup_column(docs, fingerprint(text_or_empty()), findings, output)
    return marked.withColumn(output, coalesce(output, array()))


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """The same rows and columns, with the spans of ``mark_personal_data`` replaced in ``text``.

    ``length_column`` may name a count of characters that is to follow the text. A row without
    spans stays exactly as it is, also if its text is null.
    """
    spans = find_unused_column_name(docs, "spans")
    hidden = replace_spans(col("text"), col(spans), lambda span, _: span.replacement)
    rows = mark_personal_data(docs, policy, spans).withColumn("text", hidden)
    if length_column:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        recounted = when(F.size(spans) > 0, length).otherwise(col(length_column))
        rows = rows.withColumn(length_column, recounted)
    return rows.drop(spans)


def _find_sensitive_spans(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """The spans of each distinct text that has any, under the text's fingerprint."""
    searched = with_column_no_pushdown(
        texts, "identifiers", find_identifiers(col("text"))
    )
    bearers = materialize_with_cleanup(
        searched.filter(F.size("identifiers") > 0)
        .groupBy(fingerprint(col("text")).alias("key"))
        .agg(
            first("text").alias("text"),
            first("identifiers").alias("identifiers"),
            count("*").alias("copies"),
        )
    )
    masks = transform(
        "identifiers",
        lambda found: _build_span(
            found.kind, found, format_string("[%s]", upper(found.kind))
        ),
    )
    terms = _find_term_spans(bearers, _find_risky_terms(texts, bearers, policy), policy)
    both = bearers.select("key", masks.alias("masks")).join(terms, "key", "left")
    spans = concat("masks", coalesce("terms", array()))
    return materialize_with_cleanup(both.select("key", spans.alias("fact")))


def _find_risky_terms(
    texts: DataFrame, bearers: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """``(key, term, disclosure)``: the most that a text's term discloses of any of its entities."""
    meetings = _build_term_entity_pairs(bearers)
    pairs = materialize_with_cleanup(
        meetings.groupBy("entity", "entity_docs", "term").agg(
            F.sum("copies").alias("joint_docs"), count("*").alias("joint_texts")
        )
    )
    occurrences = prefilter(texts.select(_explode_terms()), pairs, ["term"])
    term_docs = materialize_with_cleanup(
        occurrences.groupBy("term").agg(count("*").alias("term_docs"))
    )
    risks = materialize_with_cleanup(
        skew_safe_left_join(pairs, term_docs, ["term"])
        .withColumn("disclosure", _disclosure_score(texts.count(), policy))
        .filter(col("disclosure") >= policy.generalise_from)
        .select("entity", "term", "disclosure")
    )
    risky = skew_safe_left_join(meetings, risks, ["entity", "term"]).filter(
        col("disclosure").isNotNull()
    )
    return materialize_with_cleanup(
        risky.groupBy("key", "term").agg(F.max("disclosure").alias("disclosure"))
    )


def _disclosure_score(documents: int, policy: DisclosurePolicy) -> Column:
    """What a pair's term discloses of its entity; null if that is in all ``documents``."""
    entity_share = col("entity_docs") / documents

    def mutual_information(pseudo_docs: float) -> Column:
        joint_docs = col("joint_docs") + pseudo_docs * entity_share
        return log(joint_docs / (col("term_docs") + pseudo_docs) / entity_share)

    plain = mutual_information(0.0)
    texts = col("joint_texts")
    established = (texts >= policy.min_texts) & (texts * plain >= policy.min_evidence)
    estimate = when(established, plain).otherwise(
        mutual_information(_SMOOTHING_PSEUDOCOUNT)
    )
    return try_divide(estimate, -log(entity_share))


def _build_term_entity_pairs(bearers: DataFrame) -> DataFrame:
    """Each term of a text with each of its entities.

    Entities that occur in the very same texts have the same statistics, and are taken as one. A
    mirrored list of addresses therefore doesn't multiply its terms by its length.
    """
    each_entity = explode(array_distinct("identifiers.entity")).alias("entity")
    mentions = bearers.select("key", "copies", each_entity)
    entities = materialize_with_cleanup(
        mentions.groupBy("entity").agg(
            F.sum("copies").alias("entity_docs"),
            bit_xor(xxhash64("key")).alias("roster"),
        )
    )
    entity = struct(col("roster").alias("entity"), "entity_docs")
    per_text = materialize_with_cleanup(
        skew_safe_left_join(mentions, entities, ["entity"])
        .groupBy("key")
        .agg(collect_set(entity).alias("entities"))
    )
    with_terms = bearers.join(per_text, "key").select(
        "key", "copies", "entities", _explode_terms()
    )
    return with_terms.select("key", "copies", "term", inline("entities"))


def _find_term_spans(
    bearers: DataFrame, risky: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """``(key, terms)``: the places of each text's risky terms, outside its identifiers."""
    blanked = replace_spans(
        col("text"),
        col("identifiers"),
        lambda _, size: repeat(lit(" "), size.cast("int")),
    )
    contexts = with_column_no_pushdown(
        bearers.join(risky, "key", "left_semi"), "context", blanked
    )
    words = contexts.select(
        "key", explode(find_matches(col("context"), WORD_PATTERN)).alias("word")
    )
    word = col("word")
    initial = concat(substring(word.value, 1, 1), lit("*"))
    span = when(
        (col("disclosure") >= policy.remove_from) | (F.length(word.value) == 1),
        _build_span(lit("removed"), word, lit("[REDACTED]")),
    ).otherwise(_build_span(lit("generalised"), word, initial))
    found = words.withColumn("term", _hash_term(word.value)).join(
        risky, ["key", "term"]
    )
    return found.groupBy("key").agg(sort_array(collect_list(span)).alias("terms"))


def _hash_term(word: Column) -> Column:
    return xxhash64(lower(word))


def _explode_terms() -> Column:
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    return explode(array_distinct(transform(words, _hash_term))).alias("term")


def _build_span(kind: Column, place: Column, replacement: Column) -> Column:
    return struct(
        kind.alias("kind"),
        place.start.alias("start"),
        place.end.alias("end"),
        replacement.alias("replacement"),
    )
