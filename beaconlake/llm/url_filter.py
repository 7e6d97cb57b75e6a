"""Allow or block crawled pages using explicit rules, falling back to host reputation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from beaconlake.functions.expressions import let
from beaconlake.llm.frames import (
    with_lookup_column,
    materialize_with_cleanup,
    text_or_empty,
)
from beaconlake.llm.link_graph import compute_host_reputation
from beaconlake.llm.words import lower_ascii

# Hostname keywords that indicate adult, gambling, pill-selling and spam sites.
SUSPECT_WORDS = (
    *("adult", "porn", "xxx", "escort"),
    *("casino", "poker", "bets", "betting", "slots"),
    *("pills", "viagra"),
    *("ads", "spam", "warez"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Also match comments and scripts, so that anchors inside them are skipped.
_ANCHOR_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^<>]*))"
_HREF_HOST_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/\\?#"'\s]+)"""
# The rel values indicating that a site does not endorse the link target.
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|ugc|sponsored)\b"""


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class HostPolicy:
    """A host is blocked if its suspicion is at least ``min_distrust`` and its distrust exceeds
    ``max_ratio`` times its trust. See ``compute_host_reputation`` for the definitions of these
    scores, ``damping`` and ``steps``.
    """

    min_distrust: float = 0.01
    max_ratio: float = 1.0
    damping: float = 0.85
    steps: int = 20


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://``, lowercasing A-Z; empty if there is none."""
    return lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment; empty if there is none."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, so variants of a host share one reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return ``(source, target, weight)`` edges between hosts, weighted by linking page count.

    Hosts are normalized with ``normalize_host``. Links in comments and scripts are ignored, as are
    those marked ``nofollow``, ``ugc`` or ``sponsored``, so that user-generated spam neither
    inherits a site's trust nor harms its reputation.
    """

    def extract_target_host(anchor: Column) -> Column:
        return normalize_host(
            lower_ascii(regexp_extract(anchor, _HREF_HOST_PATTERN, 1))
        )

    anchors = regexp_extract_all("html", lit(_ANCHOR_PATTERN))
    followed_anchors = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(_NOFOLLOW_PATTERN)
    )
    target_hosts = array_remove(
        array_distinct(transform(followed_anchors, extract_target_host)), ""
    )
    source_host = normalize_host(extract_host(text_or_empty("url"))).alias("source")
    links_df = pages.select(source_host, explode(target_hosts).alias("target"))
    external_links_df = links_df.filter(
        (col("source") != "") & (col("source") != col("target"))
    )
    return external_links_df.groupBy("source", "target").agg(count("*").alias("weight"))


def select_seed_hosts(
    hosts: DataFrame,
    rules: Sequence[Rule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Return ``(host, trusted)`` for the hosts that can be labelled by keyword or rule.

    A host with a suspect word in its name is untrusted. Otherwise its root path's rule applies.
    """
    host = col("host")
    has_suspect_word = arrays_overlap(split(host, "[^a-z]+"), lit(list(suspect_words)))
    is_allowed = _match_longest_rule(host, lit("/"), rules).verdict == "allow"
    return hosts.select(
        "host", when(has_suspect_word, False).otherwise(is_allowed).alias("trusted")
    ).dropna()


def classify_hosts(
    edges: DataFrame, seeds: DataFrame, policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Return ``(host, trust, distrust, blocked)`` for the hosts reachable from the seeds.

    Seeds keep their given label; a seed labelled both trusted and untrusted is blocked.
    """
    exceeds_max_ratio = col("distrust") > policy.max_ratio * col("trust")
    is_suspect = (col("suspicion") >= policy.min_distrust) & exceeds_max_ratio
    unique_seeds_df = materialize_with_cleanup(
        seeds.groupBy("host").agg(F.min("trusted").alias("trusted"))
    )
    scored_df = compute_host_reputation(
        edges, unique_seeds_df, policy.damping, policy.steps
    ).join(unique_seeds_df, "host", "left")
    is_blocked = coalesce(~col("trusted"), is_suspect).alias("blocked")
    return scored_df.select("host", "trust", "distrust", is_blocked)


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    policy: HostPolicy = HostPolicy(),
    output_col: str = "judgement",
) -> DataFrame:
    """Add ``output_col``, a ``struct<host, path, rule, verdict, trust, distrust>``, to ``pages``.

    The longest rule matching ``url`` applies, with block rules winning ties. If none matches, the
    normalized host's reputation in the link graph of all pages is used. ``seeds`` defaults to
    ``select_seed_hosts`` over all observed hosts. Hosts unreachable from any seed are allowed.

    A null url has an empty host and path, and null html has no links. All rows are kept, including
    duplicates, and an existing ``output_col`` is overwritten.
    """
    host = extract_host(text_or_empty("url"))
    path = extract_path(text_or_empty("url"))
    edges = materialize_with_cleanup(extract_host_links(pages))
    if seeds is None:
        all_hosts_df = pages.select(normalize_host(host).alias("host")).union(
            edges.select("target")
        )
        seeds = select_seed_hosts(
            materialize_with_cleanup(all_hosts_df.distinct()), rules
        )
    reputation_struct = struct("trust", "distrust", "blocked").alias("fact")
    lookup_df = materialize_with_cleanup(
        classify_hosts(edges, seeds, policy).select(
            col("host").alias("key"), reputation_struct
        )
    )
    reputation = col(output_col)
    fallback_verdict = when(reputation.blocked, "block").otherwise("allow")

    def classify_url(url: Column) -> Column:
        rule = _match_longest_rule(url.host, url.path, rules)
        return struct(
            url.host.alias("host"),
            url.path.alias("path"),
            rule.rule.alias("rule"),
            coalesce(rule.verdict, fallback_verdict).alias("verdict"),
            coalesce(reputation.trust, lit(0.0)).alias("trust"),
            coalesce(reputation.distrust, lit(0.0)).alias("distrust"),
        )

    parsed_url = struct(host.alias("host"), path.alias("path"))
    return with_lookup_column(
        pages, normalize_host(host), lookup_df, output_col
    ).withColumn(output_col, let(parsed_url, classify_url))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as ``struct<rule, verdict>``, or null if none matches."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
