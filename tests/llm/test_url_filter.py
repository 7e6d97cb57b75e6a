"""All hosts and pages in these tests are fictional."""

import random

import numpy as np
import pytest

from beaconlake.llm.link_graph import compute_host_reputation
from beaconlake.llm.queries import URL_RULES, url_verdicts
from beaconlake.llm.tables import SCHEMAS
from beaconlake.llm.url_filter import Rule, extract_host_links, classify_pages
from tests.llm import corpus
from tests.llm.corpus import index_by_id


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMAS["pages"]
    )


def linking(host, *targets):
    return f"http://{host}/", "".join(
        f'<a href="https://{target}/x">x</a>' for target in targets
    )


def test_reputation_is_personalised_pagerank_in_both_directions(
    spark, nothing_is_small
):
    rng = random.Random(5)
    edges = [
        (rng.randrange(40), rng.randrange(40), rng.randint(1, 4)) for _ in range(90)
    ]
    edges += [(host, 0, 1) for host in range(40)]
    weights = np.zeros((40, 40))
    for source, target, weight in edges:
        weights[source, target] += weight * (source != target)
    seeds = [(1, True), (1, True), (2, True), (0, False), (None, True), (3, None)]
    invalid_edges = [(None, 1, 1), (1, 9, 0)]
    reputation = compute_host_reputation(
        spark.createDataFrame(
            edges + invalid_edges, "source int, target int, weight int"
        ),
        spark.createDataFrame(seeds, "host int, trusted boolean"),
        steps=4,
    )
    reputation = index_by_id(reputation)
    for column, matrix, seed_hosts in (
        ("trust", weights, [1, 2]),
        ("distrust", weights.T, [0]),
    ):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        walks = sum(np.linalg.matrix_power(transition, length) for length in range(5))
        scores = [
            reputation[host][column] if host in reputation else 0 for host in range(40)
        ]
        assert scores == pytest.approx(0.15 * walks[seed_hosts].sum(axis=0))


def test_falls_back_to_link_reputation_when_no_rule_matches(spark):
    rows = [
        linking("library.org", "news.net"),
        linking("news.net", "big-casino.net", "blog.net"),
        linking("blog.net"),
        linking("farm.net", "big-casino.net"),
        linking("feeder.net", "farm.net"),
        linking("big-casino.net", "victim.net"),
        linking("victim.net"),
        linking("roads.net"),
    ]
    classified_df = classify_pages(
        corpus.with_clashing_columns(make_pages_df(spark, rows * 2)), URL_RULES
    )
    blocked_hosts = [
        row.judgement.host
        for row in classified_df.collect()
        if row.judgement.verdict == "block"
    ]
    assert sorted(blocked_hosts) == sorted(
        ["farm.net", "feeder.net", "big-casino.net"] * 2
    )
    assert corpus.preserves_clashing_columns(classified_df)


def test_blocks_large_link_farms(spark):
    decoy_hosts = [f"cover{i}.net" for i in range(30)]
    farm_pages = [linking(f"farm{i}.net", "big-casino.net") for i in range(300)]
    farm_pages += [
        linking(f"masked{i}.net", "big-casino.net", *decoy_hosts) for i in range(300)
    ]
    farm_pages += [linking(f"feeder{i}.net", "hub.net") for i in range(300)]
    farm_pages += [linking("hub.net", "poker.net")]
    benign_pages = [
        linking("library.org", "news.net"),
        linking("news.net", "big-casino.net"),
    ]
    benign_pages += map(linking, decoy_hosts)
    actual = index_by_id(
        classify_pages(make_pages_df(spark, farm_pages + benign_pages), URL_RULES),
        "judgement",
    )
    verdicts = [actual[page_id].verdict for page_id in sorted(actual)]
    assert verdicts == ["block"] * len(farm_pages) + ["allow"] * len(benign_pages)


def test_extracts_links_from_anchor_tags_only(spark):
    html = """<A class=x HREF = '//B.net?q'> <a href=http://c.net> <a href="/local">
              <a href="//a.net">
              <img src="http://d.net"> <a data-href="http://e.net"> <a href="https://b.net/2">"""
    rows = [
        ("http://a.net", html + "<a " * 100_000),
        ("http://a.net/2", None),
        (None, html),
    ]
    assert sorted(extract_host_links(make_pages_df(spark, rows)).collect()) == [
        ("a.net", "b.net", 1),
        ("a.net", "c.net", 1),
    ]


def test_ignores_nofollow_ugc_sponsored_comment_and_script_links(spark):
    html = """<a rel="noopener NoFollow" href="//a.net"> <a href=//b.net rel=ugc>
              <a href='//c.net' REL = 'sponsored'> <!-- <a href="//d.net"> -->
              <SCRIPT>show('<a href="//e.net">')</script> <a rel=me href="//kept.net/nofollow">
              <a rel="me" title="ugc" href="//too.net"> <!-- never closed <a href="//f.net">"""
    rows = [("http://site.net", html + "<!-- <script " * 100_000)]
    assert {
        row.target for row in extract_host_links(make_pages_df(spark, rows)).collect()
    } == {
        "kept.net",
        "too.net",
    }


def test_reputation_uses_normalised_host(spark):
    obfuscated_hosts = [
        "farm.net:8080",
        "guest:guest@FARM.net",
        "farm.net.",
        "library.org@farm.net.:80",
    ]
    benign_hosts = ["casino@shop.net", "shop.net", "[::1]:80"]
    rows = [
        linking("farm.net:81", "me@big-casino.net:443"),
        *map(linking, obfuscated_hosts + benign_hosts),
    ]
    actual = index_by_id(
        classify_pages(make_pages_df(spark, rows), URL_RULES), "judgement"
    )
    assert [actual[page_id].verdict for page_id in range(len(rows))] == [
        "block"
    ] * 5 + ["allow"] * 3
    assert actual[2].host == "guest:guest@farm.net"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://M.Example.ORG/en/17?/es/": (
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://a.com/de/?u=http://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.org?x": ("a.org", "", None, "allow"),
        "http://É.org:80/": ("É.org:80", "/", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = (*URL_RULES, Rule("allow", "tie.net"), Rule("block", "tie.net"))
    actual = classify_pages(
        make_pages_df(spark, [(url, None) for url in cases]), rules
    ).collect()
    assert {row.url: row.judgement[:4] for row in actual} == cases


def test_empty_input_returns_no_rows(spark):
    assert classify_pages(make_pages_df(spark, []), []).collect() == []


def test_url_verdicts_query_classifies_every_page(spark, medium_data):
    actual = index_by_id(url_verdicts(spark, medium_data))
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    for page in corpus.read_stored_rows(medium_data, "pages"):
        row = actual[page["page_id"]]
        assert f"://{row.host}{row.path}" in page["url"]
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.distrust else "allow"
        )
