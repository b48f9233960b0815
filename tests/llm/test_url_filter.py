"""Tests for URL filtering and host reputation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from reqgauge.llm.queries import URL_RULES
from reqgauge.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, host_reputation
from tests.llm.support import with_clashing_columns
from tests.support import collect_multiset, collect_tuples


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_longest_matching_host_and_path_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/en/12?x=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/es/#top": ("example.org", "/es/", "example.org/es/", BLOCK),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", ALLOW),
        "http://b.example.org/ES/": ("b.example.org", "/ES/", "org/", ALLOW),
        "http://c.org?/": ("c.org", "", None, ALLOW),
        "http://d.org:80/": ("d.org:80", "/", None, ALLOW),
        "x://É.com/de/\n://f.org/": ("É.com", "/de/\n://f.org/", "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = filter_urls(
        make_pages_df(
            spark, [(page_id, url, None) for page_id, url in enumerate(expected)]
        ),
        URL_RULES,
    )
    assert [row[1:5] for row in sorted(collect_tuples(result_df))] == list(
        expected.values()
    )


def test_reputation_matches_exact_pagerank_solution(spark):
    rng, n_hosts, damping = random.Random(1), 25, 0.4
    links = [(rng.randrange(20), rng.randrange(n_hosts)) for _ in range(70)]
    seeds = np.zeros((n_hosts, 2))
    seeds[[0, 1], 0], seeds[[1, 22], 1] = [1, 0.5], [0.25, 1]
    links_df = spark.createDataFrame(
        [tuple(map(str, link)) for link in links], "a string, b string"
    )
    weights = [(str(host), *row) for host, row in enumerate(seeds.tolist())]
    seeds_df = spark.createDataFrame(
        weights, "host string, trust double, distrust double"
    )

    actual = np.zeros((n_hosts, 2))
    for host, *ranks in collect_tuples(
        host_reputation(links_df, seeds_df, damping, tolerance=1e-3)
    ):
        actual[int(host)] = ranks

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    for score_index, graph in enumerate((adjacency, adjacency.T)):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition_matrix.T, seeds[:, score_index]
        )
        assert actual[:, score_index] == pytest.approx(
            expected / expected.sum(), abs=1e-3
        )


def test_penalizes_links_to_spam_but_not_links_from_spam(spark):
    make_link = '<a href="http://{}.test/">'.format
    sites = {
        "spam": (make_link("victim"), BLOCK),
        "farm": ("<A class=x\nHREF = 'HTTPS://Spam.test?x'>", BLOCK),
        "feeder": ("x" * 2_000_000 + "<a href=//farm.test>", BLOCK),
        "library": (make_link("forum"), ALLOW),
        "forum": (make_link("spam"), ALLOW),
        "victim": ('<a href="/spam.test">', ALLOW),
        "quoting": (
            f"<!-- {make_link('spam')} --><script>'{make_link('spam')}'</script><link href='//spam.test'>",
            ALLOW,
        ),
    }
    pages_df = make_pages_df(
        spark,
        [(None, f"http://{name}.test/", html) for name, (html, _) in sites.items()] * 2,
    )
    seeds_df = spark.createDataFrame(
        [("Library.test", 1.0, None)], "host string, trust double, distrust double"
    )
    conflicting_rules = [UrlRule(ALLOW, "spam.test"), UrlRule(BLOCK, "spam.test")]

    actual = collect_multiset(
        filter_urls(pages_df, conflicting_rules, seeds_df), "host", "verdict"
    )

    assert actual == {
        (f"{name}.test", verdict): 2 for name, (_, verdict) in sites.items()
    }


def test_empty_input(spark):
    assert collect_tuples(filter_urls(make_pages_df(spark, []))) == []
