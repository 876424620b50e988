import random

import numpy as np
import pytest

from rosterline.llm.jobs import URL_POLICY
from rosterline.llm.link_graph import propagate_trust
from rosterline.llm.url_filter import extract_host_links, apply_url_policy
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

# All hosts and pages in these tests are synthetic.
URL_RULE_CASES = [
    ("http://example.com/en/a?x", "example.com", "/en/a", "example.com/en/", "block"),
    (
        "https://M.Example.COM/en/#/fr",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://casino.example.com/de/", "casino.example.com", "/de/", "com/", "allow"),
    ("ftp://net/es/\nx", "net", "/es/\nx", "net/es/", "block"),
    ("x://É.net/fr/http://a.com/", "É.net", "/fr/http://a.com/", "net/fr/", "block"),
    ("http://a.com?to=/en/", "a.com", "", None, "allow"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://casino-7.org/", "casino-7.org", "/", None, "block"),
    ("http://roads.org/", "roads.org", "/", None, "allow"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def pagerank(edges, seeds, n_nodes):
    """Compute converged personalised PageRank scores by solving the linear system."""
    adjacency = np.zeros((n_nodes, n_nodes))
    adjacency[tuple(zip(*edges))] = 1
    transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.5 * transition.T, np.isin(range(n_nodes), seeds)
    )
    return scores / scores.sum()


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        *enumerate(URL_RULE_CASES),
        (0, URL_RULE_CASES[0]),
        (None, URL_RULE_CASES[1]),
    ]
    html_variants = [None, "", "<a " * 50_000]
    rows = [(id_, case[0], html_variants[i % 3]) for i, (id_, case) in enumerate(cases)]
    actual = apply_url_policy(pages(spark, rows), URL_POLICY).collect()
    assert_same_rows(
        [row[:5] for row in actual], [(id_, *case[1:]) for id_, case in cases]
    )


def test_extracts_hosts_from_absolute_anchor_links(spark):
    html = """<A class=x HREF='HTTPS://B.org/p'> <a href=//c.org> <a href="/here"> <a href="x.org">
        <img src="http://d.org"> <a data-href="http://e.org"> <a\nhref = "http://f.org?q">"""
    links_df = extract_host_links(
        pages(spark, [(1, "http://a.org/", html), (2, None, html)])
    )
    assert_same_rows(links_df.collect(), [("a.org", f"{name}.org") for name in "bcf"])


def test_resolves_relative_and_whitespace_padded_links(spark):
    html_by_host = {
        "a.org": '<BASE href="http://B.org/x/"> <a href="/here"> <a href=" //c.org">',
        "d.org": '<base href="//e.org"> <a href = "http://f.org"> <a href="mailto:g@e.org">',
        "h.org": '<base href="/x/"> <a href="here">',
    }
    links_df = extract_host_links(
        pages(
            spark, [(1, f"http://{host}/", html) for host, html in html_by_host.items()]
        )
    )
    assert_same_rows(
        links_df.collect(), [("a.org", "b.org"), ("a.org", "c.org"), ("d.org", "f.org")]
    )


def test_blocks_hosts_linking_transitively_to_blocked_seed(spark):
    outlinks = {
        "good.com": ["friend.org"],
        "friend.org": ["victim.org", "good.com"],
        "casino.org": ["victim.org", "feeder.org"],
        "feeder.org": ["casino.org"],
        "outer.org": ["feeder.org"],
        "victim.org": [],
        "island.org": [],
    }
    rows = [
        (
            1,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for host, targets in outlinks.items()
    ]
    actual = apply_url_policy(pages(spark, rows), URL_POLICY).collect()
    blocked = {row.host for row in actual if row.verdict == "block"}
    assert blocked == {"casino.org", "feeder.org", "outer.org"}


def test_scores_match_personalised_pagerank(spark):
    rng = random.Random(8)
    edges = [
        (rng.randrange(30), rng.choice([5, rng.randrange(40)])) for _ in range(120)
    ]
    seeds = [(0, True), (1, True), (2, True), (2, False), (3, False), (None, True)]
    scores_df = propagate_trust(
        spark.createDataFrame([*edges, (None, 1), (1, None)], "host long, target long"),
        spark.createDataFrame(seeds, "host long, is_trusted boolean"),
        damping=0.5,
    )
    scores = np.zeros((40, 2))
    for host, *host_scores in scores_df.collect():
        scores[host] = host_scores
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    trust = pagerank([(a, b) for a, b in non_loop_edges if b not in (2, 3)], [0, 1], 40)
    distrust = pagerank([(b, a) for a, b in non_loop_edges], [2, 3], 40)
    assert scores == pytest.approx(np.column_stack([trust, distrust]), abs=1e-5)


def test_empty_input_returns_no_rows(spark):
    assert apply_url_policy(pages(spark, []), URL_POLICY).collect() == []
