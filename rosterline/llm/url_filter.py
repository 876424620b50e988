"""URL filtering with explicit allow and block rules, falling back to link graph scores.

Uses only DataFrame operations. The HTML is read once to extract links and is never shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    equal_null,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from rosterline.llm.expressions import text_or_empty
from rosterline.llm.link_graph import propagate_trust
from rosterline.operators.joins import lookup_join
from rosterline.session import materialize

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_PATTERN = r"""\s(?:[^<>]*?\s)?href\s*=\s*+["']?+\s*+"""
_HOST_PATTERN = r"""(?:https?:)?//([^/?#"'\s<>]+)"""
_LINKED_HOST_PATTERN = f"(?i)<a{_HREF_PATTERN}{_HOST_PATTERN}"
_BASE_HOST_PATTERN = f"(?i)<base{_HREF_PATTERN}{_HOST_PATTERN}"
_RELATIVE_LINK_PATTERN = f"(?i)<a{_HREF_PATTERN}(?!//|[a-z][a-z0-9+.-]*:)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlPolicy:
    """Rules, seeds and thresholds for the URL filter.

    Blocked seeds are hosts whose name contains one of ``blocked_terms`` as a whole word. Trusted
    seeds are the remaining hosts with a page allowed by a rule. The link graph blocks a host whose
    distrust is at least ``min_distrust`` times the host average and more than ``distrust_ratio``
    times its trust.
    """

    rules: Sequence[UrlRule] = ()
    blocked_terms: Sequence[str] = ()
    min_distrust: float = 0.5
    distrust_ratio: float = 2.0


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return an edge from each page's ``host`` to every ``target`` host linked in its HTML.

    Relative links resolve to the page's ``<base>`` host. Without one, they are internal and skipped.
    """
    html = text_or_empty("html")
    base = regexp_extract(html, _BASE_HOST_PATTERN, 1)
    base_targets = when(
        (base != "") & html.rlike(_RELATIVE_LINK_PATTERN), array(base)
    ).otherwise(array())
    targets = array_union(
        regexp_extract_all(html, lit(_LINKED_HOST_PATTERN)), base_targets
    )
    host = extract_host(text_or_empty("url")).alias("host")
    links = pages.select(host, explode(targets).alias("to"))
    return links.filter("host != ''").select(
        "host", _ascii_lower(col("to")).alias("target")
    )


def apply_url_policy(
    pages: DataFrame, policy: UrlPolicy, links: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each page.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, with block rules taking precedence on ties. If none matches,
    ``rule`` is null and the verdict comes from the host's scores, expressed as multiples of the
    host average. A null URL, or one without ``://``, has an empty host and path and is allowed,
    like any unknown host. ``links`` defaults to ``extract_host_links(pages)``.
    """
    url = text_or_empty("url")
    rule_matches = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    ).withColumn("fit", _longest_matching_rule(policy.rules))
    links = extract_host_links(pages) if links is None else links
    links = materialize(links.select("host", "target").distinct())
    scored = lookup_join(
        rule_matches, materialize(_host_scores(rule_matches, links, policy)), ["host"]
    )
    scored = scored.fillna({"trust": 0.0, "distrust": 0.0})
    is_distrusted = (col("distrust") >= policy.min_distrust) & (
        col("distrust") > policy.distrust_ratio * col("trust")
    )
    graph_verdict = when(
        is_distrusted | has_term(col("host"), policy.blocked_terms), BLOCK
    )
    verdict = coalesce("fit.verdict", graph_verdict.otherwise(ALLOW)).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "trust", "distrust"
    )


def has_term(host: Column, terms: Sequence[str]) -> Column:
    """Return whether the hostname contains any of ``terms`` as a whole word."""
    if not terms:
        return lit(False)
    return host.rlike(f"(?<![a-z])(?:{'|'.join(map(re.escape, terms))})(?![a-z])")


def _host_scores(
    rule_matches: DataFrame, links: DataFrame, policy: UrlPolicy
) -> DataFrame:
    crawled = rule_matches.select(
        "host", equal_null("fit.verdict", lit(ALLOW)).alias("is_allowed")
    )
    linked = links.select(explode(array("host", "target")), lit(False))
    host_occurrences = crawled.union(linked).filter("host != ''")
    hosts = materialize(
        host_occurrences.groupBy("host").agg(F.max("is_allowed").alias("is_allowed"))
    )
    is_blocked = has_term(col("host"), policy.blocked_terms)
    seeds = hosts.filter(is_blocked | col("is_allowed"))
    scores = propagate_trust(
        links, seeds.select("host", (~is_blocked).alias("is_trusted"))
    )
    host_count = hosts.count()
    return scores.withColumns(
        {name: col(name) * host_count for name in ("trust", "distrust")}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
