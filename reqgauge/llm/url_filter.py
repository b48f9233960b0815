"""Allow or block URLs using a small rule set and host reputation derived from the link graph.

Trust propagates from trusted hosts along outgoing links, using personalised PageRank (Gyöngyi et al., 2004). Distrust
propagates from blocked hosts along reversed links (Krishnan and Raj, 2006), so a host is penalised for linking to
spam but not for inbound links from spam.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.llm.frames import materialize_and_clean_shuffles
from reqgauge.operators.skew import prepare_for_skew_join

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Also match comments, scripts and styles, without capturing a host, so that anchor tags inside them are skipped.
_LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+))"""
)


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    max_distrust_share: float = 0.8,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, the `verdict`, and the host's `trust` and
    `distrust`. Rules take precedence. Unmatched pages are blocked if distrust exceeds `max_distrust_share` of their
    host's combined score. A host's seed weights are the fractions of its pages that rules allow and block. Pass large
    allowlists or blocklists as `seeds` (`host`, `trust`, `distrust`), where a weight of 1 represents a whole host.

    URLs that are null or lack `://` get an empty host and path and are allowed, as are hosts unreachable from any seed.
    Null HTML has no links. Block rules win ties between rules of equal length. Duplicate pages are preserved.
    """
    pages_with_host = pages.select(
        "page_id",
        "html",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    parsed_pages = materialize_and_clean_shuffles(
        pages_with_host.select(
            "page_id", "host", "path", F.array_remove(linked_hosts, "").alias("linked")
        )
    )
    pages_with_rule = parsed_pages.withColumn("fit", _longest_matching_rule(rules))

    rule_verdict = F.col("fit.verdict")
    verdict_shares = [
        F.avg(rule_verdict.eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    ]
    all_seeds = (
        pages_with_rule.groupBy("host")
        .agg(*verdict_shares)
        .toDF("host", "trust", "distrust")
    )
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(_ascii_lower(F.col("host")), "trust", "distrust")
        )
    links = parsed_pages.select("host", F.explode("linked").alias("linked")).select(
        "host", _ascii_lower(F.col("linked"))
    )
    reputation = prepare_for_skew_join(
        host_reputation(links, all_seeds, damping, tolerance)
    )

    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    reputation_verdict = F.when(
        distrust > max_distrust_share * (trust + distrust), BLOCK
    ).otherwise(ALLOW)
    output_cols = (
        F.coalesce(rule_verdict, reputation_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
    return pages_with_rule.join(reputation, "host", "left").select(
        "page_id", "host", "path", "fit.rule", *output_cols
    )


def host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` over `links` (source, destination).

    Each score is a personalised PageRank that sums to 1. A random walk continues with probability `damping`, and
    restarts at a seed otherwise or at a dangling node. Iteration stops once the residual mass is below `tolerance`
    times the initial mass. Links are deduplicated, and self-links and links with a missing host are ignored.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    transitions = materialize_and_clean_shuffles(_transition_probabilities(links))
    seed_weights = seeds.select(
        "host", F.col("trust").cast("double"), F.col("distrust").cast("double")
    )
    initial_mass = seed_weights.unpivot(
        "host", ["trust", "distrust"], "kind", "mass"
    ).filter("mass > 0 AND host != ''")
    steps = [materialize_and_clean_shuffles(initial_mass)]
    step_masses = [_total_mass_by_kind(steps[0])]
    while any(
        mass >= tolerance * step_masses[0][kind]
        for kind, mass in step_masses[-1].items()
    ):
        contributions = (
            steps[-1]
            .join(transitions, ["kind", "host"])
            .groupBy("kind", F.col("next").alias("host"))
        )
        steps.append(
            materialize_and_clean_shuffles(
                contributions.agg(
                    (damping * F.sum(F.col("mass") * F.col("share"))).alias("mass")
                )
            )
        )
        step_masses.append(_total_mass_by_kind(steps[-1]))

    def compute_score(kind: str) -> Column:
        total_mass = (
            sum(mass_by_kind.get(kind, 0.0) for mass_by_kind in step_masses) or 1.0
        )
        return (
            F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0))
            / total_mass
        ).alias(kind)

    return (
        reduce(DataFrame.unionByName, steps)
        .groupBy("host")
        .agg(compute_score("trust"), compute_score("distrust"))
    )


def _transition_probabilities(links: DataFrame) -> DataFrame:
    """Compute the transition probability (`share`) from each `host` to each `next` host, for trust and distrust."""
    edges = (
        links.toDF("origin", "target")
        .filter("origin != target AND origin != '' AND target != ''")
        .distinct()
    )
    transitions = edges.selectExpr(
        "stack(2, 'trust', origin, target, 'distrust', target, origin) AS (kind, host, next)"
    )
    probabilities = transitions.groupBy("kind", "host").agg(
        (1 / F.count("*")).alias("share")
    )
    return transitions.join(prepare_for_skew_join(probabilities), ["kind", "host"])


def _total_mass_by_kind(step: DataFrame) -> dict[str, float]:
    totals = [
        F.sum(F.when(F.col("kind") == kind, F.col("mass"))).alias(kind)
        for kind in ("trust", "distrust")
    ]
    return {
        kind: mass for kind, mass in step.agg(*totals).first().asDict().items() if mass
    }


def _extract_url_part(group_index: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group_index), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError("A rule needs a host and the verdict 'allow' or 'block'")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(
            _ascii_lower(F.lit(f".{rule.host}"))
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        match_exprs.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
