"""Classify URLs with allow/block rules, falling back to the host link graph when none matches.

Trust propagates from allowed hosts along outgoing links as personalised PageRank (TrustRank;
Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates from blocked hosts along reversed
links, since a host is responsible for its outbound links but not its inbound ones.

The implementation uses only DataFrame operations. Pages are projected to hosts and host pairs
before any shuffle. The graph is materialized once as adjacency lists of node IDs, so each iteration
joins about one row per host instead of one per edge. Adjacency lists of high-degree hosts are split
and salted to avoid skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    stack,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from hearthbook.llm.rows import nest_columns, deduplicate_columns, unnest_columns
from hearthbook.llm.workspace import workspace
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Approximate maximum number of neighbours per adjacency list row.
_LIST_LENGTH = 2**10


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and the distrust threshold for blocking a host.

    A seed distributes a ``damping`` fraction of its weight evenly among its neighbours. Scores are
    not normalized by the number of seeds, so thresholds are independent of crawl size. Propagation
    stops when every host gains less than ``tolerance`` in an iteration, or after ``max_steps``.
    """

    damping: float = 0.85
    tolerance: float = 0.005
    max_steps: int = 30
    min_distrust: float = 0.1


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    The host is parsed after the first ``://`` in ``url``, with ASCII letters lowercased. The
    longest matching rule applies, and block rules win ties. A host's seed trust and distrust are
    the fractions of its pages that the rules allow and block. A page with no matching rule is
    blocked if its host's distrust reaches the threshold and exceeds its trust.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and
    is allowed. Null ``html`` yields no links. Duplicate rows are each classified and each count
    towards their host's seed scores. Other columns pass through unchanged.
    """
    parsed = nest_columns(
        pages, host=_extract_host(), path=_extract_url_part(2)
    ).withColumn("rule", _match_longest_rule(rules))
    seeds = (
        parsed.filter(col("host") != "")
        .groupBy("host")
        .agg(
            avg(col("rule.verdict").eqNullSafe(ALLOW).cast("double")).alias("trust"),
            avg(col("rule.verdict").eqNullSafe(BLOCK).cast("double")).alias("distrust"),
        )
    )
    scores = propagate_trust(extract_host_links(pages), seeds, config)
    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    is_distrusted = (distrust >= config.min_distrust) & (distrust > trust)
    return unnest_columns(
        lookup_join(parsed, scores, ["host"], "left", spread_by="path"),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)),
        trust=trust,
        distrust=distrust,
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from anchors, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = deduplicate_columns(pages).select(
        _extract_host().alias("source"), explode(targets).alias("target")
    )
    links = links.withColumn("target", _lower_ascii(col("target")))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` that receives either from ``seeds``.

    ``seeds`` has the same three columns as the result. A score is the seed weight plus the gains
    from all iterations. Both scores are propagated in the same table, so each iteration needs one
    join and one aggregation.
    """
    with workspace(links.sparkSession) as save:
        links = save(links)
        hosts = save(_build_host_nodes(links, seeds))
        adjacency = save(_build_adjacency_lists(links, hosts))

        gain = col("gain")
        weights = hosts.select(
            stack(lit(2), "forward", "trust", "backward", "distrust")
        )
        step_gains = [save(weights.toDF("node", "gain").filter(gain > 0))]
        for _ in range(config.max_steps):
            if step_gains[-1].filter(gain >= config.tolerance).isEmpty():
                break
            step_gains.append(
                save(_propagate_gains(step_gains[-1], adjacency, config.damping))
            )

        def sum_gains(parity: int) -> Column:
            # Round so that floating-point summation order cannot break a tie.
            return F.round(F.sum(when(col("node") % 2 == parity, gain).otherwise(0)), 9)

        by_host = reduce(DataFrame.union, step_gains).groupBy(
            col("node") - col("node") % 2
        )
        scores = by_host.agg(sum_gains(0), sum_gains(1)).toDF(
            "forward", "trust", "distrust"
        )
        host_scores = lookup_join(
            scores, hosts.select("forward", "host"), ["forward"], spread_by=None
        )
        return checkpoint(host_scores.select("host", "trust", "distrust"))


def _build_host_nodes(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each host's seed weights, degrees and node IDs (even ``forward``, odd ``backward``)."""
    endpoints = links.select(posexplode(array("source", "target")).alias("end", "host"))
    return (
        endpoints.unionByName(seeds, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.sum("trust").alias("trust"),
            F.sum("distrust").alias("distrust"),
            count_if(col("end") == 0).alias("links_out"),
            count_if(col("end") == 1).alias("links_in"),
        )
        .withColumn("forward", 2 * monotonically_increasing_id())
        .withColumn("backward", col("forward") + 1)
    )


def _build_adjacency_lists(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return ``degree`` and ``receivers`` per ``node``, splitting long lists across rows."""
    enriched = links
    for endpoint, opposite, degree_col in ("source", "target", "links_out"), (
        "target",
        "source",
        "links_in",
    ):
        node_info = struct("forward", "backward", col(degree_col).alias("degree"))
        lookup = hosts.select(
            col("host").alias(endpoint), node_info.alias(f"at_{endpoint}")
        )
        enriched = lookup_join(
            enriched, lookup, [endpoint], spread_by=opposite, census=links
        )
    forward_cols = "at_source.forward", "at_source.degree", "at_target.forward"
    backward_cols = "at_target.backward", "at_target.degree", "at_source.backward"
    edges = enriched.select(stack(lit(2), *forward_cols, *backward_cols)).toDF(
        "node", "degree", "receiver"
    )
    salt = pmod(xxhash64("receiver"), ceil(col("degree") / _LIST_LENGTH)).alias("piece")
    return edges.groupBy("node", "degree", salt).agg(
        collect_list("receiver").alias("receivers")
    )


def _propagate_gains(
    gains: DataFrame, adjacency: DataFrame, damping: float
) -> DataFrame:
    """Propagate ``gains`` one hop and return the total ``gain`` received by each ``node``."""
    edges = adjacency.select("node", explode("receivers"))
    senders = lookup_join(adjacency, gains, ["node"], spread_by="piece", census=edges)
    gain_per_edge = damping * col("gain") / col("degree")
    contributions = senders.select(
        explode("receivers").alias("node"), gain_per_edge.alias("gain")
    )
    return contributions.groupBy("node").agg(F.sum("gain").alias("gain"))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching ``host`` and ``path`` as (name, verdict), or null."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = concat(lit("."), "host")
    by_precedence = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.path)
    )
    matches = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in by_precedence
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_host() -> Column:
    return _lower_ascii(_extract_url_part(1))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
