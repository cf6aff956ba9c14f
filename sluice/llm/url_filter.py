"""URL filter: rules for hosts and paths, and trust that spreads over the links between hosts.

A rule decides for the pages it fits. All other pages are judged by their host: trust starts at the
hosts of allowed pages and follows links, as in personalised PageRank; distrust starts at the hosts
of blocked pages and goes against the links, to those who link there. A host is blocked when more
than ``THRESHOLD`` of what reaches it is distrust.

Defined results:

* a null url, or one without ``://``, has an empty host and path, fits no rule and is allowed;
* hosts that neither trust nor distrust reaches are allowed;
* of several rules that fit, the longest wins; a host that is a seed of both kinds starts with both;
* links within a host don't count, and repeated links between two hosts count once;
* repeated rows are judged alike; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.staging import staged

THRESHOLD = 0.6
DAMPING = 0.85
#: Scores have settled when a round changes none by more than this part of it.
TOLERANCE = 1e-6
#: Changes near the smallest numbers that a double can hold don't shrink any more.
_LEAST_CHANGE = 1e-300
_ROUNDS_A_STAGE = 8


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the beginning of a path, such as ``example.net/en/``."""

    verdict: str
    place: str


RULES = (
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
)


def host(url: str = "url") -> F.Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str = "url") -> F.Column:
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fitting_rule(rules: Sequence[Rule]) -> F.Column:
    """``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        name, _, rest = rule.place.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith("/" + rest)
        out = F.when(fits, F.struct(F.lit(rule.place).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of every absolute link in ``html``."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([a-z]+://[^"'\s>]+)"""), F.lit(1))
    return pages.select("url", F.explode(targets).alias("target"))


def host_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of each host reached. ``seeds``: ``host`` and ``kind``, ``allow``
    or ``block``; ``links``: ``url`` and ``target``.

    Rounds go on until all scores have settled. A host reached for the first time changes by its
    whole score, so that doesn't happen before every host within reach has one.
    """
    between = links.select(host("url").alias("a"), host("target").alias("b")).where("a <> b AND a <> '' AND b <> ''").distinct()
    both = between.select(F.lit("allow").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to")).union(
        between.select(F.lit("block"), "b", "a")
    )
    degrees = both.groupBy("kind", "host").agg((DAMPING / F.count("*")).alias("share"))
    edges = staged(both.join(degrees, ["kind", "host"]), "host-links")
    start = staged(seeds.select("kind", "host").distinct().withColumn("score", F.lit(1 - DAMPING)), "seeds")
    again = start.withColumn("change", F.lit(0.0))
    scores, moving = start.withColumn("change", F.col("score")), True
    while moving:
        for _ in range(_ROUNDS_A_STAGE):
            passed = scores.join(edges, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), *((F.col(c) * F.col("share")).alias(c) for c in ("score", "change"))
            )
            scores = passed.union(again).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("change").alias("change"))
        scores = staged(scores, "scores")
        moving = not scores.where(F.col("change") > F.greatest(TOLERANCE * F.col("score"), F.lit(_LEAST_CHANGE))).isEmpty()
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(score("allow").alias("trust"), score("block").alias("distrust"))


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, with the
    host's ``trust`` and ``distrust``."""
    judged = pages.select("page_id", host().alias("host"), path().alias("path")).withColumn("fit", _fitting_rule(rules))
    seeds = judged.where("fit IS NOT NULL").select("host", F.col("fit.verdict").alias("kind")).distinct()
    scores = host_scores(seeds, links)
    distrusted = F.col("distrust") > THRESHOLD * (F.col("trust") + F.col("distrust"))
    return judged.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(distrusted, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
