"""URL filters: hand-written rules, then the reputation of the host.

Pages with a known outcome (good or bad) teach how bad a host is. Most hosts
have few such pages, so their share of bad ones is shrunk: towards that of the
registered domain, which is shrunk towards the suffix, which is shrunk towards
all pages. Each step is a beta-binomial model whose prior weight is estimated
from how much the shares really differ on that level. A page is blocked when
even the lower bound of its host's posterior share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between `://` and the path, A-Z in lower case; empty without `://` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to `?` or `#`, with its leading slash; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    Equally long rules: the longer host wins, then blocking. The rules become
    one expression, so this suits exceptions written by hand, some hundreds at
    most; long block lists belong in the outcomes that hosts are judged by.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r.verdict != "block"))
    none = F.lit(None).cast("struct<rule string, verdict string>")
    hits = (F.when(r.fits(host, path), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered)
    return F.coalesce(*hits, none)


def with_domains(hosts: DataFrame, public_suffixes: Sequence[str] = ()) -> DataFrame:
    """Add each host's registered domain and suffix.

    The suffix is the last label, or the longest of `public_suffixes` (such as
    `co.uk`) that the host ends with; the domain has one label more. User
    names and ports don't count. An IP address is its own domain, under the
    suffix of all addresses, the empty one.
    """
    name = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    address = name.rlike(r"^[0-9.]+$|^\[")
    labels = F.split(name, r"\.")
    known = [F.when(name.endswith("." + s), F.lit(s.count(".") + 1)) for s in sorted(public_suffixes, key=lambda s: -s.count("."))]
    size = F.coalesce(*known, F.lit(1))
    return hosts.select(
        "*",
        F.when(address, "").otherwise(F.array_join(F.slice(labels, -F.least(size, F.size(labels)), size), ".")).alias("suffix"),
        F.when(address, name).otherwise(F.array_join(F.slice(labels, -F.least(size + 1, F.size(labels)), size + 1), ".")).alias("domain"),
    )


def _prior_weight(groups: DataFrame, ceiling: float = 1000.0) -> float:
    """How many pages the parent's share is worth to a group, by the method of moments.

    Compares the groups' numbers of bad pages with what chance alone gives;
    the more they differ from their parent's `prior`, the less it weighs.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * chance
    row = groups.agg(F.sum(excess).alias("excess"), F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("pairs")).first()
    if not row.pairs:
        return 1.0
    correlation = min(max(row.excess / row.pairs, 1 / (1 + ceiling)), 0.5)
    return 1 / correlation - 1


def host_reputations(hosts: DataFrame, public_suffixes: Sequence[str] = (), z: float = 1.645) -> DataFrame:
    """(host, share, lower) from each host's known pages `n` and `bad` ones among them.

    `share` is the posterior mean of the share of bad pages, `lower` lies `z`
    standard deviations below it. Hosts without known pages get what their
    domain, suffix or all hosts suggest; with no known page anywhere that is
    one half, with a wide margin.
    """
    hosts = stored(with_domains(hosts, public_suffixes), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total.bad or 0) + 0.5) / ((total.n or 0) + 1)
    parent = None
    for depth, level in enumerate(LEVELS):
        keys = list(LEVELS[max(0, depth - 1) : depth + 1])
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if parent is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = groups.join(parent, keys[0])
        groups = stored(groups, "reputation")
        weight = _prior_weight(groups)
        share = (F.col("bad") + weight * F.col("prior")) / (F.col("n") + weight)
        parent = groups.select(level, share.alias("prior"))
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))
    return groups.select("host", share.alias("share"), (share - z * deviation).alias("lower"))


def judge_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    outcome: Column | None = None,
    public_suffixes: Sequence[str] = (),
    max_bad: float = 0.5,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, share, lower) for every row of `pages` (page_id, url).

    Rules decide first. Other pages are blocked if the lower bound for their
    host exceeds `max_bad`. `outcome` is what is known of a page: 1 or true for
    bad, 0 or false for good, null for unknown; a page without one counts as
    its rule decided. Null, empty and malformed urls have the empty host, which
    gets a reputation like any other. Repeated rows are each judged and
    counted; further columns are ignored, unless `outcome` reads them. An empty
    table gives an empty result.
    """
    outcome = F.lit(None) if outcome is None else outcome
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), outcome.cast("int").alias("known"))
    ruled = split.withColumn("hit", longest_rule(rules, F.col("host"), F.col("path")))
    known = F.coalesce("known", (F.col("hit.verdict") == "block").cast("int"))
    # One row per host, aggregated before the shuffle, so a host with very many pages is no burden.
    tallies = ruled.groupBy("host").agg(F.count(known).alias("n"), F.coalesce(F.sum(known), F.lit(0)).alias("bad"))
    judged = ruled.join(host_reputations(tallies, public_suffixes), "host", "left")
    by_host = F.when(F.col("lower") > max_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "hit.rule", F.coalesce("hit.verdict", by_host).alias("verdict"), "share", "lower")
