"""Judging URLs by hand-kept rules and by the reputation of their hosts.

A host's rate of bad pages is a beta-binomial posterior. Its prior is the
estimate for the host's registered domain, whose prior is that of the public
suffix, whose prior is the overall rate. How strongly each level pulls is
estimated from how much rates differ between groups of that level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import ascii_lower

_AUTHORITY = r"^.*?://([^/?#]*)"
_PATH = r"^.*?://[^/?#]*([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased;
    empty for NULL or without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "(?s)" + _AUTHORITY, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)" + _PATH, 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (verdict, rule); NULL if none fits.

    A rule ``example.net/en/`` fits its host and all its subdomains where the
    path starts with ``/en/``. Meant for a short, hand-kept list.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        of_host, slash, of_path = rule.partition("/")
        fits = (((host == of_host) | host.endswith("." + of_host))
                & path.startswith(slash + of_path))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
                       ).otherwise(found)
    return found


def _suffix(host: Column, suffixes: Sequence[str]) -> Column:
    known = F.lit(None)
    for s in sorted(suffixes, key=len):
        known = F.when((host == s) | host.endswith("." + s), F.lit(s)).otherwise(known)
    return F.coalesce(known, F.substring_index(host, ".", -1))


def _pull(groups: DataFrame, prior: str) -> float:
    """How many pages a prior counts for, by the method of moments.

    ``groups`` has pages, bad and the prior mean of each group. The correlation
    of outcomes within a group is 1 / (strength + 1).
    """
    p = F.col(prior)
    row = groups.where("pages > 0").agg(
        F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - p, 2)).alias("seen"),
        F.sum(p * (1 - p)).alias("chance"),
        F.sum(p * (1 - p) * (F.col("pages") - 1)).alias("more")).first()
    if not row["more"]:
        return 1.0
    alike = min(max((row["seen"] - row["chance"]) / row["more"], 0.001), 0.9)
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = (), bound: float = 1.645
                    ) -> DataFrame:
    """Posterior rate of bad pages per host, from rows (host, bad).

    ``bad`` is 1, 0 or NULL for a page without a label; a host without labels
    has the rate of its registered domain. Returns host, pages (labelled), bad,
    bad_rate and at_least, the rate's lower bound at ``bound`` standard
    deviations. ``suffixes`` lists public suffixes of more than one label.
    """
    bare = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    suffix = _suffix(bare, suffixes)
    inner = F.expr("substring_index(left(bare, greatest(length(bare) - length(suffix) - 1, 0)), '.', -1)")
    hosts = stored(outcomes.groupBy("host").agg(F.count("bad").alias("pages"),
                                                F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                   .withColumn("bare", bare).withColumn("suffix", suffix)
                   .withColumn("site", F.concat_ws(".", F.nullif(inner, F.lit("")), "suffix"))
                   .select("host", "site", "suffix", "pages", "bad"), "host-outcomes")
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    overall = ((total[0] or 0) + 0.5) / ((total[1] or 0) + 1)
    above = None
    for level, parent in (("suffix", None), ("site", "suffix"), ("host", "site")):
        keys = [level] if parent is None else [level, parent]
        groups = hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        groups = (groups.withColumn("prior", F.lit(overall)) if above is None
                  else groups.join(above, parent))
        pull = _pull(groups, "prior")
        rate = (F.col("bad") + pull * F.col("prior")) / (F.col("pages") + pull)
        if level != "host":
            above = groups.select(level, rate.alias("prior"))
    spread = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("pages") + pull + 1))
    return (groups.select("host", "pages", "bad", rate.alias("bad_rate"))
            .withColumn("at_least", F.greatest(F.lit(0.0), F.col("bad_rate") - bound * spread)))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], max_bad_rate: float = 0.5,
               suffixes: Sequence[str] = ()) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` needs page_id, url and bad (1, 0 or NULL, the page's labelled
    outcome); its other columns are ignored. The longest fitting rule decides;
    without one, a page is blocked if its host's rate of bad pages is above
    ``max_bad_rate`` even at its lower bound. URLs that are NULL or lack
    ``://`` share the empty host. Returns page_id, host, path, rule, verdict,
    bad_rate and at_least, one row for each row of ``pages``.
    """
    seen = pages.select("page_id", "bad", host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"))
    reputation = stored(host_reputation(seen, suffixes), "host-reputation")
    found = seen.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return (found.join(reputation.drop("pages", "bad"), "host", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("at_least") > max_bad_rate, "block")
                               .otherwise("allow")).alias("verdict"), "bad_rate", "at_least"))
