"""URL filtering by host reputation, with an empirical-Bayes hierarchy.

The share of bad pages of a host is shrunk towards that of its registered
domain, which is shrunk towards that of its suffix, and this towards all pages.
Each prior is a beta distribution whose strength is estimated from how much the
groups really differ. A host is blocked when even the lower bound of its
posterior share is too high, so a few bad pages never block a host by
themselves. Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import saved

#: Second-level labels under which countries register domains, as in co.uk.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "or", "org"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased, else as written) and path of a URL; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of `rule` and `verdict`, else null.

    A rule fits its host and all subdomains where the path starts with the
    rule's. Rules become one expression each; the list should stay in the hundreds.
    """
    out = F.lit(None)
    for verdict, own, start in sorted(rules, key=lambda x: (len(x[1] + x[2]), x)):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _domain(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix of a host; an address is its own domain."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"\.?(:\d*)?$", "")
    labels = F.split(name, r"\.")
    long_suffix = F.element_at(labels, -2).isin(SECOND_LEVEL) & (F.length(F.element_at(labels, -1)) == 2)
    long_suffix = long_suffix & (F.size(labels) > 2)
    address = name.rlike(r"^[\d.]+$|\]$") | (F.size(labels) < 2)

    def last(count: int) -> Column:
        cut = F.when(long_suffix, F.substring_index(name, ".", -count - 1))
        return F.when(address, name).otherwise(cut.otherwise(F.substring_index(name, ".", -count)))

    return last(2), last(1)


def _strength(groups: DataFrame, mean: float) -> float:
    """The beta prior's weight in pages, by the method of moments over groups of `n` pages with `bad` bad ones."""
    x = groups.where("n > 0").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2)).alias("spread"),
    ).first()
    free = (x["n"] or 0) - (x["squares"] or 0) / (x["n"] or 1) - (x["groups"] - 1)
    if x["groups"] < 2 or free <= 0 or not 0 < mean < 1:
        return 10.0
    share = (x["spread"] / (mean * (1 - mean)) - (x["groups"] - 1)) / free
    return min(max(1 / max(share, 1e-3) - 1, 1.0), 1000.0)


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """The posterior share of bad pages of each host: `host`, `pages`, `bad_share`, `bad_bound`.

    `hosts` has `host`; `outcomes` has `host` and `bad` (0 or 1, null: unknown),
    one row per labelled page. `bad_bound` is the lower bound at `z` standard
    deviations. Hosts without outcomes get their domain's or suffix's share.
    """
    seen = outcomes.where("host is not null and bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    known = hosts.where("host is not null").select("host").distinct().join(seen, "host", "left").fillna(0, ["n", "bad"])
    domain, suffix = _domain(F.col("host"))
    known = saved(known.withColumn("domain", domain).withColumn("suffix", suffix), "hosts")
    total = known.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    mean = (total["bad"] or 0) / total["n"] if total["n"] else 0.0
    domains = saved(known.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "domains")
    suffixes = saved(domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "suffixes")

    def shrunk(groups: DataFrame, prior: Column | float) -> Column:
        weight = _strength(groups, mean)
        return (F.col("bad") + weight * prior) / (F.col("n") + weight)

    suffixes = suffixes.select("suffix", shrunk(suffixes, F.lit(mean)).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("suffix", "domain", shrunk(domains, F.col("suffix_share")).alias("domain_share"))
    domains = saved(domains, "shares")
    share = shrunk(known, F.col("domain_share"))
    weight = _strength(known, mean)
    rated = known.join(domains, ["suffix", "domain"]).select("host", F.col("n").alias("pages"), share.alias("bad_share"))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("pages") + weight + 1))
    return rated.withColumn("bad_bound", F.greatest(F.col("bad_share") - z * deviation, F.lit(0.0)))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = (), worse: float = 2.0
) -> DataFrame:
    """Allow or block every page by its URL.

    `pages` has `page_id` and `url`; `outcomes` has `url` and `bad` for labelled
    pages. The longest fitting rule decides; without one, a page is blocked when
    its host is surely much worse than others: when its `bad_bound` exceeds
    `worse` times the share of bad pages among all labelled ones, or lies nearer to
    1 than to that share. Returns `page_id`, `host`, `path`,
    `rule`, `verdict` and `bad_bound`. A null URL, or one without `://`, has an
    empty host, which is rated like any other.
    """
    host, path = host_and_path(F.col("url"))
    fits = longest_rule(F.col("host"), F.col("path"), rules)
    read = saved(pages.select("page_id", host.alias("host"), path.alias("path")), "urls")
    rated = saved(host_reputation(read, outcomes.select(host.alias("host"), "bad")), "rated")
    overall = outcomes.agg(F.avg("bad")).first()[0] or 0.0
    most_bad = min(worse * overall, (1 + overall) / 2)
    out = read.join(rated, "host", "left").withColumn("fits", fits if rules else F.lit(None).cast("struct<rule: string, verdict: string>"))
    own = F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")
    return out.select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", own).alias("verdict"), "bad_bound",
    )
