"""URL filter from a tree of path templates, written with DataFrame functions only.

A site's addresses follow few patterns. For each host, path segments that many addresses share, or
whose pages are better or worse than the others at that place, stay as they are and all others
become wildcards, which gives templates such as ``/en/*``. A
template is judged by the share of good pages among its labelled ones. Where a branch is no
different from its siblings, statistically, they are judged together; and where there are few
labels, the share is smoothed towards that of all pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment is kept if at least this many addresses, and this share of its host's, have it there.
SEGMENT_COUNT, SEGMENT_SHARE = 3, 0.02
#: A smaller share is enough if its labels differ from the others'; with fewer labels than this, the
#: test of that says nothing.
SEGMENT_LABELS = 5
#: Labels that the overall share weighs in a template's, and the share below which it is blocked.
PRIOR_LABELS, LEAST_PURITY = 10, 0.5
#: Deviations beyond which a branch differs from its siblings.
DIFFERENT = 1.96


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to a verdict) that fits, else null.

    A rule holds for its host, all subdomains, and every path that starts with its own.
    """

    def fits(rule: str) -> Column:
        site, _, rest = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith("/" + rest)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in ordered)) if rules else F.lit(None).cast("string")


def _differs(good: Column, n: Column, all_good: Column, all_n: Column) -> Column:
    """Whether the share of good pages among ``n`` labels differs from that among the others of ``all_n``.

    False without labels on either side.
    """
    others = all_n - n
    pooled = F.try_divide(all_good, all_n)
    gap = F.abs(F.try_divide(good, n) - F.try_divide(all_good - good, others))
    chance = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), others)))
    return F.coalesce(gap > DIFFERENT * chance, F.lit(False))


def _templates(addresses: DataFrame) -> DataFrame:
    """``host``, ``path``, ``good``, ``n``, ``template`` and ``branch`` (the template without its last fixed segment).

    ``addresses`` has ``host``, ``path`` and its numbers of labels, ``n``, and of good ones.
    """
    segments = addresses.select("*", F.posexplode(F.split("path", "/")).alias("depth", "segment"))
    sums = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    counts = segments.groupBy("host", "depth", "segment").agg(F.count(F.lit(1)).alias("pages"), *sums)
    totals = counts.groupBy("host", "depth").agg(
        F.sum("pages").alias("all_pages"), F.sum("good").alias("all_good"), F.sum("n").alias("all_n")
    )
    large = F.col("pages") >= SEGMENT_SHARE * F.col("all_pages")
    distinct = (F.col("n") >= SEGMENT_LABELS) & _differs(*map(F.col, ("good", "n", "all_good", "all_n")))
    fixed = (
        counts.where(F.col("pages") >= SEGMENT_COUNT).join(totals, ["host", "depth"]).where(large | distinct)
        .select("host", "depth", "segment", F.col("segment").alias("kept"))
    )
    steps = segments.join(fixed, ["host", "depth", "segment"], "left").groupBy("host", "path", "good", "n").agg(
        F.array_sort(F.collect_list(F.struct("depth", F.coalesce("kept", F.lit("*")).alias("name")))).alias("steps")
    )
    names = F.transform("steps", lambda s: s["name"])
    last = F.array_max(F.transform("steps", lambda s: F.when(~s["name"].isin("*", ""), s["depth"])))
    siblings = F.transform("steps", lambda s: F.when(s["depth"] == last, F.lit("*")).otherwise(s["name"]))
    return steps.select("host", "path", "good", "n", F.array_join(names, "/").alias("template"), F.array_join(siblings, "/").alias("branch"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every page.

    ``pages`` has ``page_id`` and ``url``; ``labelled`` has ``url`` and ``good`` (0 or 1, null rows
    are ignored). The longest fitting rule decides; without one the template does: ``block`` if
    its smoothed purity is too low, else ``allow``. A null url, or one without ``://``, has an
    empty host and path. Repeated rows are judged alike; without labels all templates pass.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    marks = labelled.where("good is not null and url is not null").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("good").cast("long").alias("good")
    ).groupBy("host", "path").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("n"))
    addresses = placed.select("host", "path").distinct().join(marks, ["host", "path"], "left").fillna(0, ["good", "n"])
    templates = _templates(addresses)
    known = templates.groupBy("host", "template", "branch").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    branches = known.groupBy("host", "branch").agg(F.sum("good").alias("all_good"), F.sum("n").alias("all_n"))
    overall = marks.agg(F.coalesce(F.try_divide(F.sum("good"), F.sum("n")), F.lit(1.0))).scalar()
    own = _differs(*map(F.col, ("good", "n", "all_good", "all_n")))
    good, n = F.when(own, F.col("good")).otherwise(F.col("all_good")), F.when(own, F.col("n")).otherwise(F.col("all_n"))
    purity = known.join(branches, ["host", "branch"]).select(
        "host", "template", ((good + PRIOR_LABELS * overall) / (n + PRIOR_LABELS)).alias("purity")
    )
    judged = templates.select("host", "path", "template").join(purity, ["host", "template"])
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda so_far, r: so_far.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    by_template = F.when(F.col("purity") < LEAST_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return placed.join(judged, ["host", "path"]).withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), "template", "purity"
    )
