"""Judging urls: given rules first, then what the rules say about similar urls.

The paths of a host form a tree. Segments that hardly ever repeat below their parent are
variables and become wildcards, which leaves a few templates such as ``/en/*``. Sibling
templates whose labels don't differ beyond chance are merged, and a template is blocked when
nearly all of its labelled urls are. Hosts with few urls or labels lean on the same paths and
templates of other hosts.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Covers a host with all its subdomains, below a path; the longest rule that fits decides."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a url without ``://``."""
    ascii_lower = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(ascii_lower, F.lit("")), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""

    def add(shorter: Column, rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(shorter)

    return reduce(add, sorted(rules, key=lambda r: len(r.host + r.path)), F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_templates(paths: DataFrame, least_children: int = 10) -> DataFrame:
    """host, path and template of each distinct row of ``paths`` (host, path, urls).

    A segment is a variable if its parent has at least ``least_children`` different children
    with fewer than two urls each on average. A host with fewer children there follows what
    all hosts together show. Digits in parents and a closing slash make no difference.
    """
    segments = F.split(F.regexp_replace("path", "/$", ""), "/")
    parts = paths.select("host", "path", "urls", F.posexplode(segments).alias("place", "segment"))
    parent = F.regexp_replace(F.array_join(F.slice(F.split("path", "/"), F.lit(1), F.col("place")), "/"), r"\d+", "0")
    parts = parts.withColumn("parent", F.concat_ws(":", "place", parent))

    children = parts.groupBy("host", "parent", "segment").agg(F.sum("urls").alias("urls"))
    rare = F.sum("urls") < 2 * F.count("*")
    own = children.groupBy("host", "parent").agg(F.when(F.count("*") >= least_children, rare).alias("own"))
    names = children.groupBy("parent", "segment").agg(F.sum("urls").alias("urls"), F.count("*").alias("hosts"))
    shared = names.groupBy("parent").agg(((F.count("*") >= least_children) & (F.sum("urls") < 2 * F.sum("hosts"))).alias("shared"))
    variable = own.join(shared, "parent").select("host", "parent", F.coalesce("own", "shared").alias("variable"))

    shown = F.struct("place", F.when(F.col("variable"), "*").otherwise(F.col("segment")).alias("segment"))
    whole = parts.join(variable, ["host", "parent"]).groupBy("host", "path").agg(F.array_sort(F.collect_list(shown)).alias("parts"))
    return whole.select("host", "path", F.array_join(F.col("parts.segment"), "/").alias("template"))


def template_verdicts(labelled: DataFrame, purity: float = 0.9) -> DataFrame:
    """host, template and verdict from rows of host, template, blocked and allowed (numbers of labelled urls).

    Siblings within two standard errors of their parent's blocked share are merged and judged
    together. The share is smoothed by two labels like those of the same template on all hosts,
    which alone decide where a host has no labels. That share is smoothed by half a label of each
    kind, so blocking takes four labels at the default purity, and a template without any is allowed.
    """
    sums = [F.sum(c).alias(c) for c in ("blocked", "seen")]
    counts = labelled.withColumn("seen", F.col("blocked") + F.col("allowed")).groupBy("host", "template").agg(*sums)
    counts = counts.withColumn("parent", F.regexp_replace("template", r"[^/*]+[/*]*$", ""))  # without the last name and its wildcards
    siblings = counts.groupBy("host", "parent").agg(F.try_divide(F.sum("blocked"), F.sum("seen")).alias("share"))
    everywhere = counts.groupBy("template").agg(((F.sum("blocked") + 0.5) / (F.sum("seen") + 1)).alias("expected"))

    share = F.col("share")
    alike = F.abs(F.try_divide("blocked", "seen") - share) <= 2 * F.sqrt(F.try_divide(share * (1 - share), F.col("seen")))
    branches = counts.join(siblings, ["host", "parent"]).withColumn("branch", F.when(alike, "").otherwise(F.col("template")))
    merged = branches.groupBy("host", "parent", "branch").agg(*sums)
    judged = branches.select("host", "parent", "branch", "template").join(merged, ["host", "parent", "branch"]).join(everywhere, "template")
    smoothed = (F.col("blocked") + 2 * F.col("expected")) / (F.col("seen") + 2)
    return judged.select("host", "template", F.when(smoothed >= purity, "block").otherwise("allow").alias("template_verdict"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict and template of every row.

    The rule's verdict counts where one fits; elsewhere the template's, learnt from the urls
    that rules decide. Null urls have an empty host and path. Repeated rows are judged like any
    others, an empty table gives an empty result, and other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    count = {verdict: F.count_if(F.col("match.verdict") == verdict) for verdict in ("block", "allow")}
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("urls"), count["block"].alias("blocked"), count["allow"].alias("allowed"))
    templates = paths.join(url_templates(paths), ["host", "path"])
    judged = templates.join(template_verdicts(templates), ["host", "template"]).select("host", "path", "template", "template_verdict")
    verdict = F.coalesce("match.verdict", "template_verdict")
    return urls.join(judged, ["host", "path"]).select("page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "template")
