"""URL filtering by rules and by a tree of path templates learned for each host.

Urls that a rule decides are the labelled examples.  A path becomes a
template by turning variable segments into wildcards: those that look like
numbers or titles, and those that are rare at a place where the host has many
different ones.  A branch whose share of blocked urls does not differ from its
siblings' is merged with them, from the leaves up to the root.  A template is
rejected if nearly all its labelled urls are blocked; the share is smoothed,
so a few examples are not enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import ascii_lower, written

BLOCK, ALLOW = "block", "allow"
# A segment is variable if it holds a digit or is at least this long.
LONG_SEGMENT = 24
# Where a host has more different segments than this, those are variable too that fewer than one in so many urls have.
MANY_SEGMENTS = 32
# The urls of each host are dealt into so many slices, so that a very common host is not the work of one task.
SLICES = 32
# Rates this many standard errors apart are different.
DIFFERENT = 1.96
# Every template starts with so many imagined urls, half of them blocked; one with this share of blocked urls is rejected.
IMAGINED, REJECTED_SHARE = 5.0, 0.8


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, for paths that start as in ``prefix`` (host, then path)."""

    verdict: str
    prefix: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty if the url is missing or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Prefix and verdict of the longest rule that fits, or null."""
    prefix, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        name, slash, start = rule.prefix.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        prefix, verdict = F.when(fits, rule.prefix).otherwise(prefix), F.when(fits, rule.verdict).otherwise(verdict)
    return prefix, verdict


def path_template(path: Column) -> Column:
    """The path with ``*`` for each segment that looks variable by itself."""
    return F.regexp_replace(path, f"(?<=/)([^/]*[0-9][^/]*|[^/]{{{LONG_SEGMENT},}})", "*")


def lasting_segments(shapes: DataFrame) -> DataFrame:
    """(host, lasting) of the hosts with crowded places in ``shapes`` (host, shape).

    ``lasting`` maps each place (0 is what stands before the first slash) with over
    ``MANY_SEGMENTS`` different segments to those that are not variable there,
    which are ``MANY_SEGMENTS`` at most.
    """
    segments = (shapes.groupBy("host", "shape").agg(F.count("*").alias("urls"))
                .select("host", "urls", F.posexplode(F.split("shape", "/")).alias("place", "segment"))
                .groupBy("host", "place", "segment").agg(F.sum("urls").alias("urls")))
    crowded = segments.groupBy("host", "place").agg(F.sum("urls").alias("all"), F.count("*").alias("different")).where(F.col("different") > MANY_SEGMENTS)
    frequent = F.when(F.col("urls") * MANY_SEGMENTS >= F.col("all"), F.col("segment"))
    return (segments.join(crowded, ["host", "place"]).groupBy("host", "place").agg(F.collect_list(frequent).alias("segments"))
            .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("place", "segments"))).alias("lasting")))


def with_shapes(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path) with ``shape``: the path with ``*`` for each variable segment."""
    shaped = urls.withColumn("shape", path_template(F.col("path")))

    def general(segment: Column, place: Column) -> Column:
        lasting = F.try_element_at("lasting", place)
        return F.when(lasting.isNull() | (segment == "") | F.array_contains(lasting, segment), segment).otherwise("*")

    shape = F.when(F.col("lasting").isNull(), F.col("shape")).otherwise(F.array_join(F.transform(F.split("shape", "/"), general), "/"))
    hosts = lasting_segments(shaped).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)).cast("array<bigint>")))
    sliced = shaped.withColumn("slice", F.monotonically_increasing_id() % SLICES)
    return sliced.join(hosts, ["host", "slice"], "left").withColumn("shape", shape).drop("lasting", "slice")


def learn_templates(urls: DataFrame) -> DataFrame:
    """(host, shape, template, blocked_share) for each host and shape of ``urls`` (host, shape, verdict or null).

    Every pass merges branches one segment further up; the last one finds none to merge.
    """
    tree = (urls.groupBy("host", "shape")
            .agg(F.count("verdict").alias("labelled"), F.count(F.when(F.col("verdict") == BLOCK, 1)).alias("blocked"))
            .withColumn("template", F.col("shape")))
    while True:
        tree = written(tree, "path-tree")
        nodes = (tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
                 .where("labelled > 0").withColumn("parent", F.regexp_replace("template", r"/([^/*]+)((/\*)*/?)$", "/*$2")))
        siblings = nodes.groupBy("host", "parent").agg(F.sum("labelled").alias("all"), F.sum("blocked").alias("all_blocked"))
        others, rate = F.col("all") - F.col("labelled"), F.col("all_blocked") / F.col("all")
        gap = F.abs(F.col("blocked") / F.col("labelled") - (F.col("all_blocked") - F.col("blocked")) / others)
        alike = gap <= DIFFERENT * F.sqrt(rate * (1 - rate) * (1 / F.col("labelled") + 1 / others))
        merged = written(nodes.join(siblings, ["host", "parent"]).where("template <> parent AND all > labelled").where(alike)
                         .select("host", "template", "parent"), "merged-branches")
        if merged.isEmpty():
            break
        tree = (tree.join(merged, ["host", "template"], "left")
                .select("host", "shape", F.coalesce("parent", "template").alias("template"), "labelled", "blocked"))
    totals = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    share = (F.col("blocked") + IMAGINED / 2) / (F.col("labelled") + IMAGINED)
    shares = totals.select("host", "template", share.alias("blocked_share"))
    return tree.select("host", "shape", "template").join(shares, ["host", "template"])


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, blocked_share) for each row of ``pages`` (page_id, url).

    The longest fitting rule decides; without one the url's template does.
    Urls that are missing or have no ``://`` share the empty template.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = with_shapes(parts.withColumn("rule", rule).withColumn("verdict", verdict))
    learned = F.when(F.col("blocked_share") >= REJECTED_SHARE, BLOCK).otherwise(ALLOW)
    return (ruled.join(learn_templates(ruled), ["host", "shape"])
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "blocked_share"))
