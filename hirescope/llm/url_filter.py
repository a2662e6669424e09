"""Block or allow web addresses by host rules and learned path templates.

Hand-written rules decide the addresses they fit.  All others are judged by the
path templates of their host.  For each host a tree of path segments is built
from the top: segments that vary from page to page become a wildcard, and so
do branches whose labelled addresses are blocked about as often as those of
their siblings.  A template is rejected if nearly all of its labelled addresses
are blocked, smoothed so that a few labels don't decide.

Everything is DataFrame operations on built-in functions over counts per
template, so one host may hold any share of the addresses.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.common import fresh_name
from hirescope.session import materialize
from hirescope.sources.feed import read_table

#: host and path beginnings -> verdict; a host stands for its subdomains as well.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: A branch with fewer addresses joins its siblings' wildcard.
MIN_ADDRESSES = 20
#: Standard deviations by which a branch's blocked share must differ to stay apart.
APART = 3.0
#: Labelled addresses that the neutral share of one half counts for, and the share from which a template is rejected.
PRIOR_LABELS, REJECT_SHARE = 10.0, 0.9
WILDCARD = "*"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the hand-written ``rules`` that fits an address, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # later ones stand outside, and so win
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, rule).otherwise(found)
    return found


def path_segments(path: Column) -> Column:
    """The segments of a path, with a ``#`` for each run of digits."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), lambda s: s != "")


def _apart(branch: str, parent: str) -> Column:
    """Whether a branch's blocked share differs from that of its siblings (two-proportion test).

    A branch without labels, among siblings that have some, stays apart too:
    nothing is known against it.
    """
    mine, others = F.col(f"{branch}_labels"), F.col(f"{parent}_labels") - F.col(f"{branch}_labels")
    blocked, rest = F.col(f"{branch}_blocked"), F.col(f"{parent}_blocked") - F.col(f"{branch}_blocked")
    pooled = F.col(f"{parent}_blocked") / F.col(f"{parent}_labels")
    error = F.sqrt(pooled * (1 - pooled) * (1 / mine + 1 / others))
    return (F.when(F.col(f"{parent}_labels") == 0, False).when(mine == 0, True).when(others == 0, True)
            .when(error == 0, False).otherwise(F.abs(blocked / mine - rest / others) > APART * error))


def path_templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (host, segments, n, labels, blocked) with the template each belongs to.

    Going down from the host, a segment keeps its name if its branch has
    enough addresses and differs from its siblings; else it is a wildcard.  The
    tree goes as deep as any template has addresses enough for another branch;
    what follows is part of the last one.
    """
    rows = materialize(shapes.withColumn("template", F.lit("")), "templates")
    sums = lambda name: [F.sum(c).alias(f"{name}_{c}") for c in ("n", "labels", "blocked")]
    for level in count():
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        inner = rows.where("segment is not null")
        branches = inner.groupBy("host", "template", "segment").agg(*sums("branch"))
        parents = materialize(branches.groupBy("host", "template").agg(
            *(F.sum(f"branch_{c}").alias(f"parent_{c}") for c in ("n", "labels", "blocked"))), "parents")
        if parents.where(F.col("parent_n") >= MIN_ADDRESSES).isEmpty():
            return rows.drop("segment")
        kept = branches.where(F.col("branch_n") >= MIN_ADDRESSES).join(parents, ["host", "template"]).where(
            _apart("branch", "parent")).select("host", "template", "segment", F.lit(True).alias("apart"))
        kept = materialize(kept, "branches")
        step = F.when(F.col("segment").isNull(), "").otherwise(
            F.concat(F.lit("/"), F.when(F.col("apart"), F.col("segment")).otherwise(WILDCARD)))
        rows = rows.join(kept, ["host", "template", "segment"], "left").select(
            *shapes.columns, F.concat("template", step).alias("template"))
        rows = materialize(rows, "templates")


def judge_addresses(pages: DataFrame, url: str = "url", rules: Mapping[str, str] = RULES,
                    blocked: Column | None = None) -> tuple[DataFrame, str]:
    """``pages`` with a struct (host, path, rule, verdict, template, blocked_share), and that column's name.

    ``blocked`` labels addresses (true, false, or null for unknown); by default
    those that a rule fits are the labelled ones.  An address without a rule is
    allowed unless its template is rejected.
    """
    found = fresh_name(pages, "address")
    host, path = address_parts(F.col(url))
    rows = pages.withColumn(found, F.struct(host.alias("host"), path.alias("path")))
    rule = fitting_rule(F.col(found)["host"], F.col(found)["path"], rules)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    rows = rows.withColumn(found, F.col(found).withField("rule", rule))
    by_rule = F.get(F.array(F.try_element_at(verdicts, F.col(found)["rule"])), F.lit(0)) if rules else F.lit(None).cast("string")
    label = by_rule == "block" if blocked is None else blocked
    segments = path_segments(F.col(found)["path"])
    shapes = rows.select(F.col(found)["host"].alias("host"), segments.alias("segments"), label.alias("label")).groupBy(
        "host", "segments").agg(F.count("*").alias("n"), F.count("label").alias("labels"),
                                F.coalesce(F.sum(F.col("label").cast("int")), F.lit(0)).alias("blocked"))
    shapes = path_templates(shapes)
    share = (F.sum("blocked") + PRIOR_LABELS / 2) / (F.sum("labels") + PRIOR_LABELS)
    purity = materialize(shapes.groupBy("host", "template").agg(share.alias("blocked_share")), "purity")
    known = shapes.join(purity, ["host", "template"]).select(
        F.struct("host", "segments").alias("shape"), F.struct("template", "blocked_share").alias("judged"))
    shape, judged = fresh_name(rows, "shape"), fresh_name(rows, "judged")
    known = materialize(known, "judged").toDF(shape, judged)
    rows = rows.join(known, F.struct(F.col(found)["host"].alias("host"), segments.alias("segments")) == F.col(shape))
    verdict = F.coalesce(by_rule, F.when(F.col(judged)["blocked_share"] >= REJECT_SHARE, "block").otherwise("allow"))
    return rows.select(*pages.columns, F.struct(
        F.col(found)["host"].alias("host"), F.col(found)["path"].alias("path"), F.col(found)["rule"].alias("rule"),
        verdict.alias("verdict"), F.col(judged)["template"].alias("template"),
        F.col(judged)["blocked_share"].alias("blocked_share")).alias(found)), found


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address, with the template that it follows."""
    judged, found = judge_addresses(read_table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", f"{found}.*")
