"""Judging URLs by host and path rules with a sorted sweep.

A rule fits its host and all subdomains if the URL's path starts with the
rule's. Host names are written from the top level down (``org.example.``), so
the hosts under a rule's host form an interval of the sorted names. Rule
intervals nest or are apart; a sweep over the sorted rules and URLs keeps the
stack of rules whose intervals are open, and each URL is judged by the rules
on the stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import carry_forward

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_FIELDS = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """The host, with A-Z in lower case; empty if the URL is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path, up to a query or fragment; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _name(labels: Column) -> Column:
    """A host's labels, top level first, each followed by a dot."""
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Where the stack of open rules changes: ``name`` and the ``stack`` from there on.

    A rule's interval begins at its host's name and ends behind all names that
    start with it (a slash sorts right after a dot and is in no host).
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct().withColumn("labels", _labels(F.col("host")))
    by_name = rules.groupBy(_name(F.col("labels")).alias("outer")).agg(F.collect_list(F.struct("host", "path", "verdict")).alias("own"))
    hosts = rules.select("labels").distinct()
    outer = F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth")
    chain = hosts.select("labels", outer).withColumn("outer", _name(F.slice("labels", 1, F.col("depth")))).join(by_name, "outer")
    nothing = F.array().cast("array<struct<host:string,path:string,verdict:string>>")
    stacks = chain.groupBy("labels").agg(
        F.flatten(F.collect_list("own")).alias("opened"),
        F.flatten(F.collect_list(F.when(F.col("depth") < F.size("labels"), F.col("own")))).alias("closed"),
    )
    name = _name(F.col("labels"))
    begins = stacks.select(name.alias("name"), F.col("opened").alias("stack"))
    ends = stacks.select(F.concat(F.array_join("labels", "."), F.lit("/")).alias("name"), F.coalesce("closed", nothing).alias("stack"))
    return begins.unionByName(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): host, path, the rule that decides and its verdict.

    ``rules`` has host, path and verdict; rows with a null are ignored. The
    longest fitting rule decides (host and path together; then the longer
    host; then ``block``); without one the verdict is ``default``. Repeated
    rows are each judged; other columns of ``pages`` are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    changes = rule_stacks(rules)
    rows = urls.withColumns({"name": _name(_labels(F.col("host"))), "is_url": F.lit(True)})
    events = rows.unionByName(changes.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    # The page id in the order lets many URLs of one host be dealt over several ranges.
    swept = carry_forward(events, [F.col("name"), F.col("is_url"), F.col("page_id"), F.col("path")], "stack")
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    ranked = F.transform(fitting, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("size"), F.length(r["host"]).alias("host_size"),
        r["verdict"].alias("verdict"), r["host"].alias("host"), r["path"].alias("path"),
    ))
    judged = swept.where("is_url").withColumn("best", F.array_max(ranked))
    return judged.select(
        "page_id", "host", "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
