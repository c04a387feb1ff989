"""Longest-prefix rules for URLs by a sort-merge range join.

A host with its labels reversed, followed by the path, turns a rule into a key
prefix, and thus into an interval of sorted keys; intervals of two rules nest or
are disjoint. A URL has one key for each host suffix that a rule may name. Rules
and URL keys are sorted together, and a sweep carries the stack of rules that
are open at each place; a URL takes the innermost one that still covers it.
URLs are dealt at random over the sweeps, each with all rules, so that a host
with most of the pages makes no sweep longer. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts a host from the path in a key; sorts before everything in URLs.
MARK = "\x01"
#: Least number of URL keys in a sweep, and least multiple of the number of rules.
SWEEP, RULE_SHARE = 20_000, 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(labels: Column, depth: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.slice(labels, 1, depth), "."), F.lit(MARK), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with all rules that cover it, outermost first."""
    size = F.length("key")
    prefixes = rules.select("key", F.explode(F.transform(F.sequence(F.lit(1), size), lambda n: F.left("key", n))).alias("outer"))
    entry = F.struct(F.length("key").alias("size"), "key", "rule", "verdict")
    outer = rules.select(F.col("key").alias("outer"), entry.alias("entry"))
    return prefixes.join(outer, "outer").groupBy("key").agg(F.sort_array(F.collect_list("entry")).alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, the longest fitting rule and its verdict for every row.

    ``rules`` has host, path and verdict; a rule fits its host and all
    subdomains when the URL's path starts with the rule's. The longest rule (host
    and path) wins, of equally long ones that with the longer host. Where none
    fits, ``rule`` is null and ``verdict`` the default. A URL that is null or has
    no ``://`` has an empty host and path and fits no rule. Rules with a null
    part are left out; of rules with the same host and path the least verdict
    counts. All columns of ``urls`` stay (select those you need first) but for
    host, path, rule and verdict, which are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    host = F.translate("host", _UPPER, _LOWER)
    known = (
        rules.where("host is not null and path is not null and verdict is not null")
        .select(F.concat(host, "path").alias("rule"), "verdict", _labels(host).alias("labels"), "path")
        .select("rule", "verdict", F.size("labels").alias("depth"), _key(F.col("labels"), F.size("labels"), F.col("path")).alias("key"))
        .groupBy("key", "rule", "depth")
        .agg(F.min("verdict").alias("verdict"))
        .checkpoint()
    )
    count, depth, longest = known.agg(F.count("*"), F.coalesce(F.max("depth"), F.lit(0)), F.coalesce(F.max(F.length("key")), F.lit(0))).first()
    kept = F.struct(*(F.col(f"`{c}`") for c in urls.columns if c not in added)) if set(urls.columns) - set(added) else F.struct(F.lit(0))
    rows = urls.select(kept.alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    labels = _labels(F.col("host"))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, depth))))
    keys = rows.where("host != ''").select("id", F.explode(F.transform(depths, lambda d: F.left(_key(labels, d, F.col("path")), F.lit(longest)))).alias("key"))
    sweeps = 1 + rows.count() * max(1, depth) // max(SWEEP, RULE_SHARE * count)
    dealt = keys.select(F.pmod(F.xxhash64("id", "key"), F.lit(sweeps)).alias("sweep"), "key", "id", F.lit(None).alias("stack"))
    opened = _stacks(known).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"), "key", F.lit(None).cast("long").alias("id"), "stack")
    order = Window.partitionBy("sweep").orderBy("key", F.col("id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = opened.unionByName(dealt).withColumn("stack", F.last("stack", ignorenulls=True).over(order)).where("id is not null and stack is not null")
    covering = F.filter("stack", lambda rule: F.startswith(F.col("key"), rule["key"]))
    inner = swept.select("id", F.element_at(F.when(F.size(covering) > 0, covering), -1).alias("rule")).where("rule is not null")
    rank = F.struct(F.length("rule.rule").alias("size"), F.instr("rule.key", MARK).alias("host"), F.col("rule.rule").alias("rule"), F.col("rule.verdict").alias("verdict"))
    best = inner.groupBy("id").agg(F.max(rank).alias("best"))
    judged = rows.join(best, "id", "left")
    out = [F.col(f"row.`{c}`") for c in urls.columns if c not in added]
    return judged.select(*out, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
