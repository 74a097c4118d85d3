"""Judging URLs by host and path rules, with a sort-merge range join.

A rule names a host and the start of a path; it also holds for all subdomains. Written
with its labels reversed (``net.example.``), a host sorts right before its subdomains, so
each rule host becomes an interval of keys, and intervals are nested or apart. Sorting
URLs together with the interval borders leaves, before every URL, the border that says
which rules are active there: the stack of the nested rules around it. The last border is
carried from one range of keys to the next, so a range can end within one host and a host
with a third of all pages is swept by many tasks.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.texts import saved, table

# Blocks the .net hosts apart from one site's English pages, and one site's German pages.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_borders(rules: DataFrame) -> DataFrame:
    """Borders of the rule hosts' key intervals, each with the rules active from there on.

    ``rules`` has verdict and rule (host, then the start of the path). An interval opens with
    the rules of its host and of all parent hosts, and ends with those of the parents.
    """
    parts = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").distinct().select(
        "rule", "verdict", F.translate(F.substring_index("rule", "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                       "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.when(F.contains("rule", F.lit("/")), F.expr("substring(rule, locate('/', rule))")).otherwise("").alias("path"))
    hosts = parts.groupBy(host_key(F.col("host")).alias("key")).agg(
        F.collect_list(F.struct(F.length("rule").alias("size"), F.length("host").alias("host_size"),
                                "rule", "verdict", "path")).alias("own"))
    # Every host on the way from the top-level label down to the rule's own.
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.", -1)
    above = hosts.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("parent"))
    stacks = above.join(hosts.select(F.col("key").alias("parent"), "own"), "parent").groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("active"),
        F.flatten(F.collect_list(F.when(F.col("parent") != F.col("key"), F.col("own")))).alias("outer"))
    # "/" is the character after ".", so it ends the keys that start with the host's own.
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return stacks.select("key", "active").unionByName(stacks.select(end.alias("key"), F.col("outer").alias("active")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, the longest fitting rule (null if none) and the verdict.

    Of rules of equal length the one with the longer host wins, then the later in
    alphabetical order. Where no rule fits, the verdict is ``default``. Null URLs and those
    without ``://`` have an empty host and path. Repeated rows are judged one by one,
    further columns are ignored, and empty tables are allowed.
    """
    url = F.col("url")
    borders = rule_borders(rules)
    urls = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path")).select(
        host_key(F.col("host")).alias("key"), F.lit(None).cast(borders.schema["active"].dataType).alias("active"),
        F.struct("page_id", "host", "path").alias("page"))
    events = urls.unionByName(borders.withColumn("page", F.lit(None).cast(urls.schema["page"].dataType)))
    # Ranges by key and page, so that the pages of one host can fill several.
    ranged = saved(events.repartitionByRange("key", F.col("page").isNotNull(), "page")
                   .withColumn("part", F.spark_partition_id()), "url-ranges")
    # The last border of each range, carried on to the ranges after it: one row per range.
    last = ranged.groupBy("part").agg(F.max_by("active", F.when(F.col("page").isNull(), F.col("key"))).alias("last"))
    carried = last.select("part", F.last("last", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", F.col("page").isNotNull())
    active = F.coalesce(F.last("active", ignorenulls=True).over(
        sweep.rowsBetween(Window.unboundedPreceding, 0)), "carried")
    fitting = F.filter("around", lambda r: F.startswith("page.path", r["path"]))
    return (ranged.join(carried, "part").withColumn("around", active).where("page IS NOT NULL")
            .withColumn("best", F.array_max(fitting))
            .select("page.page_id", "page.host", "page.path", "best.rule",
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the standing rules on the URL of every page."""
    return judge_urls(table(spark, data_dir, "pages"), spark.createDataFrame(RULES, "verdict string, rule string"))
