"""Allow and block URLs by host and path prefix.

A host is written from its last label to its first, followed by the path, so all
URLs under a rule lie in one interval of sorted keys.  Rules and URLs are sorted
together, over all partitions, and swept in order.  Where a rule begins, it is
on top of the stack of rules that hold; where it ends, the rule that encloses it
is on top again.  Every URL takes the rule on top at its place.

A rule fits the subdomains of its host too, so a URL stands in the sweep once for
each domain above its host, and the longest rule of all these wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatchery.session import default_partitions, materialize

Rule = tuple[str, str, str]

# Host, path and verdict.
DEFAULT_RULES: tuple[Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_PARTS = r"(?s)://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER = "X'FF'"  # sorts behind every character


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Rules as a table of host, path and verdict."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    if not rows:
        return spark.range(0).selectExpr("'' host", "'' path", "'' verdict")
    return spark.range(1).select(F.inline(F.array(*rows)))


def _from_last_label(host: Column, labels: int | Column) -> Column:
    """The last so many labels of a host, in reverse order."""
    return F.array_join(F.slice(F.reverse(F.split(host, r"\.")), 1, labels), ".")


def _boundaries(rules: DataFrame) -> DataFrame:
    """The places where the rule on top of the stack changes: key and the new top (null for none)."""
    key = F.concat(_from_last_label(F.col("host"), F.size(F.split("host", r"\."))), "path")
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(key.alias("key"), rule.alias("top"))
    # Rules that enclose another one are among its key's own beginnings; the longest is below it on the stack.
    inner = rules.select(F.col("key").alias("inner"), F.explode(F.sequence(F.lit(0), F.length("key") - 1)).alias("n"))
    inner = inner.select("inner", F.expr("left(inner, n)").alias("key"))
    below = inner.join(rules, "key").groupBy("inner").agg(F.max_by("top", F.length("key")).alias("below"))
    ends = rules.join(below, rules["key"] == below["inner"], "left")
    return rules.select(F.col("key").cast("binary").alias("key"), "top").unionByName(
        ends.select(F.concat(rules["key"].cast("binary"), F.expr(_AFTER)).alias("key"), F.col("below").alias("top"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of pages.

    The longest rule whose host is the URL's or a domain above it, and whose path
    begins the URL's path, decides; `rule` is its host and path.  Without one,
    rule is null and the verdict is `otherwise`.  A URL that is null or has no
    ``://`` has an empty host and path.  Of rules with equal host and path, the
    verdict that sorts last holds.  Repeated rows are judged once and returned
    as often as they came.
    """
    spark = pages.sparkSession
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    own = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    own = own.groupBy("page_id", "host", "path").agg(F.count(F.lit(1)).alias("copies"))
    domains = F.sequence(F.lit(1), F.least(F.lit(depth), F.size(F.split("host", r"\."))))
    urls = own.select("*", F.explode(domains).alias("labels"))
    urls = urls.select("page_id", "host", "path", "copies", F.concat(_from_last_label(F.col("host"), F.col("labels")), "path").cast("binary").alias("key"))

    marks = _boundaries(rules).select("key", F.struct("top").alias("mark"))
    rows = urls.unionByName(marks, allowMissingColumns=True)
    # Equal keys spread over partitions by page, so a common URL does not stay together.
    order = ["key", F.col("mark").isNull(), "page_id", "host", "path"]
    rows = materialize(rows.repartitionByRange(default_partitions(spark), *order).withColumn("bucket", F.spark_partition_id()))

    last = rows.where("mark is not null").groupBy("bucket").agg(F.max_by("mark", "key").alias("mark"))
    buckets = rows.select("bucket").distinct().join(last, "bucket", "left")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("bucket", F.last("mark", ignorenulls=True).over(before).alias("carried"))
    swept = F.last("mark", ignorenulls=True).over(Window.partitionBy("bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("swept", swept).where("mark is null").join(F.broadcast(carried), "bucket")  # a row per partition

    best = found.groupBy("page_id", "host", "path", "copies").agg(F.max(F.coalesce("swept", "carried")["top"]).alias("top"))
    judged = best.select(
        "page_id", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(otherwise)).alias("verdict"), "copies"
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy")


def allowed_pages(pages: DataFrame) -> DataFrame:
    """Every page judged by the default rules."""
    return judge_urls(pages, rule_table(pages.sparkSession, DEFAULT_RULES))
