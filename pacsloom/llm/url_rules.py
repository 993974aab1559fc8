"""Allow and block rules for URLs, matched by a sort-merge range join.

With its host labels reversed, a rule is a prefix of every URL key that it fits,
so it covers one interval of the sorted keys. Intervals of one site nest or lie
apart. A sweep over rules and URLs in key order therefore needs only the
innermost rule that is open: a rule that closes hands over to the rule around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without a scheme."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def _site(host: Column, labels: Column) -> Column:
    """The last ``labels`` labels of a host, in reverse order."""
    parts = F.reverse(F.split(host, r"\."))
    return F.array_join(F.slice(parts, 1, labels), ".")


def rule_events(rules: DataFrame) -> DataFrame:
    """Where the innermost open rule of a site changes, in key order.

    A rule opens at its own path and closes after every path that starts with
    it; then the longest other rule whose path starts it is open again. Of rules for
    the same host and path the blocking one counts.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    state = F.struct(
        F.char_length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict"
    )
    rules = rules.select(_site(F.col("host"), F.size(F.split("host", r"\."))).alias("site"), "path", state.alias("state"))
    shorter = F.expr("explode(transform(sequence(0, char_length(path)), n -> substring(path, 1, n)))")
    around = (
        rules.select("site", F.col("path").alias("inner"), shorter.alias("path"))
        .filter("path != inner")
        .join(rules, ["site", "path"])
        .groupBy("site", F.col("inner").alias("path"))
        .agg(F.max("state").alias("parent"))
    )
    nothing = F.struct(F.lit(0).alias("length"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    opens = rules.select("site", F.col("path").cast("binary").alias("key"), "state")
    # No UTF-8 text holds the byte FF, so it sorts after all that the rule covers.
    closes = rules.join(around, ["site", "path"], "left").select(
        "site", F.concat(F.col("path").cast("binary"), F.unhex(F.lit("FF"))).alias("key"), F.coalesce("parent", nothing).alias("state")
    )
    return opens.union(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge every page by the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Returns
    ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``; a page that no
    rule fits has no rule and the default verdict, as has a null URL. Every
    input row returns a row; other columns are ignored. Each distinct URL is
    judged once, and the URLs of a busy site are dealt over as many sweeps as
    the session has shuffle partitions.
    """
    sweeps = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url").filter("url is not null").distinct().select("url", host.alias("host"), path.alias("path"))
    depth = F.explode(F.sequence(F.lit(1), F.least(F.lit(max(labels, 1)), F.size(F.split("host", r"\.")))))
    points = urls.withColumn("depth", depth).select(
        _site(F.col("host"), F.col("depth")).alias("site"),
        F.pmod(F.xxhash64("url"), F.lit(sweeps)).cast("int").alias("salt"),
        F.col("path").cast("binary").alias("key"),
        F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("state"),
        "url",
    )
    events = rule_events(rules).select(
        "site", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("salt"), "key", "state", F.lit(None).cast("string").alias("url")
    )
    sweep = Window.partitionBy("site", "salt").orderBy("key", F.col("url").isNotNull())
    opened = F.last("state", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    judged = (
        points.union(events)
        .withColumn("open", opened)
        .filter("url is not null and open.rule is not null")
        .groupBy("url")
        .agg(F.max("open").alias("open"))
        .select(F.col("url").alias("_url"), "open.rule", "open.verdict")
    )
    return (
        pages.select("page_id", "url")
        .join(judged, F.col("url") == F.col("_url"), "left")
        .select("page_id", host.alias("host"), path.alias("path"), "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages", ["page_id", "url"]), rules)
