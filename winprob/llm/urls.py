"""URL filters: allow and block rules for hosts and paths, matched by a sorted sweep.

A host written backwards, followed by the path, turns a rule into a prefix and
so into an interval of the sorted keys. Rules open and close their intervals;
between two such events the innermost open rule holds, which is what remains on
top of a stack when the closed ones are taken off. URLs are sorted in between
and take the rule that the event before them left open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winprob.session import table_path

DEFAULT_VERDICT = "allow"

# Host (with all its subdomains), path prefix, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_AFTER = b"\xff"  # sorts after every continuation of a key


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://`` or for a null url."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    rest = F.split_part(F.split_part(rest, F.lit("#"), F.lit(1)), F.lit("?"), F.lit(1))
    rest = F.coalesce(rest, F.lit(""))
    slash = F.instr(rest, "/")
    host = F.when(slash > 0, F.substring(rest, F.lit(1), slash - 1)).otherwise(rest)
    path = F.when(slash > 0, F.substring(rest, slash, F.length(rest))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), path).cast("binary")


def rule_events(rules: DataFrame) -> DataFrame:
    """The sorted events of (host, path, verdict) rules: (key, order, rule, verdict).

    Every event carries the rule that holds after it: at its opening the rule
    itself, at its closing the innermost rule around it, if any. A rule given
    twice counts once; of contradicting verdicts block wins.
    """
    rules = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("key", _key(F.reverse(F.split("host", r"\.")), F.col("path")))
             .withColumn("rule", F.struct(F.concat("host", "path").alias("rule"), "verdict")))
    shorter = F.explode(F.transform(F.sequence(F.lit(1), F.octet_length("key")),
                                    lambda n: F.substring(F.col("key"), F.lit(1), n - 1)))
    around = (rules.where(F.octet_length("key") > 0).select("key", shorter.alias("outer"))
              .join(rules.select(F.col("key").alias("outer"), F.col("rule").alias("around")), "outer")
              .groupBy("key").agg(F.max_by("around", F.octet_length("outer")).alias("around")))
    opened = rules.select("key", F.lit(0).alias("order"), F.col("rule").alias("holds"))
    closed = rules.join(around, "key", "left").select(
        F.concat("key", F.lit(_AFTER)).alias("key"), F.lit(0).alias("order"), F.col("around").alias("holds"))
    return opened.unionByName(closed)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge every row of (page_id, url) by the longest rule that fits.

    A rule fits its host and all subdomains where the path starts with the
    rule's. Returns page_id, host, path, rule and verdict; without a rule the
    verdict is ``default``. Repeated rows stay repeated.
    """
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .groupBy("page_id", "host", "path").agg(F.count(F.lit(1)).alias("copies")))
    labels = F.reverse(F.split("host", r"\."))
    # A key for the host and each domain above it, so that a rule for a domain is a prefix.
    keys = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: _key(F.slice(labels, F.lit(1), n), F.col("path")))
    slices = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = urls.select(F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(slices)).alias("slice"),
                         F.explode(keys).alias("key"), F.lit(1).alias("order"),
                         F.struct("page_id", "host", "path", "copies").alias("url"))
    events = rule_events(rules).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
        "key", "order", F.struct("holds").alias("event"))
    # Each slice of the URLs is swept on its own; all of a URL's keys are in one slice.
    before = Window.partitionBy("slice").orderBy("key", "order")
    swept = (probes.unionByName(events, allowMissingColumns=True)
             .withColumn("held", F.last("event", ignorenulls=True).over(before)["holds"])
             .where(F.col("url").isNotNull()))
    best = swept.groupBy("slice", "url").agg(
        F.max_by("held", F.when(F.col("held").isNotNull(), F.length("held.rule"))).alias("held"))
    return best.select(F.explode(F.array_repeat("url", F.col("url.copies").cast("int"))).alias("url"),
                       "held").select(
        "url.page_id", "url.host", "url.path", F.col("held.rule").alias("rule"),
        F.coalesce("held.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the built-in rules on every crawled page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), rules)
