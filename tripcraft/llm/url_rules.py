"""Judge web addresses by host and path rules, such as `block example.org/es/`.

A host is compared by its labels in reverse, so that a rule's host and all its
subdomains form one interval of keys (`org.example.` up to `org.example/`), and
intervals are either nested or apart. A sweep over the sorted interval ends
keeps the stack of rules that are active from each end on. Pages and interval
ends are then sorted together, and each page takes the stack of the last end
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.batches import read_table

#: (verdict, host and path) of each rule of the web page report.
PAGE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host and the path of an address that holds `://`.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def active_rules(spark: SparkSession, rules: tuple[tuple[str, str], ...]) -> DataFrame:
    """Rows (key, active): from each interval end on, the rules whose interval is open."""
    listed = F.array(
        *(
            F.struct(
                host_key(F.translate(F.lit(rule.partition("/")[0]), UPPER, LOWER)).alias("key"),
                F.lit("/" + rule.partition("/")[2]).alias("path"),
                F.lit(rule).alias("rule"),
                F.lit(verdict).alias("verdict"),
            )
            for verdict, rule in rules
        )
    )
    # The slash is the character after the dot: the first key that is no longer below the rule's.
    after = lambda rule: F.concat(F.expr("substr(rule.key, 1, length(rule.key) - 1)"), F.lit("/"))
    ends = (
        spark.range(1)
        .select(F.explode(listed).alias("rule"))
        .select(F.explode(F.array(
            F.struct(F.col("rule.key").alias("key"), F.lit(1).alias("opens"), F.col("rule").alias("rule")),
            F.struct(after("rule").alias("key"), F.lit(0).alias("opens"), F.col("rule").alias("rule")),
        )).alias("end"))
        .agg(F.sort_array(F.collect_list("end")).alias("ends"))
    )
    empty = F.filter(listed, lambda rule: F.lit(False))
    start = F.struct(empty.alias("stack"), F.array().cast("array<struct<key:string,active:array<struct<key:string,path:string,rule:string,verdict:string>>>>").alias("seen"))

    def sweep(state: Column, end: Column) -> Column:
        stack = F.when(end["opens"] == 1, F.concat(state["stack"], F.array(end["rule"]))).otherwise(
            F.filter(state["stack"], lambda rule: rule["rule"] != end["rule"]["rule"])
        )
        return F.struct(
            stack.alias("stack"),
            F.concat(state["seen"], F.array(F.struct(end["key"].alias("key"), stack.alias("active")))).alias("seen"),
        )

    # Of several ends at one key, the last holds what is active from there on.
    return (
        ends.select(F.posexplode(F.aggregate("ends", start, sweep)["seen"]).alias("place", "seen"))
        .groupBy("seen.key")
        .agg(F.max_by("seen.active", "place").alias("active"))
    )


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...], default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Per page row: its key, host, path, the longest rule that fits (or null) and the verdict.

    A rule fits its host and all subdomains if the path starts with the rule's
    path. Of rules of equal length the alphabetically last wins, and of one
    rule given with two verdicts, `block`. Pages that no rule fits get the
    default verdict; so do a null address and one without `://`, whose host and
    path are empty. Repeated rows are judged one by one, and only the named
    columns are read. The rules, being an argument, are few: every lane of the
    sort gets its own copy of them, and pages are dealt to the lanes by hash, so
    a host that holds most pages is sorted by many tasks.
    """
    spark = pages.sparkSession
    lanes = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    address = F.coalesce(F.col(url), F.lit(""))
    sites = pages.select(
        F.col(key).alias("id"),
        F.translate(F.regexp_extract(address, ADDRESS, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(address, ADDRESS, 2).alias("path"),
        F.pmod(F.xxhash64(key, url), F.lit(lanes)).alias("lane"),
    ).withColumns({"key": host_key(F.col("host")), "is_page": F.lit(1)})
    stacks = active_rules(spark, rules).select(
        "key", "active", F.lit(0).alias("is_page"), F.explode(F.expr(f"sequence(0L, {lanes - 1}L)")).alias("lane")
    )
    so_far = Window.partitionBy("lane").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.filter("active", lambda rule: F.startswith("path", rule["path"]))
    best = F.array_max(F.transform(fitting, lambda rule: F.struct(F.length(rule["rule"]), rule["rule"], rule["verdict"])))
    return (
        sites.unionByName(stacks, allowMissingColumns=True)
        .withColumn("active", F.last("active", ignorenulls=True).over(so_far))
        .where("is_page = 1")
        .withColumn("best", best)
        .select(
            F.col("id").alias(key),
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every web page."""
    return judge_urls(read_table(spark, folder, "pages"), PAGE_RULES)
