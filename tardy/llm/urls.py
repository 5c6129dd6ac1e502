"""URL allow and block rules applied by a sort-merge range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.store import without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STACK = "array<struct<key:string,rule:string,verdict:string>>"
BEST = "struct<length:int,labels:int,rule:string,verdict:string>"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower-case A-Z) and path of a URL; both empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               rules_per_block: int = 50_000) -> DataFrame:
    """Give each page the verdict of the longest rule that fits its URL.

    ``rules`` holds ``host, path, verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's path.  A key of reversed
    host labels and path turns a rule into an interval of sorted keys.  Pages
    and rules are sorted together; a rule brings along the stack of rules still
    open at its key, the sweep carries the latest stack to each page, and the
    topmost rule that is still open there fits.  Rules whose hosts have equally
    many labels share one sweep, in which the page's key keeps as many labels.

    Adds ``host``, ``path``, ``rule`` (host and path, null without a fit) and
    ``verdict``, replacing columns of those names; all rows and other columns
    stay.  Null URLs get the default.  Of equal rules ``block`` counts, at equal
    length the longer host; rules without a host are ignored.
    """
    pages = without(pages, "host", "path", "rule", "verdict")
    host, path = url_parts(F.col(url))
    rows = pages.select(F.struct(*pages.columns).alias("row"), host.alias("host"),
                        path.alias("path"), F.lit(None).cast(BEST).alias("best"))
    rules = _keyed_rules(rules)
    for labels, count in sorted(rules.groupBy("labels").count().collect()):
        stacks = _open_rules(rules.where(F.col("labels") == labels))
        rows = _sweep(rows, stacks, labels, -(-count // rules_per_block))
    return rows.select("row.*", "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _reversed(host: Column, labels: Column | int) -> Column:
    return F.array_join(F.slice(F.reverse(F.split(host, r"\.")), 1, labels), ".")


def _keyed_rules(rules: DataFrame) -> DataFrame:
    host = F.translate(F.col("host"), UPPER, LOWER)
    labels, path = F.size(F.split(host, r"\.")), F.coalesce("path", F.lit(""))
    return rules.where("host is not null").groupBy(
        labels.alias("labels"), F.concat(_reversed(host, labels), F.lit("#"), path).alias("key"),
        F.concat(host, path).alias("rule")).agg(F.max("verdict").alias("verdict"))


def _open_rules(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules open there, itself on top.

    A rule meets at most as many others as its key has characters.
    """
    starts = rules.select("key", F.explode(F.sequence(
        F.instr("key", "#"), F.length("key"))).alias("n")).select(
        F.col("key").alias("at"), F.expr("substring(key, 1, n)").alias("key"))
    stack = F.array_sort(F.collect_list(F.struct("key", "rule", "verdict")))
    return starts.join(rules, "key").groupBy("at").agg(stack.alias("stack"))


def _sweep(rows: DataFrame, stacks: DataFrame, labels: int, blocks: int) -> DataFrame:
    enough = F.size(F.split("host", r"\.")) >= labels
    key = F.when(enough, F.concat(_reversed(F.col("host"), labels), F.lit("#"), "path"))
    rows = rows.withColumn("key", key)

    # Blocks of neighbouring rules; a page belongs to the block its key falls in.
    cuts = [] if blocks < 2 else sorted(r[1] for r in stacks.repartitionByRange(blocks, "at").groupBy(
        F.spark_partition_id()).agg(F.min("at")).collect())[1:]

    def block(key: str) -> Column:
        at = F.coalesce(key, F.lit(""))
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= at)) if cuts else F.lit(0)

    # A block's pages are dealt over parts in proportion to their number, whatever
    # hosts they have; each part gets the block's rules.
    rows = rows.withColumn("block", block("key"))
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = dict(rows.groupBy("block").count().collect()) if cuts else {0: 1}
    shares = [max(1, parts * counts.get(b, 0) // sum(counts.values()))
              for b in range(len(cuts) + 1)]
    share = F.get(F.array(*map(F.lit, shares)), F.col("block"))

    pages = rows.withColumn("part", F.pmod(F.monotonically_increasing_id(), share)).withColumn(
        "stack", F.lit(None).cast(STACK))
    opened = stacks.withColumn("block", block("at")).select(
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("row", "host", "path", "best")],
        F.col("at").alias("key"), "block",
        F.explode(F.sequence(F.lit(0).cast("long"), share.cast("long") - 1)).alias("part"), "stack")
    sweep = Window.partitionBy("block", "part").orderBy("key", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    still_open = F.filter("open", lambda r: F.startswith(F.col("key"), r["key"]))
    top = F.get(still_open, F.size(still_open) - 1)
    found = F.when(top.isNotNull(), F.struct(
        F.length(top["rule"]).alias("length"), F.lit(labels).alias("labels"),
        top["rule"].alias("rule"), top["verdict"].alias("verdict")))
    return (pages.unionByName(opened)
            .withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
            .where("row is not null")
            .select("row", "host", "path", F.greatest("best", found.cast(BEST)).alias("best")))
