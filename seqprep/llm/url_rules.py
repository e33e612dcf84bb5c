"""Allow and block rules for urls, by host and path.

A rule holds for its host, all subdomains, and all paths that start with its
own.  Each url is expanded into those of its host suffixes and path prefixes
that are cut like some rule.  They are matched with the rules by the first 32
bits of a SHA-256 digest and confirmed by all of it.  The longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.llm.batches import free_name

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: A rule takes about 200 bytes; with more rules than this they are shuffled, not sent to every task.
BROADCAST_RULES = 100_000
#: Then a common expression, such as a large site's host, is dealt to this many tasks.
SALTS = 32
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in small letters, and path; both are empty for null and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, URL, 1)), F.regexp_extract(url, URL, 2)


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def _rule_table(rules: DataFrame) -> DataFrame:
    """Each rule once: how it is cut, its digest and its rank.  Of equal rules, one that blocks wins."""
    rules = rules.select(_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.where("host <> ''").where(~F.col("host").rlike("[/?#]"))
    rules = rules.groupBy("host", "path").agg(F.max((F.col("verdict") == "block").cast("long")).alias("blocks"))
    slashes, tail = _count(F.col("path"), "/"), F.length(F.substring_index("path", "/", -1))
    cut = F.struct((_count(F.col("host"), ".") + 1).alias("labels"), slashes.alias("slashes"), tail.alias("tail"))
    n_host, n_path = F.length("host").cast("long"), F.length("path")
    rank = F.shiftleft(n_host + n_path, 32) + F.shiftleft(n_host, 1) + F.col("blocks")
    digest = _digest(F.col("host"), F.col("path"))
    return rules.select(cut.alias("cut"), F.substring(digest, 1, 8).alias("short"), digest.alias("rule_digest"), rank.alias("rank"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url",
               broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """Add ``judged``, a struct of host, path, rule and verdict, to each row.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  Of the rules
    that fit a url the longest wins (host and path together, then the longer
    host); ``rule`` shows it as one string.  Where none fits, or the url has no
    host, ``rule`` is null and the verdict is ``default``.  Rules without a host
    fit nothing.  Repeated rows are judged each.  All columns of ``pages`` are
    shuffled once, so leave out large ones.
    """
    table = _rule_table(rules)
    # one entry per way to cut a url: few labels times few slashes, however many rules there are
    cuts = [r.cut for r in table.select("cut").distinct().collect()] or [(1, 1, 0)]
    table = table.drop("cut")
    columns = [f"page{i}" for i in range(len(pages.columns))]
    host_of, path_of = url_parts(F.col(columns[pages.columns.index(url)]))
    rows = pages.toDF(*columns).select("*", F.monotonically_increasing_id().alias("row"), host_of.alias("host"), path_of.alias("path"))

    labels, slashes = _count(F.col("host"), ".") + 1, _count(F.col("path"), "/")
    every = F.array(*[F.struct(*[F.lit(n).alias(name) for n, name in zip(c, ("labels", "slashes", "tail"))]) for c in cuts])
    fitting = F.filter(every, lambda c: (F.col("host") != "") & (c["labels"] <= labels) & (c["slashes"] <= slashes))
    rows = rows.select("*", F.explode_outer(fitting).alias("cut"))
    suffix = F.expr("substring_index(host, '.', -cut.labels)")
    folder = F.expr("if(cut.slashes = 0, '', concat(substring_index(path, '/', cut.slashes), '/'))")
    prefix = F.left(F.col("path"), F.length(folder) + F.col("cut.tail"))
    rows = rows.select(*columns, "row", _digest(suffix, prefix).alias("digest"))

    near = F.substring("digest", 1, 8) == F.col("short")
    if table.count() <= broadcast_rules:
        found = rows.join(F.broadcast(table), near, "left")
    else:
        table = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        found = rows.join(table, near & (F.pmod("row", F.lit(SALTS)) == F.col("salt")), "left")
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("rank"))
    found = found.groupBy(*columns, "row").agg(F.max(confirmed).alias("best"))

    best = F.col("best")
    n_all, n_host = F.shiftright(best, 32).cast("int"), (F.shiftright(best, 1) % (1 << 31)).cast("int")
    rule = F.concat(F.right(host_of, n_host), F.left(path_of, n_all - n_host))
    verdict = F.when(best.isNull(), default).when(best % 2 == 1, "block").otherwise("allow")
    judged = F.struct(host_of.alias("host"), path_of.alias("path"), rule.alias("rule"), verdict.alias("verdict"))
    return found.select(*[F.col(c).alias(name) for c, name in zip(columns, pages.columns)], judged.alias(free_name(pages.columns, "judged")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    return judged.select("page_id", "judged.*")
