"""Quality rules, and robust outliers among documents of one language and source.

Every document gets a few counts.  Clear failures go by rule.  For the others,
the counts become a vector of ratios.  Each language and source gets the mean
and covariance of its most central three quarters (minimum covariance
determinant, found by repeated concentration steps), so junk can't widen its
own limits.  Small groups lean on their language's.  Documents far from the
centre by Mahalanobis distance go.

Everything is DataFrame expressions; the repeated steps read a narrow table of
vectors, not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.session import job_dir

SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of a group that counts as central.
CENTRAL = 0.75
STEPS = 4
#: Documents that a language weighs against those of one of its sources, and all languages against one.
PRIOR = 100
#: Tables of up to this many groups, of some 200 bytes each, are broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_GROUPS = 100_000
#: Standard deviation added to each ratio: a difference of this size is never remarkable.
SLACK = 0.03
#: Mahalanobis distance beyond which a document is an outlier; wide, as ratios of short clean texts have long tails.
MAX_DISTANCE = 20.0


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the array."""
    def covered(found: Column) -> Column:
        ends = F.transform(found, lambda p, i: F.least(F.coalesce(F.get(found, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(ends, F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(windows, j)["h"] == x["h"], F.lit(False))
        found = F.filter(windows, lambda x, j: same(x, j + 1) | same(x, j - 1))
        return _let(F.sort_array(F.transform(found, lambda x: x["i"])), covered)

    def all_windows(hashes: Column) -> Column:
        window = lambda i: F.struct(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i"))
        return _let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), window)), repeated)

    return F.when(F.size(words) < 3, 0).otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), all_windows))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "lang", "source", text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = F.filter(F.split("text", SPACE + "+"), lambda w: w != "")
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeat_words(w).alias("n_repeat_words")))
    repeats = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    docs = docs.select("doc_id", "lang", "source", F.regexp_count("text", F.lit(SYMBOL)).alias("n_symbols"), repeats.alias("n_dup_lines"), counts.alias("counts"))
    docs = docs.select("doc_id", "lang", "source", *[F.col(c).cast("long").alias(c) for c in (
        "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words")])
    return docs.toDF("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_vector() -> list[Column]:
    """Ratios on scales where clean text varies evenly."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log(F.greatest("word_chars", F.lit(1)) / words), F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_repeat_words") / words), F.log1p("n_dup_lines") / 10]


def _by_group(rows: DataFrame, stats: dict[str, Column], counted: Column | None = None) -> DataFrame:
    """One row per group with its statistics over the counted rows, drawn towards its language's, and those towards all rows'.

    A group of n rows weighs n against ``PRIOR`` for its language.  So large
    groups have estimates of their own, small ones lean on their language, and
    there is no size at which the rule changes.
    """
    levels = rows.rollup("lang", "grp").agg(F.count_if(F.lit(True) if counted is None else counted).alias("n"), *[c.alias(name) for name, c in stats.items()])
    levels = levels.checkpoint()  # one row per group; also keeps each step's plan from holding all earlier ones
    part = lambda rows, prefix, *keys: rows.select(*keys, *[F.col(c).alias(prefix + c) for c in ("n", *stats)])
    groups = part(levels.where("grp is not null"), "own_", "lang", "grp")
    groups = groups.join(part(levels.where("grp is null and lang is not null"), "lang_", "lang"), "lang")
    groups = groups.join(F.broadcast(part(levels.where("lang is null"), "all_")))  # the second table has one row

    def towards(prefix: str, name: str, wider: Column) -> Column:
        n = F.col(f"{prefix}_n")
        return (n * F.coalesce(f"{prefix}_{name}", F.lit(0.0)) + PRIOR * wider) / (n + PRIOR)

    groups = groups.select("grp", *[towards("own", c, towards("lang", c, F.col(f"all_{c}"))).alias(c) for c in stats])
    return F.broadcast(groups) if levels.count() <= MAX_BROADCAST_GROUPS else groups


def _factored(shapes: DataFrame, n: int, slack: float) -> DataFrame:
    """Replace the covariances c<i>_<j> by their Cholesky factor l<i>_<j>."""
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    for i, j in pairs:
        rest = F.col(f"c{i}_{j}") + (slack ** 2 if i == j else 0)
        for k in range(j):
            rest = rest - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
        shapes = shapes.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(rest, F.lit(slack ** 2))) if i == j else rest / F.col(f"l{j}_{j}"))
    return shapes.drop(*[f"c{i}_{j}" for i, j in pairs])


def robust_distances(vectors: DataFrame, n: int, slack: float = SLACK) -> DataFrame:
    """Add ``distance`` to rows with a ``lang``, a group ``grp`` within it and coordinates x0 to x(n-1).

    Each group starts from its medians and typical deviations.  In every step
    the rows nearest to the centre give the next mean and covariance.
    """
    x = [F.col(f"x{i}") for i in range(n)]
    m = [F.col(f"m{i}") for i in range(n)]
    median = lambda c: F.percentile_approx(c, F.lit(0.5), F.lit(1000))

    def measured(shapes: DataFrame) -> DataFrame:
        rows = vectors.join(_factored(shapes, n, slack).checkpoint(), "grp")
        for i in range(n):  # forward substitution in the Cholesky factor
            rest = x[i] - m[i]
            for j in range(i):
                rest = rest - F.col(f"l{i}_{j}") * F.col(f"y{j}")
            rows = rows.withColumn(f"y{i}", rest / F.col(f"l{i}_{i}"))
        return rows.withColumn("d2", sum(F.col(f"y{i}") ** 2 for i in range(n))).select(*vectors.columns, "d2")

    centred = vectors.join(_by_group(vectors, {f"m{i}": median(x[i]) for i in range(n)}), "grp")
    spread = _by_group(centred, {f"s{i}": median(F.abs(x[i] - m[i])) for i in range(n)})
    scaled = sum(((x[i] - m[i]) / (F.col(f"s{i}") * 1.4826 + slack)) ** 2 for i in range(n))
    rows = centred.join(spread, "grp").select(*vectors.columns, scaled.alias("d2"))
    for _ in range(STEPS):
        rows = rows.join(_by_group(rows, {"limit": F.percentile_approx("d2", F.lit(CENTRAL), F.lit(1000))}), "grp")
        central = F.col("d2") <= F.col("limit") * (1 + 1e-9)  # a lone row is its own limit but for rounding
        means = {f"m{i}": F.avg(F.when(central, x[i])) for i in range(n)}
        spreads = {f"c{i}_{j}": F.covar_pop(F.when(central, x[i]), x[j]) for i in range(n) for j in range(i + 1)}
        rows = measured(_by_group(rows, means | spreads, central))
    # the central rows spread less than all rows do: scale to the median that normal vectors have
    normal = n * (1 - 2 / (9 * n)) ** 3
    scale = F.least(normal / F.greatest("typical", F.lit(1e-9)), F.lit(1.0))
    rows = rows.join(_by_group(rows, {"typical": median("d2")}), "grp")
    return rows.select(*vectors.columns, F.sqrt(F.col("d2") * scale).alias("distance"))


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The counts of every document, ``base_failed``, ``kept`` and ``distance``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; null languages
    and sources are groups like others, and repeated rows are judged alike.
    Texts of any length are counted whole.  Those that fail the rules have no distance.
    """
    spark = docs.sparkSession
    path = f"{job_dir(spark, 'quality')}/counts"
    text_counts(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    keys = [F.to_json(F.struct("lang")).alias("lang"), F.to_json(F.struct("lang", "source")).alias("grp")]
    vector = quality_vector()
    vectors = counts.where("not base_failed").select("row", *keys, *[v.alias(f"x{i}") for i, v in enumerate(vector)])
    distances = robust_distances(vectors, len(vector)).select("row", "distance")
    judged = counts.join(distances, "row", "left").drop("row", "lang", "source")
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)
    return judged.select(*[c for c in judged.columns if c != "distance"], kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
