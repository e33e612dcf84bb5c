"""Jobs over the prediction rows an outside scorer returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.operators import metrics as M
from seqprep.plans.step_jobs import losses_per_epoch
from seqprep.operators.steps import ingest_steps
from seqprep.session import job_dir
from seqprep.sources.tables import read_table
from seqprep.sources.vocab import read_vocab

TOLERANCE = 1e-6
CALIBRATION_BINS = 10
POSITION_BUCKET = 256


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction rows with exact repeats counted once."""
    return read_table(spark, tables_dir, "token_predictions").dropDuplicates(M.PREDICTION_KEY)


def _originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predictions(spark, tables_dir).where(F.col("model_copy") == "original")


def evaluate_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked-token loss, perplexity and accuracy per checkpoint and model copy."""
    return M.mlm_metrics(_predictions(spark, tables_dir), ("run_id", "ckpt_epoch", "model_copy"))


def reload_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-by-position agreement of a reloaded model with the original."""
    p = _predictions(spark, tables_dir)
    pairs = p.where(F.col("model_copy") == "reloaded").select("run_id", "ckpt_epoch").distinct()
    # one row per checkpoint: bounded by the number of checkpoints
    p = p.join(F.broadcast(pairs), ["run_id", "ckpt_epoch"], "left_semi")
    keys = ["run_id", "ckpt_epoch", *M.POSITION_KEY]
    a = p.where(F.col("model_copy") == "original")
    b = p.where(F.col("model_copy") == "reloaded")
    return M.compare_predictions(a, b, keys, TOLERANCE)


def ingest_prediction_rows(predictions: DataFrame, vocab_size: int) -> DataFrame:
    """Distinct prediction rows with the first reason to quarantine them, else NULL."""
    d = predictions.dropDuplicates(M.PREDICTION_KEY)
    lp, ids, lps = F.col("label_logprob"), F.col("top_ids"), F.col("top_logprobs")
    bad_lp = lp.isNull() | F.isnan(lp) | (lp > 0)
    n = F.size(ids)
    bad_top = (
        ids.isNull() | lps.isNull() | (n != F.size(lps)) | (n == 0) | (n > 5)
        | F.exists(ids, lambda x: x.isNull() | (x < 0) | (x >= vocab_size))
        | (F.size(F.array_distinct(ids)) != n)
        | F.exists(lps, lambda x: x.isNull() | F.isnan(x) | (x > 0))
        | F.exists(F.sequence(F.lit(1), F.greatest(F.size(lps) - 1, F.lit(1))), lambda i: (F.size(lps) > 1) & (F.get(lps, i) > F.get(lps, i - 1)))
    )
    bad_label = (F.col("label") < 0) | (F.col("label") >= vocab_size)
    reason = F.when(bad_lp, F.lit("bad_logprob")).when(bad_top, F.lit("bad_top")).when(bad_label, F.lit("bad_label"))
    cols = [c for c in predictions.columns if c != "scored_at"]
    return d.select(*cols, reason.alias("reason"))


def ingest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean prediction table plus quarantine, written and read back.

    Good rows are written partitioned by run_id and ckpt_epoch, flagged rows
    with their reason to a quarantine table; the result is both, read back.
    """
    v = read_vocab(spark, tables_dir)
    rows = ingest_prediction_rows(read_table(spark, tables_dir, "token_predictions"), v.vocab_size)
    out = job_dir(spark, "ingest_predictions")
    good, bad = f"{out}/predictions", f"{out}/quarantine"
    rows.where(F.col("reason").isNull()).drop("reason").write.partitionBy("run_id", "ckpt_epoch").parquet(good)
    rows.where(F.col("reason").isNotNull()).write.parquet(bad)
    cols = rows.columns
    g = spark.read.parquet(good).withColumn("reason", F.lit(None).cast("string"))
    g = g.select([F.col(c).cast(rows.schema[c].dataType).alias(c) for c in cols])
    return g.unionByName(spark.read.parquet(bad).select(cols))


def per_token_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and loss per true token over the original models' predictions."""
    g = _originals(spark, tables_dir).groupBy("label").agg(*M.quality_aggs())
    names = read_table(spark, tables_dir, "token_dictionary")
    # the dictionary holds one row per vocabulary id: a bounded broadcast
    names = F.broadcast(names.select(F.col("token_id").alias("label"), "token"))
    return g.join(names, "label", "left").select("label", "token", "n", "top1_accuracy", "top5_accuracy", "mean_nll")


def metrics_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction quality by rank-position bucket of 256 and checkpoint."""
    p = _originals(spark, tables_dir).withColumn("bucket", F.expr(f"cast(pos div {POSITION_BUCKET} as int)"))
    return p.groupBy("ckpt_epoch", "bucket").agg(*M.quality_aggs())


def checkpoint_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy at epoch 5 and 10 over the positions both scored."""
    p = _originals(spark, tables_dir).where(M.valid(F.col("label_logprob")))
    keys = ["run_id", *M.POSITION_KEY]

    def side(e: int) -> DataFrame:
        return p.where(F.col("ckpt_epoch") == e).select(
            *keys, (-F.col("label_logprob")).alias(f"nll_{e}"), M.top1_hit(F.col("top_ids"), F.col("label")).cast("double").alias(f"hit_{e}")
        )

    j = side(5).join(side(10), keys)
    g = j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.avg("nll_5").alias("loss_5"),
        F.avg("nll_10").alias("loss_10"),
        F.avg("hit_5").alias("acc_5"),
        F.avg("hit_10").alias("acc_10"),
    )
    return g.select("run_id", "n_common", "loss_5", "loss_10", (F.col("loss_10") - F.col("loss_5")).alias("delta"), "acc_5", "acc_10")


def prediction_label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do scored positions exist in the current corpus, and do their labels match it?"""
    from seqprep.operators.cells import latest_cells

    keys = ["cell_id", "mask_epoch", "pos", "label"]
    p = read_table(spark, tables_dir, "token_predictions").select(*keys).distinct()
    cur = latest_cells(read_table(spark, tables_dir, "cell_corpus")).select("cell_id", "input_ids", F.lit(True).alias("has_cell"))
    j = p.join(cur, "cell_id", "left")
    corpus_id = F.get(F.col("input_ids"), F.col("pos"))
    status = (
        F.when(F.col("has_cell").isNull(), F.lit("no_cell"))
        .when(F.col("input_ids").isNull() | (F.size("input_ids") <= F.col("pos")) | corpus_id.isNull(), F.lit("no_position"))
        .when(corpus_id != F.col("label"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select(*keys, F.when(F.col("pos") >= 0, corpus_id).alias("corpus_id"), status.alias("status"))


def top1_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-1 confidence against top-1 accuracy in ten bins."""
    p = _predictions(spark, tables_dir)
    first = F.get(F.col("top_logprobs"), 0)
    p = p.where(M.valid(first)).withColumn("conf", F.exp(first))
    p = p.withColumn("bin", F.least(F.lit(CALIBRATION_BINS - 1), F.floor(F.col("conf") * CALIBRATION_BINS)).cast("int"))
    g = p.groupBy("run_id", "ckpt_epoch", "model_copy", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("conf").alias("mean_conf"),
        F.avg(M.top1_hit(F.col("top_ids"), F.col("label")).cast("double")).alias("accuracy"),
    )
    return g.withColumn("gap", F.col("accuracy") - F.col("mean_conf"))


def metrics_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out prediction quality per source study of the scored cells."""
    raw = read_table(spark, tables_dir, "cell_corpus")
    study = raw.groupBy("cell_id").agg(F.max_by("study_id", "delivered_at").alias("study_id"))
    p = _originals(spark, tables_dir).join(study, "cell_id")
    per_cell = p.groupBy("ckpt_epoch", "study_id", "cell_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(M.top1_hit(F.col("top_ids"), F.col("label")).cast("long")).alias("h1"),
        F.sum(M.topk_hit(F.col("top_ids"), F.col("label")).cast("long")).alias("h5"),
        F.sum(F.when(M.valid(F.col("label_logprob")), -F.col("label_logprob"))).alias("nll"),
        F.count_if(M.valid(F.col("label_logprob"))).alias("n_ok"),
    )
    g = per_cell.groupBy("ckpt_epoch", "study_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n").alias("n"),
        F.sum("h1").alias("h1"),
        F.sum("h5").alias("h5"),
        F.sum("nll").alias("nll"),
        F.sum("n_ok").alias("n_ok"),
    )
    return g.select(
        "ckpt_epoch", "study_id", "n_cells", "n",
        (F.col("h1") / F.col("n")).alias("top1_accuracy"),
        (F.col("h5") / F.col("n")).alias("top5_accuracy"),
        F.when(F.col("n_ok") > 0, F.col("nll") / F.col("n_ok")).alias("mean_nll"),
    )


def train_eval_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out masked loss of each checkpoint against the training loss of the epoch it ends."""
    ev = evaluate_checkpoints(spark, tables_dir).where(F.col("model_copy") == "original")
    train = losses_per_epoch(ingest_steps(read_table(spark, tables_dir, "step_log")))
    train = train.select("run_id", (F.col("epoch") + 1).alias("ckpt_epoch"), F.col("mean_loss").alias("train_loss"))
    j = ev.select("run_id", "ckpt_epoch", F.col("loss").alias("eval_loss")).join(train, ["run_id", "ckpt_epoch"], "left")
    return j.select("run_id", "ckpt_epoch", "eval_loss", "train_loss", (F.col("eval_loss") - F.col("train_loss")).alias("gap"))
