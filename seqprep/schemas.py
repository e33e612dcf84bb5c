"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

CELL_CORPUS = T.StructType([
    T.StructField("cell_id", T.LongType(), False),
    T.StructField("input_ids", T.ArrayType(T.IntegerType(), True), True),
    T.StructField("length", T.IntegerType(), True),
    T.StructField("study_id", T.LongType(), False),
    T.StructField("tissue", T.StringType(), True),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("delivered_at", T.TimestampType(), False),
])

TOKEN_DICTIONARY = T.StructType([
    T.StructField("token", T.StringType(), False),
    T.StructField("token_id", T.IntegerType(), False),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("run_name", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("world_size", T.IntegerType(), False),
    T.StructField("batch_size", T.IntegerType(), False),
    T.StructField("microbatch_size", T.IntegerType(), True),
    T.StructField("mask_prob", T.DoubleType(), False),
    T.StructField("max_epochs", T.IntegerType(), False),
    T.StructField("eval_every", T.IntegerType(), False),
    T.StructField("train_subset_batches", T.IntegerType(), True),
    T.StructField("eval_subset_batches", T.IntegerType(), False),
    T.StructField("status", T.StringType(), False),
])

STEP_LOG = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("step", T.LongType(), False),
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("n_samples", T.IntegerType(), False),
    T.StructField("n_tokens", T.LongType(), False),
    T.StructField("loss", T.DoubleType(), True),
    T.StructField("lr", T.DoubleType(), True),
    T.StructField("logged_at", T.TimestampType(), False),
])

TOKEN_PREDICTIONS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("ckpt_epoch", T.IntegerType(), False),
    T.StructField("model_copy", T.StringType(), False),
    T.StructField("cell_id", T.LongType(), False),
    T.StructField("mask_epoch", T.IntegerType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("label", T.IntegerType(), False),
    T.StructField("label_logprob", T.DoubleType(), True),
    T.StructField("top_ids", T.ArrayType(T.IntegerType(), True), False),
    T.StructField("top_logprobs", T.ArrayType(T.DoubleType(), True), False),
    T.StructField("scored_at", T.TimestampType(), False),
])

CHECKPOINT_WEIGHTS = T.StructType([
    T.StructField("piece_id", T.LongType(), False),
    T.StructField("param", T.StringType(), False),
    T.StructField("row", T.IntegerType(), False),
    T.StructField("weights", T.ArrayType(T.FloatType(), True), False),
])

TABLES = {
    "cell_corpus": CELL_CORPUS,
    "token_dictionary": TOKEN_DICTIONARY,
    "training_runs": TRAINING_RUNS,
    "step_log": STEP_LOG,
    "token_predictions": TOKEN_PREDICTIONS,
    "checkpoint_weights": CHECKPOINT_WEIGHTS,
}

SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType(), False),
    T.StructField("input_ids", T.ArrayType(T.IntegerType(), True), True),
    T.StructField("length", T.IntegerType(), True),
])
