"""A run's own settings, a saved dataset folder, and checkpoints against the count model."""

import json
import math
from types import SimpleNamespace

import pyarrow as pa
import pytest

from seqprep.operators.batching import assign_batches
from seqprep.plans.training_jobs import RunSettings, convert_dataset_folder
from seqprep.sources.shards import scan_shards

RUN = dict(batch_size=4, world_size=2, microbatch_size=None, max_epochs=3, eval_every=1, mask_prob=0.2)


def test_settings_of_a_run_without_limits():
    run = RunSettings.of_run(SimpleNamespace(**RUN, train_subset_batches=None, eval_subset_batches=-1))
    assert run.limits() == {"train": -1, "test": -1} and run.mask_prob == "0.2" and run.epochs == 3


def test_limit_of_one_split_leaves_the_other_whole(spark):
    plan = spark.createDataFrame([(s, i) for s in ("train", "test") for i in range(9)], "split string, ord long")
    for limits, want in (({"train": -1, "test": 2}, (9, 4)), ({"train": 3, "test": -1}, (6, 9)), ({"test": 1}, (9, 2))):
        kept = [r.split for r in assign_batches(plan, 2, 1, None, limits).collect()]
        assert (kept.count("train"), kept.count("test")) == want


def test_dataset_folder_keeps_every_row_in_the_listed_order(spark, tmp_path):
    data = {"b.arrow": [[1], None, [1]], "a.arrow": [[], [2, None]] * 10}
    for name, ids in data.items():
        batch = pa.record_batch([pa.array(ids, pa.list_(pa.int16())), pa.array([None] * len(ids), pa.int32())], ["input_ids", "length"])
        with pa.OSFile(str(tmp_path / name), "wb") as sink, pa.ipc.new_stream(sink, batch.schema) as w:
            w.write_batch(batch)
    (tmp_path / "state.json").write_text(json.dumps({"_data_files": [{"filename": n} for n in data]}))
    (tmp_path / "dataset_info.json").write_text("{}")
    out = f"{tmp_path}-shards"
    convert_dataset_folder(spark, f"file:{tmp_path}", out, rows_per_shard=8)
    got = {s: scan_shards(spark, out, s).collect() for s in ("train", "test")}
    assert {s: sorted(r.ord for r in rows) for s, rows in got.items()} == {"train": [*range(20)], "test": [*range(3)]}
    assert [r.input_ids for r in sorted(got["train"] + got["test"], key=lambda r: r.sample_id)] == data["b.arrow"] + data["a.arrow"]
    assert all(r.shard_id == r.ord // 8 for r in got["train"])
