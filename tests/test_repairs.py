"""Damaged Arrow files, empty splits, unknown runs, shard order and the scorer's memory."""

import io
from datetime import datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pytest
from seqprep.operators.steps import speed_monitor
from seqprep.plans.shard_checks import check_shard_order, written_shards_check
from seqprep.plans.training_jobs import RunSettings, prepare_batches, run_shard_rows
from seqprep.sources import arrow_ipc
from seqprep.sources.arrow_ipc import ArrowCorpusError, _batch_layout, scan_arrow_corpus
from seqprep.sources.shards import ShardError, scan_shards, write_shards


def corpus_file(path, framing):
    schema = pa.schema([("input_ids", pa.list_(pa.int16())), ("length", pa.int32())])
    with pa.OSFile(str(path), "wb") as sink, (pa.ipc.new_stream if framing == "stream" else pa.ipc.new_file)(sink, schema) as w:
        for i in range(50):
            w.write_batch(pa.record_batch([pa.array([[i, 2]] * 10, pa.list_(pa.int16())), pa.array([2] * 10, pa.int32())], schema=schema))


@pytest.mark.parametrize("framing", ["stream", "file"])
def test_cut_off_corpus_file_is_an_error(spark, tmp_path, framing):
    whole = tmp_path / "data" / "dataset.arrow"
    whole.parent.mkdir()
    corpus_file(whole, framing)
    for name in ("dataset_info.json", "state.json"):
        (whole.parent / name).write_text("{}")
    for root in (str(whole.parent), f"file://{whole.parent}"):
        assert scan_arrow_corpus(spark, root).count() == 500
    data, cut = whole.read_bytes(), tmp_path / "cut.arrow"
    ends = {loc for loc, _ in _batch_layout(str(whole))[1]} if framing == "stream" else set()
    for n in {len(data) * 6 // 10, len(data) - 1, len(data) - 8, max(ends, default=100)}:
        cut.write_bytes(data[:n])
        with pytest.raises(ArrowCorpusError, match="cut.arrow"):
            _batch_layout(str(cut))


@pytest.mark.parametrize("framing", ["stream", "file"])
def test_planning_reads_headers_only(tmp_path, monkeypatch, framing):
    path, schema = tmp_path / "large.arrow", pa.schema([("input_ids", pa.list_(pa.int16())), ("length", pa.int32())])
    with pa.OSFile(str(path), "wb") as sink, (pa.ipc.new_stream if framing == "stream" else pa.ipc.new_file)(sink, schema) as w:
        for n in (40, 7, 0, 40):
            w.write_batch(pa.record_batch([pa.array([[2] * 2048] * n, pa.list_(pa.int16())), pa.array([2048] * n, pa.int32())], schema=schema))
    read = []

    class Counted(io.FileIO):
        def read(self, n=-1):
            data = super().read(n)
            read.append(len(data))
            return data

    monkeypatch.setattr(arrow_ipc, "_open", Counted)
    assert [n for _, n in _batch_layout(str(path))[1]] == [40, 7, 0, 40]
    assert sum(read) < path.stat().st_size / 100


def test_split_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, [2, 3], 2, "test", 0), (2, [4], 1, "test", 1)], "sample_id long, input_ids array<int>, length int, split string, ord long")
    write_shards(rows, f"{tmp_path}/s", rows_per_shard=1)
    assert scan_shards(spark, f"{tmp_path}/s", "train").collect() == []
    with pytest.raises(ShardError):
        scan_shards(spark, f"{tmp_path}/s", "other")
    assert all(r.follows_on and r.manifest_matches and r.n_missing == r.n_repeated == 0 for r in written_shards_check(spark, f"{tmp_path}/s").collect())


def test_run_settings_limit_what_is_read_and_prepared(spark, tmp_path):
    rows = [(i, [2 + i % 5, 3], 2, split, i) for split in ("train", "test") for i in range(40)]
    write_shards(spark.createDataFrame(rows, "sample_id long, input_ids array<int>, length int, split string, ord long"), f"{tmp_path}/s", rows_per_shard=4)
    run = RunSettings(batch_size=3, world_size=2, microbatch_size=None, train_batches=2, eval_batches=1, epochs=4, eval_every=2, mask_prob="0.5", seed=1)
    read = run_shard_rows(spark, f"{tmp_path}/s", run, rows_per_shard=4)
    assert {s: sorted(r.ord for r in read.collect() if r.split == s) for s in ("train", "test")} == {"train": [*range(12)], "test": [*range(6)]}
    vocab = SimpleNamespace(vocab_size=8, pad_id=0, mask_id=1)
    got = prepare_batches(read, vocab, 1, run).collect()
    want = {("train", e, i) for e in (1, 2, 3) for i in range(12)} | {("test", e, i) for e in (1, 3) for i in range(6)}
    assert len(got) == len(want) and {(r.split, r.epoch, r.ord) for r in got} == want
    assert all((r.rank, r.step, r.slot) == (r.ord % 2, r.ord // 6, r.ord // 2 % 3) for r in got)


def test_shard_order(spark):
    rows = [(1, "train", 0, o, 5) for o in (0, 1, 1, 3)] + [(1, "train", 2, 4, 7), (1, "test", 1, 2, 1)]
    manifest = [(1, "train", 0, 4, 20, 0, 3), (1, "train", 0, 4, 20, 0, 3), (1, "train", 1, 1, 1, 1, 1), (1, "train", 2, 1, None, 4, 4)]
    got = check_shard_order(spark.createDataFrame(rows, "set_id long, split string, shard_id int, ord long, length int"),
                            spark.createDataFrame(manifest, "set_id long, split string, shard_id int, n_samples long, n_tokens long, min_ord long, max_ord long"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        ("test", 1, 1, 0, 0, False, False), ("train", 0, 4, 1, 1, True, True), ("train", 1, 0, 0, 0, None, False), ("train", 2, 1, 0, 0, True, False)]


def test_unknown_run_has_no_time_left(spark):
    start = datetime(2026, 1, 5)
    steps = spark.createDataFrame([(7, s, 0, start + timedelta(seconds=s), 8) for s in range(3)], "run_id long, step long, epoch int, ts timestamp, n_samples int")
    runs = spark.createDataFrame([(1, 2)], "run_id long, max_epochs int")
    assert {r.eta_sec for r in speed_monitor(steps, runs).collect()} == {None}
