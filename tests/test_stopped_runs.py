"""Batches as a trainer receives them, whole or after a stop, and the speed of long runs."""

from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest

from seqprep.operators import masking
from seqprep.operators.steps import speed_monitor
from seqprep.plans.training_jobs import RunSettings, Stop, batches_after_stop, collated_batches, export_batches

VOCAB = SimpleNamespace(vocab_size=50, pad_id=0, mask_id=1)
RUN = RunSettings(batch_size=2, world_size=3, train_batches=4, eval_batches=1, epochs=4, eval_every=2, mask_prob="0.5")
SCHEMA = "sample_id long, input_ids array<int>, length int, split string, ord long"


@pytest.fixture(scope="module")
def shard_rows(spark):
    def row(i, split, order):
        ids = [2 + (i * 7 + j) % 48 for j in range(i % 5)]  # every fifth sample is empty
        return i, ids, len(ids), split, order

    rows = [row(i, "train", i) for i in range(23)] + [row(100 + i, "test", i) for i in range(9)]
    return spark.createDataFrame(rows, SCHEMA)


def masked_alone(shard_rows, epochs) -> dict:
    """Each sample's corrupted ids and labels per epoch, outside any batch."""
    found = {}
    for epoch in epochs:
        rows = masking.mask_tokens(shard_rows.selectExpr("*", f"{epoch} epoch"), 50, 0, 1, RUN.mask_prob, RUN.seed)
        found |= {(epoch, r.sample_id): (r.input_ids, r.labels) for r in rows.collect()}
    return found


def expected_batch(members: list, epoch: int, alone: dict):
    width = max(len(alone[epoch, i][0]) for i in members)
    fill = lambda values, pad: values + [pad] * (width - len(values))
    ids, labels = zip(*(alone[epoch, i] for i in members))
    return members, [fill(x, 0) for x in ids], [fill([1] * len(x), 0) for x in ids], [fill(x, -100) for x in labels]


def dealt(samples: list, devices: int, size: int) -> dict:
    batches: dict = {}
    for i, sample in enumerate(samples):
        batches.setdefault((i % devices, i // devices // size), []).append(sample)
    return batches


def contents(rows) -> dict:
    found = {(r.split, r.epoch, r.rank, r.step): (r.sample_ids, r.input_ids, r.attention_mask, r.labels) for r in rows}
    assert len(found) == len(rows) and all(r.n_samples == len(r.sample_ids) for r in rows)
    return found


def test_batches_hold_each_sample_masked_as_alone(spark, shard_rows):
    alone = masked_alone(shard_rows, range(4))
    rows = collated_batches(shard_rows, VOCAB, RUN).collect()
    want = {}
    for epoch in range(4):
        for split, samples in (("train", [*range(23)]), ("test", [*range(100, 106)])):
            if split == "train" or epoch % 2:
                want |= {(split, epoch, *k): expected_batch(m, epoch, alone) for k, m in dealt(samples, 3, 2).items()}
    assert contents(rows) == want
    assert {(r.epoch * (4 if r.split == "train" else 1) + r.step - r.global_step) for r in rows} == {0}


@pytest.mark.parametrize("stop", [Stop(1, 2), Stop(2, 0), Stop(3, 4)])
def test_stopped_run_goes_on_with_what_is_left(spark, shard_rows, tmp_path, stop):
    alone = masked_alone(shard_rows, range(4))
    path = f"{tmp_path}/batches"
    got = contents(export_batches(batches_after_stop(shard_rows, RUN, stop, 2), VOCAB, RUN, path).collect())
    want = {}
    for epoch in range(stop.epoch, 4):
        train = [*range(23)][stop.step * 6 if epoch == stop.epoch else 0:]
        for split, samples in (("train", train), ("test", [*range(100, 106)] if epoch % 2 else [])):
            want |= {(split, epoch, *k): expected_batch(m, epoch, alone) for k, m in dealt(samples, 2, 2).items()}
    assert got == want
    for file in tmp_path.glob("batches/rank=*/epoch=*/split=*/block=*"):
        (one,) = file.glob("*.parquet")
        steps = [r.step for r in spark.read.parquet(str(one)).collect()]
        assert steps == sorted(steps)


def test_speed_of_a_run_ordered_in_blocks(spark):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    numbers = [n for n in range(40) if n % 7 != 3]  # steps are missing
    times = {n: start + timedelta(seconds=n * n % 50 + n) for n in numbers}  # time stands still or runs back at some
    rows = [(run, n, 0 if n < 10 else 1, times[n], n % 5 + 1) for run in (1, 2) for n in numbers if run == 1 or n < 3]
    clean = spark.createDataFrame(rows, "run_id long, step long, epoch int, ts timestamp, n_samples int")
    runs = spark.createDataFrame([(1, 5)], "run_id long, max_epochs int")
    got = {(r.run_id, r.step): (r.samples_per_sec, r.total_steps, r.eta_sec) for r in speed_monitor(clean, runs, window=6, block=4).collect()}
    total = 5 * sum(n < 10 for n in numbers)
    for k, n in enumerate(numbers):
        seconds = (times[n] - times[numbers[k - 6]]).total_seconds() if k >= 6 else 0
        speed = sum(m % 5 + 1 for m in numbers[k - 5:k + 1]) / seconds if seconds > 0 else None
        left = max(0.0, (total - n - 1) * (times[n] - start).total_seconds() / k) if k else None
        assert got.pop((1, n)) == (pytest.approx(speed), total, pytest.approx(left))
    assert got == {(2, n): (None, None, None) for n in range(3)}
