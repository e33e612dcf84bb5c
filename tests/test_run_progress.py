"""A run table kept by a stream, against the same sums in plain Python."""

import random
from datetime import datetime, timedelta, timezone

from table_rows import rows_of
from seqprep.streaming import jobs

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
COLUMNS = "run_id long, step long, epoch int, attempt int, ts timestamp, loss double, lr double, n_samples int, n_tokens long, logged_at timestamp"


def progress(rows) -> list:
    runs = []
    for run in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == run]
        best = {r[1]: r for r in sorted(mine, key=lambda r: r[3])}.values()
        late = sum((r[9] - r[4]).total_seconds() > 3600 for r in mine)
        last = max(r[4] for r in best).replace(tzinfo=None)
        runs.append((run, len(mine), late, len(best), max(r[1] for r in best), last, sum(r[7] for r in best)))
    return runs


def test_run_table_after_every_restart(spark, tmp_path):
    rnd = random.Random(3)
    rows = []
    for run, steps in ((1, range(4090, 4102)), (2, range(5)), (3, [9000])):  # run 1 crosses from one state to the next
        for step in steps:
            for attempt in range(rnd.randint(1, 3)):
                # a later attempt can have an earlier time, so the greatest time may go away again
                ts = START + timedelta(seconds=rnd.randint(0, 5000))
                rows.append((run, step, 0, attempt, ts, None, None, rnd.randint(1, 16), 5, ts + timedelta(seconds=rnd.choice([1, 3600, 3601]))))
    rows += rnd.choices(rows, k=9)  # copies
    rnd.shuffle(rows)
    third = len(rows) // 3
    arrived = []
    for n in range(3):
        part = rows[n * third:(n + 1) * third if n < 2 else None]
        arrived += part
        spark.createDataFrame(part, COLUMNS).repartition(2).write.parquet(f"{tmp_path}/source/wave-{n}")
        for _ in range(2):  # the second start finds nothing new
            jobs.run_summary_stream(spark, f"{tmp_path}/source/*", f"{tmp_path}/out", files_per_trigger=1)
        assert rows_of(jobs.run_summary_view(spark, f"{tmp_path}/out")) == sorted(progress(arrived), key=repr)
