"""State of training runs whose step records arrive late, repeated and out of order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor

#: Step numbers that share one state, so that a long run is spread over many tasks and no state grows with it.
STEPS_PER_STATE = 4096
STEP_FIELDS = ["step", "attempt", "ts", "n_samples"]
STATE = "n_rows long, n_late long, " + ", ".join(f"{c} array<long>" for c in STEP_FIELDS)
PROGRESS = "run_id long, block long, n_rows long, n_late long, n_steps long, last_step long, last_ts long, n_samples long"


class RunProgress(StatefulProcessor):
    """Keeps the highest attempt of each step of one run and block, and reports their sums after each batch.

    Takes ``run_id``, ``block``, ``step``, ``attempt``, ``ts`` (microseconds),
    ``n_samples`` and ``late`` (0 or 1).  A row that is equal in step and attempt to one
    seen before is a copy: it is counted as received and changes nothing else.
    """

    def init(self, handle) -> None:
        self.state = handle.getValueState("steps", STATE)

    def handleInputRows(self, key, rows, timerValues):
        n_rows, n_late, *fields = self.state.get() or (0, 0, [], [], [], [])
        kept = np.array(fields, dtype=np.int64)
        for frame in rows:
            n_rows += len(frame)
            n_late += int(frame["late"].sum())
            both = np.concatenate([kept, frame[STEP_FIELDS].to_numpy(dtype=np.int64).T], axis=1)
            both = both[:, np.lexsort((both[1], both[0]))]
            last = np.append(both[0, 1:] != both[0, :-1], True)  # the highest attempt of each step
            kept = both[:, last]
        self.state.update((n_rows, n_late, *kept.tolist()))
        step, _, ts, samples = kept
        run_id, block = key
        sums = [run_id, block, n_rows, n_late, len(step), step.max(), ts.max(), samples.sum()]
        yield pd.DataFrame([[int(x) for x in sums]], columns=[c.split()[0] for c in PROGRESS.split(", ")])

    def close(self) -> None:
        pass
