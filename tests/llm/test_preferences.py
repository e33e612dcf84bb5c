"""Preference formatting against plain Python.  All chat turns are made up for the tests."""

import random

from seqprep.llm.preferences import format_preferences


def render(turns):
    return "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns)


def test_prompt_and_completions(spark):
    rng = random.Random(8)
    rows, want = [], {}
    for pair in [*range(40), None]:
        sides = {}
        shared = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", None, ""])) for _ in range(rng.randrange(4))]
        for side in ("chosen", "rejected"):
            own = shared + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "hi"])) for _ in range(rng.randrange(3))]
            rows += [(pair, side, i if i else None, r, t, 0) for i, (r, t) in enumerate(own)]
            sides[side] = [(r or "", t or "") for r, t in own]
        if sides["chosen"] or sides["rejected"]:
            want[pair] = sides
    rows += rows[:30] + [(1, "other", 1, "user", "x", 0), (1, None, 1, "user", "x", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string, prompt int")
    got = format_preferences(turns).collect()
    assert len(got) == len(want)
    for r in got:
        chosen, rejected = want[r.pair_id]["chosen"], want[r.pair_id]["rejected"]
        n = 0
        while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
            n += 1
        assert (r.prompt_turns, r.prompt) == (n, render(chosen[:n]))
        for pieces, side in ((r.chosen, chosen), (r.rejected, rejected)):
            assert "".join(p.text for p in pieces) == render(side[n:])
            assert [p.text for p in pieces if p.train] == [t + "<|im_end|>\n" for role, t in side[n:] if role == "assistant"]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "pair_id long, side string, turn long, role string, text string")
    assert format_preferences(turns).collect() == []
