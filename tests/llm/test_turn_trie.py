"""The conversation trie against a plain dictionary of prefixes."""

import hashlib
import random

import pytest

from seqprep.llm import turn_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain_trie(rows):
    members, ends = {}, {}
    for c, turns in rows:
        if c is None:
            continue
        turns = tuple((r or "", t or "") for r, t in (x or (None, None) for x in turns or []))
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    out = {}
    for node in members:
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in below}
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), sum(n[:-1] == node and n != node for n in members),
            sum(n not in inner or (n == () and len(members) == 1) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
    return out


def trie(df):
    rows = turn_trie.prefix_trie(df).collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("parts", [1, 7])
def test_nodes_match_plain_prefixes(spark, parts):
    """Made-up turns; many conversations share openings or are equal."""
    rng = random.Random(parts)
    turn = lambda: rng.choice([("user", "hi"), ("user", "é" * 5), ("assistant", "hi"), (None, None), ("", "x"), ("a", "b:"), ("ab", ":")])
    rows = [(i * 3 - 50, [turn() for _ in range(rng.randrange(5))]) for i in range(150)]
    rows += [(1000 + i, rows[4][1] + [("user", "same")]) for i in range(100)] + [(5000, None), (5001, [("user", "hi"), None]), (None, [("a", "b")])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(parts)
    assert trie(df) == plain_trie(rows)


def merged(rows, shard_size):
    """The same through shards of a few conversations, without Spark."""
    rows = sorted(rows)
    shards = [rows[i:i + shard_size] for i in range(0, len(rows), shard_size)]
    out = []
    for number, shard in enumerate(shards):
        sequences = []
        for path, conv_id, sizes in shard:
            if sequences and sequences[-1][0] == path:
                sequences[-1][2].append(conv_id)
            else:
                sequences.append((path, sizes, [conv_id]))
        out += turn_trie.shard_rows(number, sequences)
    edges = [r for r in out if "side" in r]
    whole = [r for r in turn_trie.merged_rows(iter(edges)) if "conv_id" in r]
    return sorted((r["conv_id"], r["depth"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"])
                  for r in [*whole, *(r for r in out if "side" not in r)])


def test_shards_of_any_size_give_the_same_nodes():
    rng = random.Random(3)
    rows = []
    for i in range(120):
        turns = [rng.choice("abc") for _ in range(rng.choice([0, 1, 2, 3, 9]))]
        rows.append(("".join(t * turn_trie.KEY_DIGITS for t in turns), i, [ord(t) for t in turns]))
    want = merged(rows, len(rows))
    for size in (1, 2, 7, 50):
        assert merged(rows, size) == want


def test_long_and_missing_conversations(spark):
    long = [("user", f"t{i}") for i in range(3000)]
    rows = [(1, long), (2, long[:2000]), (3, long)]
    got = trie(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA))
    assert len(got) == 3001 and got[1, 0][:4] == (None, 3, 1, 1)
    assert got[1, 0][4] == sum(len(t) * (2 if i < 2000 else 1) for i, (_, t) in enumerate(long))
    df = spark.createDataFrame([(7, [], 0)], SCHEMA)
    assert trie(df) == plain_trie([(7, [])]) and trie(df.where("depth > 0")) == {}
