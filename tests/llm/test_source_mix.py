"""Source mixing: targets, exact word counts and an even order."""

import random

import pytest
from pyspark.sql import functions as F

from seqprep.llm.source_mix import mix_schedule, mix_sources, mixed_documents, source_targets


def test_targets_are_capped_and_shared_again():
    assert source_targets({"b": 100, "a": 100, None: 100}) == {"a": 187.5, "b": 75.0, None: 37.5}
    assert source_targets({"a": 10, "b": 290}) == {"a": 30.0, "b": 270.0}
    assert source_targets({"a": 0}) == {"a": 0.0} and source_targets({}) == {}


@pytest.mark.parametrize("block_words", [7, 100])
def test_words_taken(spark, block_words):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 40)), rng.choice(["a", "a", "a", "a", "a", "a", "b", "é", None])) for i in range(300)]
    rows += [(400, None, "a"), (401, "one\x0btwo three", "tiny"), rows[1], rows[1], (None, "x y", "b"), (402, "w " * 3000, "a")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, source string, size int")
    pieces = mix_sources(docs.repartition(4), block_words=block_words).cache()
    got = pieces.groupBy("source", "start", "doc_id", "doc_key").agg(F.first("size").alias("size"), F.sum("taken").alias("taken"))
    got = got.collect()
    assert len(got) >= len({repr(r) for r in rows})
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").replace(" ", "_").split())
    for source, target in source_targets(sizes).items():
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == sizes[source]
        assert sum(r.taken for r in own) == int(target)
        assert all(r.taken <= 3 * r.size for r in own)
    slots = {r.slot: r.n for r in pieces.where("slot is not null").groupBy("slot").agg(F.sum("taken").alias("n")).collect()}
    assert max(slots.values()) == block_words and sum(n < block_words for n in slots.values()) <= len(sizes)
    again = mix_sources(docs.repartition(2), block_words=block_words)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, pieces.collect()))


def test_order_is_even(spark):
    blocks = [500, 300, 150, 50]
    rows = mix_schedule(spark, blocks).orderBy("slot").collect()
    assert sorted((r.source_no, r.block) for r in rows) == [(s, b) for s, n in enumerate(blocks) for b in range(n)]
    for stretch in (rows[:200], rows[400:600]):
        for s, n in enumerate(blocks):
            assert abs(sum(r.source_no == s for r in stretch) - n / 5) <= 3


@pytest.mark.parametrize("blocks", [[1, 1, 1, 1], [340, 7, 170, 3, 1, 1, 1], [0, 5, 0], [2] * 9])
def test_no_slot_is_given_twice(spark, blocks):
    slots = [r.slot for r in mix_schedule(spark, blocks).collect()]
    assert len(slots) == len(set(slots)) == sum(blocks)


def test_documents_of_the_mix(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 0), (2, "c " * 98, "y", 0), (None, None, None, 1), (2, "c " * 98, "y", 0)],
                                 "doc_id long, text string, source string, taken int")
    got = mixed_documents(docs)
    assert got.schema == docs.schema
    assert sorted(r.doc_id for r in got.collect()) == [1, 1, 1, 2, 2]
    assert mixed_documents(docs.where("doc_id > 9")).collect() == []
