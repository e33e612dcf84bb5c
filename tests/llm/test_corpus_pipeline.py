"""The corpus pipeline on documents made up for the test, with one planted case for each filter."""

import random

import corpus_pipeline

from seqprep.llm.source_mix import MAX_REPEATS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string"
RUDE = ["grobzak", "vulmert", "snirpoth"]


def write_tables(spark, folder, rows, labels, items):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def made_up_text(rng, n):
    return [rng.choice(["mor", "tel", "ban", "sul", "pir"]) + rng.choice("aeiou") + rng.choice(["ren", "dat", "mik", "los"]) for _ in range(n)]


def test_each_filter_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(4)
    texts = {i: made_up_text(rng, rng.randrange(60, 120)) for i in range(200)}
    toxic = {i for i in texts if i % 10 == 3}
    for i in toxic:
        for k in range(0, len(texts[i]), 9):
            texts[i][k] = rng.choice(RUDE)
    item = made_up_text(rng, 30)
    texts[300] = made_up_text(rng, 40) + item[5:25] + made_up_text(rng, 40)
    texts[301] = list(texts[0])
    texts[302] = texts[1][:-1] + ["changed"]
    rows = [(i, " ".join(t), "en", "ab"[i % 2], 0, "x") for i, t in texts.items()]
    rows += [(400, None, None, None, None, None), (401, "", "en", "a", 0, "x"), (None, "mora tel", "en", "a", 0, "x")]
    write_tables(spark, tmp_path, rows, [(i, int(i not in toxic), int(i in toxic)) for i in range(200)], [(1, " ".join(item)), (2, None)])

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, str(tmp_path))
        if number < 4:
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    everyone = [r[0] for r in rows]
    order = lambda ids: sorted(ids, key=lambda i: (i is None, i or 0))
    assert order(kept[0]) == order(set(everyone) - toxic)
    assert order(kept[1]) == order(set(kept[0]) - {301, 302})
    assert order(kept[2]) == order(set(kept[1]) - {300})
    assert set(kept[3]) <= set(kept[2]) and max(kept[3].count(i) for i in set(kept[3])) <= MAX_REPEATS
    assert order(kept[4]) == order(kept[3])


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
