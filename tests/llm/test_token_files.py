"""Token files: exact round trip and damage."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from seqprep.llm import token_files
from seqprep.llm.token_files import Coder, WordEncoder, frequency_table, read_block, read_token_files, write_block, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n", "Ré, ré. É. don't, it's. A.B. 3.14, x2. é. é ́. İstanbul. Σας. ΣΑΣ, ×. ÷, 中文。 中, <|endoftext|>. <|endoftext|> a b.\x0bç, -- ... '. s'. ,",
       "word. " * 3000, "a" * 5000, "ß. ÿ, ª. \U0001f600. Ã.", "don't. 's, 'S. x's. \x00. \x1f,"]


def texts():
    rng = random.Random(1)
    pieces = ["The", "la", "é", "É", "ß", "'", "'s", ".", ",", "!!", " ", "\n", "9", "中", "́", "|", "x", "İ", "—"]
    return ODD + ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(300)]


def test_word_by_word_ids_are_those_of_whole_texts():
    plain = Tokenizer.from_file(PATH)
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts()]
    e = WordEncoder(PATH)
    for _ in range(2):
        ids, n = e.encode(pa.array(texts()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == want


def test_words_that_come_once_do_not_fill_the_memory(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 1000)
    plain, e = Tokenizer.from_file(PATH), WordEncoder(PATH)
    learnt, learn = [], e._learn
    monkeypatch.setattr(e, "_learn", lambda keys, words: (learnt.extend(words), learn(keys, words)))
    for i in range(50):
        text = "often Always, " + " ".join(f"once{i}x{j}" for j in range(100))
        assert e.encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(e.place) <= 1000
    assert learnt.count(b"often") == learnt.count(b"always") == 1


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 200_000])
def test_block_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), 3000).astype(np.uint32)
    coder = Coder(frequency_table(np.bincount(ids, minlength=2)))
    one = np.array([7]), np.array([False]), np.array([n])
    block = write_block(coder, *one, ids)
    assert (read_block(coder, block)[3] == ids).all()
    if n > 1000:
        assert len(block) < 4 * n / 2
    with pytest.raises(ValueError):
        read_block(coder, block[:-3] + b"abc")


def test_files_round_trip(spark, tmp_path):
    rows = list(enumerate(texts())) + [(None, "no id"), (5, "again"), (-3, "low")]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, start int").repartition(6)
    got = read_token_files(*write_token_files(docs, str(tmp_path / "f"), PATH)).orderBy("start").collect()
    plain = Tokenizer.from_file(PATH)
    tokens = lambda text: np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, tokens(r[1])))
    start = 0
    assert len(got) == len(order)
    for r, (doc, text) in zip(got, order):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(*write_token_files(docs, str(tmp_path / "f"), PATH)).collect() == []
