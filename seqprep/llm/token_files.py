"""Token ids of a corpus in compressed binary files, and reading them back.

Tokens are coded with a static range asymmetric numeral system.  One frequency
table, counted over the whole corpus, serves every file.  A file is a row of
independent blocks of whole documents.  In a block, many interleaved coders
share one stream of 32-bit words, so NumPy advances all of them at once.  A
block's header holds the coders' states and its place in the corpus, so any
task can start decoding there, and a CRC-32 of what follows.

Block layout, little-endian: magic ``RANS``, crc32 of the rest, then number of
documents, number of tokens, number of coders, number of stream words (uint32
each), the coders' states (uint64), document ids (int64), document lengths
(uint32), null-id flags (uint8), stream words (uint32).
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqprep.llm.batches import open_path, slices, spread
from seqprep.llm.words import LOWER, split_words, text_bytes, word_hashes
from seqprep.session import job_dir

END_ID = 1
SCALE_BITS = 22
LOW = np.uint64(1 << 31)
CODERS = 1024
BLOCK_TOKENS = 1 << 19
MAGIC = b"RANS"

PLAIN = re.compile("[a-zß-öø-ÿ]+")
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x97), *range(0x98, 0xB7), *range(0xB8, 0xC0)]] = True
MARK = np.zeros(256, bool)
MARK[[ord(c) for c in ".,;:!?"]] = True
#: Words that a process remembers; a large corpus has many that occur once.
CACHED_WORDS = 200_000


class WordEncoder:
    """Encodes texts word by word, looking up words seen before.

    The vocabulary drops white space and never joins characters across it, nor
    a letter and a following full stop or comma, so the ids of a text are those
    of its words in order.  ASCII case doesn't count either.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        # a word of plain small letters is one piece as it stands
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.place: dict[int, int] = {}
        self.begin, self.size, self.slices = (np.zeros(1 << 16, np.int64) for _ in range(3))
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def _forget_rare(self) -> None:
        """Keep the words that came in most slices of text since they were last looked at, at most half of ``CACHED_WORDS``."""
        n = len(self.place)
        often = np.argsort(-self.slices[:n], kind="stable")[:CACHED_WORDS // 2]
        kept = np.sort(often[self.slices[often] > 1])
        # places were given in the order of the dictionary
        self.place = {k: i for i, k in enumerate(np.fromiter(self.place, np.uint64, n)[kept].tolist())}
        size, ends = self.size[kept], np.cumsum(self.size[kept])
        self.used = int(size.sum())
        self.ids[:self.used] = self.ids[np.repeat(self.begin[kept] - ends + size, size) + np.arange(self.used)]
        self.begin[:len(kept)], self.size[:len(kept)] = ends - size, size
        self.slices[:len(kept)], self.slices[len(kept):] = self.slices[kept] // 2, 0

    def _learn(self, keys: list[int], words: list[bytes]) -> None:
        for key, word in zip(keys, words):
            text = word.decode()
            ids = (self.letters if PLAIN.fullmatch(text) else self.whole).encode(text, add_special_tokens=False).ids
            k = self.place[key] = len(self.place)
            if k == len(self.begin):
                self.begin, self.size, self.slices = (np.append(a, np.zeros_like(a)) for a in (self.begin, self.size, self.slices))
            while self.used + len(ids) > len(self.ids):
                self.ids = np.append(self.ids, np.zeros_like(self.ids))
            self.begin[k], self.size[k] = self.used, len(ids)
            self.ids[self.used:self.used + len(ids)] = ids
            self.used += len(ids)

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a text column, and the number in each row."""
        import pandas as pd

        data, offsets = text_bytes(text)
        data = LOWER[data]
        starts, ends, first = split_words(data, offsets)
        if len(starts) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(text), np.int64)
        # a word's last full stop or comma is a word of its own if a letter precedes it
        cut = MARK[data[ends - 1]] & (ends - starts > 1) & LETTER[data[np.maximum(ends - 2, 0)]]
        cut &= (data[np.maximum(ends - 2, 0)] < 0x80) | (data[np.maximum(ends - 3, 0)] == 0xC3)
        extra = np.flatnonzero(cut)
        first = first + np.concatenate([[0], np.cumsum(cut)])[first]
        marks = ends[extra] - 1
        ends = ends - cut
        starts, ends = np.insert(starts, extra + 1, marks), np.insert(ends, extra + 1, marks + 1)

        codes, keys = pd.factorize(word_hashes(data, starts, ends))
        if len(self.place) + len(keys) > CACHED_WORDS:
            self._forget_rare()
        known = self.place
        keys = keys.tolist()
        new = [i for i, k in enumerate(keys) if k not in known]
        if new:
            seen = np.zeros(len(keys), np.int64)
            seen[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            raw = data.tobytes()
            self._learn([keys[i] for i in new], [raw[starts[j]:ends[j]] for j in seen[new].tolist()])
        places = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        self.slices[places] += 1
        word = places[codes]
        n = self.size[word]
        total = np.concatenate([[0], np.cumsum(n)])
        ids = self.ids[np.repeat(self.begin[word] - total[:-1], n) + np.arange(total[-1])]
        return ids, np.diff(total[first])


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The process's own encoder; tasks that follow each other in one worker share its words."""
    return WordEncoder(path)


def with_end_ids(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint32), lengths + 1


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale counts to a total of 2^SCALE_BITS; every token that occurs keeps at least 1."""
    total, scale = int(counts.sum()), 1 << SCALE_BITS
    if total == 0:
        counts, total = np.ones(1, np.int64), 1
    freq = np.where(counts > 0, np.maximum(1, np.floor(counts / total * scale)), 0).astype(np.int64)
    over = int(freq.sum()) - scale
    for i in np.argsort(-freq, kind="stable"):  # the largest entries take up the rounding
        if over == 0:
            break
        step = min(over, int(freq[i]) // 2) if over > 0 else over
        freq[i] -= step
        over -= step
    return freq.astype(np.uint64)


class Coder:
    def __init__(self, freq: np.ndarray):
        self.freq, self.start = freq, np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.bits, self.mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
        self._token = None

    def encode(self, ids: np.ndarray, coders: int) -> tuple[np.ndarray, np.ndarray]:
        """Final states and stream; token i belongs to coder i modulo ``coders``."""
        state, out = np.full(coders, LOW, np.uint64), []
        freq, start = self.freq[ids], self.start[ids]
        limit = freq << np.uint64(63 - SCALE_BITS)
        for i in range((len(ids) - 1) // coders * coders, -1, -coders):
            f, c = freq[i:i + coders], start[i:i + coders]
            x = state[:len(f)]
            full = x >= limit[i:i + coders]
            out.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            q = x // f
            state[:len(f)] = (q << self.bits) + (x - q * f) + c
        return state, np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)

    def decode(self, state: np.ndarray, stream: np.ndarray, n: int) -> np.ndarray:
        if self._token is None:
            self._token = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))
        ids, state, at = np.empty(n, np.uint32), state.copy(), 0
        for i in range(0, n, len(state)):
            x = state[:min(len(state), n - i)]
            slot = x & self.mask
            t = self._token[slot]
            ids[i:i + len(x)] = t
            x = self.freq[t] * (x >> self.bits) + slot - self.start[t]
            need = np.flatnonzero(x < LOW)
            x[need] = (x[need] << np.uint64(32)) | stream[at:at + len(need)]
            at += len(need)
            state[:len(x)] = x
        if at != len(stream) or (state != LOW).any():
            raise ValueError("the token stream doesn't end where its header says")
        return ids


def write_block(coder: Coder, doc_ids: np.ndarray, no_id: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    coders = int(min(CODERS, max(1, len(ids) // 64)))
    state, stream = coder.encode(ids, coders)
    rest = struct.pack("<4I", len(doc_ids), len(ids), coders, len(stream)) + b"".join(
        a.astype(t).tobytes() for a, t in ((state, "<u8"), (doc_ids, "<i8"), (lengths, "<u4"), (no_id, "u1"), (stream, "<u4")))
    return MAGIC + struct.pack("<I", zlib.crc32(rest)) + rest


def read_block(coder: Coder, block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, null-id flags, lengths and token ids; raises ValueError on damage."""
    if block[:4] != MAGIC or struct.unpack("<I", block[4:8])[0] != zlib.crc32(block[8:]):
        raise ValueError("damaged token block")
    n_docs, n, coders, words = struct.unpack("<4I", block[8:24])
    at, parts = 24, []
    for count, kind in ((coders, "<u8"), (n_docs, "<i8"), (n_docs, "<u4"), (n_docs, "u1"), (words, "<u4")):
        parts.append(np.frombuffer(block, kind, count, at))
        at += parts[-1].nbytes
    state, doc_ids, lengths, no_id, stream = parts
    return doc_ids, no_id.astype(bool), lengths.astype(np.int64), coder.decode(state, stream, n)


def id_type(tokenizer: str, end_id: int) -> str:
    """The little-endian integers that hold every id of the vocabulary."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id`` and ``ids``, the bytes of the token ids with the end id as integers of the type ``kind``."""
    width = np.dtype(kind).itemsize

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                ids, lengths = with_end_ids(*encoder(tokenizer).encode(part.column("text")), end_id)
                ends = width * np.concatenate([[0], np.cumsum(lengths)])
                data = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype(kind))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), data.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def stored_ids(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a column that ``encode_documents`` made, and the number in each row."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // np.dtype(kind).itemsize
    return np.frombuffer(column.buffers()[2], kind)[ends[0]:ends[-1]], np.diff(ends)


def count_tokens(encoded: DataFrame, kind: str) -> np.ndarray:
    """How often each token id occurs in the whole table; one number per vocabulary entry reaches the driver."""
    def run(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                n = np.bincount(stored_ids(part.column("ids"), kind)[0], minlength=len(total))
                n[:len(total)] += total
                total = n
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["token", "n"])

    rows = encoded.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([r.token for r in rows], default=0) + 1, np.int64)
    for r in rows:
        counts[r.token] = r.n
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> tuple[DataFrame, np.ndarray]:
    """Write all documents' token ids in ascending ``doc_id`` order; return the block index and the frequency table.

    ``docs`` needs ``doc_id`` and ``text``.  Null texts are empty, null ids come
    first, and rows with equal ids are ordered by the bytes of their tokens.
    Texts are tokenized once; after that only their token ids move.  Each task
    writes one file under a name of its own; only files of tasks that succeeded
    get into the index, so lost executors and repeated attempts do no harm.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = id_type(tokenizer, end_id)
    encode_documents(docs, tokenizer, end_id, kind).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    freq = frequency_table(count_tokens(encoded, kind))
    table = spark.sparkContext.broadcast(freq)

    def run(batches):
        coder, number = Coder(table.value), TaskContext.get().partitionId()
        path = f"{folder}/tokens-{number:06d}-{uuid.uuid4().hex[:8]}.rans"
        fs, inner = open_path(path)
        fs.create_dir(os.path.dirname(inner), recursive=True)
        index, held, size, at = [], [], 0, 0
        with fs.open_output_stream(inner) as out:
            def flush():
                nonlocal held, size, at
                doc_ids, no_id, lengths, ids = (np.concatenate(x) for x in zip(*held))
                block = write_block(coder, doc_ids, no_id, lengths, ids)
                out.write(block)
                index.append((number, len(index), path, at, len(block), len(doc_ids), len(ids)))
                held, size, at = [], 0, at + len(block)

            for batch in batches:
                for part in slices(batch, "ids", 1 << 20):
                    ids, lengths = stored_ids(part.column("ids"), kind)
                    column = part.column("doc_id")
                    held.append((column.fill_null(0).to_numpy(), column.is_null().to_numpy(zero_copy_only=False), lengths, ids))
                    size += len(ids)
                    if size >= BLOCK_TOKENS:
                        flush()
            if held:
                flush()
        if not index:
            fs.delete_file(inner)
        names = ["file", "block", "path", "offset", "bytes", "n_docs", "n_tokens"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in index], pa.schema(
            [(n, pa.string() if n == "path" else pa.int64()) for n in names]))

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, "file long, block long, path string, offset long, bytes long, n_docs long, n_tokens long").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index"), freq


def read_token_files(index: DataFrame, freq: np.ndarray, with_ids: bool = True) -> DataFrame:
    """One row per document in the files, with its place in the whole sequence of ids, decoded block by block.

    Blocks are decoded in parallel.  Damage in a block raises an error.
    """
    table = index.sparkSession.sparkContext.broadcast(freq)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row per file
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = index.withColumn("block_start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file")
    blocks = blocks.select("path", "offset", "bytes", (F.col("file_start") + F.col("block_start")).alias("start"))

    def run(batches):
        coder = Coder(table.value)
        for batch in batches:
            for b in batch.to_pylist():
                fs, inner = open_path(b["path"])
                with fs.open_input_file(inner) as f:
                    f.seek(b["offset"])
                    doc_ids, no_id, lengths, ids = read_block(coder, f.read(b["bytes"]))
                total = np.concatenate([[0], np.cumsum(lengths)])
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(total[:-1].tolist(), total[1:].tolist())]
                columns = [pa.array(doc_ids, mask=no_id), pa.array(total[:-1] + b["start"]), pa.array(lengths), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.LargeListArray.from_arrays(total, ids.astype(np.int32)).cast(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return spread(blocks, "path", "offset").mapInArrow(run, schema)


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files, read them back, and describe each document's ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index, freq = write_token_files(docs, job_dir(spark, "token-files"), tokenizer)
    return read_token_files(index, freq, with_ids=False)


def corpus_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the files."""
    return token_digests(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
