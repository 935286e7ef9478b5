"""Token ids in word-aligned files.

Ids are packed Simple-8b style: every 64-bit word starts with a 4-bit selector that says how many ids of which width
fill the other 60 bits.  A slot with all bits set is an escape: the id, too wide to be worth a wide slot, stands in a
list of its own.  Blocks of BLOCK_IDS ids start at a word of their own, whose place is noted, so a reader decodes any range with a few
array operations.

A file is a row of segments, each with whole documents: a header, the documents' ids and lengths, the block offsets,
the escapes and the words.  Spark writes the files to any file system, in ascending order of the documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import scratch_path
from .staging import arrow_rows, map_batches

SLOTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20))
"""Ids in a word and their width in bits, by selector."""
WIDE = (1 << SLOTS[-1][1]) - 1
"""Ids from here on are written as escapes."""
BLOCK_IDS = 1024
SEGMENT_IDS = 1 << 18
FILE_SEGMENTS = 32
HEADER = np.dtype([("magic", "S4"), ("part", "<u4"), ("before", "<u8"), ("docs", "<u8"), ("ids", "<u8"), ("words", "<u8"), ("escapes", "<u8")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("ids", "<u8")])
BLOCK = np.dtype([("words", "<u8"), ("escapes", "<u8")])
MAGIC, END = b"ids1", "\n"

KNOWN_STRETCHES = 500_000
LEARNT_WORDS = 20_000
"""New words given to the tokenizer at a time: it keeps several hundred bytes for each of their tokens."""
BATCH_TEXTS = 2000
TEXT_BYTES = 1 << 22
"""Bytes of text encoded at a time, but for longer texts."""
LETTERS = re.compile("[a-zß-öø-ÿ]+")
WORD_END = r"([a-zß-öø-ÿ])([!-/:-@\[-`{-~])"
"""A small letter and the ASCII sign behind it."""


def _words_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First id and selector of every word, and the words of every block: as many ids as fit go into each."""
    blocks = -(-len(ids) // BLOCK_IDS)
    value = np.zeros((blocks, BLOCK_IDS), np.uint32)
    value.flat[:len(ids)] = ids
    step, selector = np.zeros(value.shape, np.int64), np.zeros(value.shape, np.int8)
    for k, (count, bits) in enumerate(SLOTS):
        misfits = np.zeros((blocks, BLOCK_IDS + count), np.int32)  # before each id; places behind the block always fit
        np.cumsum(value >= (1 << bits) - 1, axis=1, out=misfits[:, 1:BLOCK_IDS + 1])
        misfits[:, BLOCK_IDS + 1:] = misfits[:, BLOCK_IDS:BLOCK_IDS + 1]
        fits = (misfits[:, count:] == misfits[:, :BLOCK_IDS]) & (step == 0)
        step[fits], selector[fits] = count, k
    at = np.arange(blocks) * BLOCK_IDS
    stop = np.minimum(at + BLOCK_IDS, len(ids))
    walked = []  # all blocks advance by a word at a time
    while (live := at < stop).any():
        walked.append(np.where(live, at, -1))
        at = np.where(live, at + step.take(at, mode="clip"), at)
    starts = np.array(walked, np.int64).reshape(len(walked), blocks).T
    used = starts >= 0
    return starts[used], selector.ravel()[starts[used]], used.sum(axis=1)


def _slots(starts: np.ndarray, used: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each selector in use: its words, their slots' shifts, ids and whether there is one, and the slots' highest value."""
    for k in np.unique(used):
        count, bits = SLOTS[k]
        rows = np.flatnonzero(used == k)
        at = starts[rows, None] + np.arange(count)
        end = np.minimum((starts[rows] // BLOCK_IDS + 1) * BLOCK_IDS, n)
        yield rows, np.arange(count, dtype=np.uint64) * np.uint64(bits), at, at < end[:, None], (1 << bits) - 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, ids too wide for a slot, and the words and escapes before each block."""
    wide = ids >= WIDE
    narrow = np.where(wide, 0, ids)
    starts, used, sizes = _words_of(narrow)
    words = used.astype(np.uint64) << np.uint64(60)
    for rows, shifts, at, inside, full in _slots(starts, used, len(ids)):
        at = np.minimum(at, len(ids) - 1)
        slots = np.where(wide[at], full, narrow[at]).astype(np.uint64) * inside
        words[rows] |= np.bitwise_or.reduce(slots << shifts, axis=1)
    blocks = np.zeros(len(sizes), BLOCK)
    blocks["words"] = np.cumsum(sizes) - sizes
    blocks["escapes"] = np.append(0, np.cumsum(wide))[:len(ids):BLOCK_IDS]
    return words, ids[wide], blocks


def unpack(words: np.ndarray, escapes: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """The n ids of whole blocks, whose first words are given."""
    used = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in SLOTS])[used]
    before = np.cumsum(counts) - counts
    starts = before + np.repeat(np.arange(len(firsts)) * BLOCK_IDS - before[firsts], np.diff(np.append(firsts, len(words))))
    ids, escaped = np.zeros(n, np.uint64), np.zeros(n, bool)
    for rows, shifts, at, inside, full in _slots(starts, used, n):
        slots = ((words[rows, None] >> shifts) & np.uint64(full))[inside]
        ids[at[inside]], escaped[at[inside]] = slots, slots == full
    ids[escaped] = escapes[:escaped.sum()]
    return ids


class Segment:
    """One segment of a file, decoded as far as asked for."""

    def __init__(self, data: bytes, at: int):
        def take(kind: np.dtype | str, n: int) -> np.ndarray:
            part = np.frombuffer(data, kind, int(n), self.end)
            self.end += part.nbytes
            return part

        self.end = at
        self.header = head = take(HEADER, 1)[0]
        if head["magic"] != MAGIC:
            raise ValueError(f"no segment of token ids at byte {at}")
        self.documents = take(DOCUMENT, head["docs"])
        self.blocks = take(BLOCK, -(-int(head["ids"]) // BLOCK_IDS))
        self.escapes = take("<u8", head["escapes"])
        self.words = take("<u8", head["words"])

    def ids(self, first: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids of a range; only the blocks that it touches are decoded."""
        total = int(self.header["ids"])
        stop = total if stop is None else min(stop, total)
        if first >= stop:
            return np.zeros(0, np.uint64)
        a, z = first // BLOCK_IDS, -(-stop // BLOCK_IDS)
        firsts = self.blocks["words"][a:z + 1].astype(np.int64)
        end = firsts[z - a] if z < len(self.blocks) else len(self.words)
        found = unpack(self.words[firsts[0]:end], self.escapes[int(self.blocks["escapes"][a]):], firsts[:z - a] - firsts[0],
                       min(z * BLOCK_IDS, total) - a * BLOCK_IDS)
        return found[first - a * BLOCK_IDS:stop - a * BLOCK_IDS]


def write_segment(part: int, before: int, documents: list[tuple[int | None, np.ndarray]]) -> bytes:
    """Bytes of a segment.  `before` is the number of ids that its part holds in front of it."""
    table = np.array([(doc or 0, doc is not None, len(ids)) for doc, ids in documents], DOCUMENT)
    words, escapes, blocks = pack(np.concatenate([ids for _, ids in documents]))
    head = np.array([(MAGIC, part, before, len(table), table["ids"].sum(), len(words), len(escapes))], HEADER)
    return b"".join(a.tobytes() for a in (head, table, blocks, escapes, words))


def read_segments(data: bytes) -> Iterator[Segment]:
    """All segments of a file."""
    at = 0
    while at < len(data):
        yield (segment := Segment(data, at))
        at = segment.end + len(END)


class TextEncoder:
    """Token ids of texts, encoded by the tokenizer once for each distinct word.

    The tokenizer ignores case and white space and never joins characters across white space, or letters with the
    ASCII signs behind them.  So a text's ids are those of its stretches between spaces, and a stretch's ids those of
    its letters and of its signs.  The string of a special token is ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every task has its own core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: list[str]) -> None:
        letters = [s for s in new if LETTERS.fullmatch(s)]
        for at in range(0, len(letters), LEARNT_WORDS):
            words = letters[at:at + LEARNT_WORDS]
            ids = self._ids(" ".join(words))
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(words):
                packed = ids.tobytes()
                self.known.update((word, packed[4 * a:4 * z]) for word, a, z in zip(words, [0, *ends], ends, strict=False))
        for other in set(new).difference(self.known):
            self.known[other] = self._ids(other).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_END, r"\1 \2")
        stretches = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        coded = stretches.flatten().dictionary_encode()
        distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.known) > KNOWN_STRETCHES:
            self.known = {"": b""}
        if new := [s for s in distinct if s not in self.known]:
            self._learn(new)
        packed = [self.known[s] for s in distinct]
        sizes = np.array([len(p) for p in packed], np.int64) // 4
        firsts, n = np.cumsum(sizes) - sizes, sizes[which]
        ends = np.cumsum(n)
        ids = np.frombuffer(b"".join(packed), "<u4")[np.arange(n.sum()) + np.repeat(firsts[which] - (ends - n), n)]
        return ids, np.diff(np.append(0, ends)[stretches.offsets.to_numpy() - stretches.offsets[0].as_py()])


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker; later tasks find its words known."""
    return TextEncoder(path)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch of doc_id and text in pieces of about TEXT_BYTES."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()), 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TEXT_BYTES)))
        yield batch.slice(at, stop - at)
        at = stop


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 1) -> None:
    """Encode all texts and write their ids, each document followed by `end_id`, in ascending order of doc_id.

    `docs` needs doc_id and text; other columns are ignored.  Rows without doc_id come first; repeated doc_ids are
    ordered by text.  Null and empty texts have the end id only.  An empty table makes no segment.
    """
    path, enough = tokenizer_file or default_tokenizer_file(), SEGMENT_IDS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = text_encoder(path), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_segment(part, before, held)], pa.binary())], ["segment"])

        for batch in batches:
            for piece in _pieces(batch):
                ids, sizes = encoder.encode(pc.fill_null(piece.column("text"), ""))
                for doc, its in zip(piece.column("doc_id").to_pylist(), np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
                    held.append((doc, np.append(its, np.uint32(end_id))))
                    size += len(its) + 1
                    if size >= enough:
                        yield flush()
                        before, held, size = before + size, [], 0
        if held:
            yield flush()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("tie", F.xxhash64("text"))
    segments = (texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text").select("doc_id", "text")
                .mapInArrow(encode, "segment binary").select(F.col("segment").cast("string")))
    with arrow_rows(docs.sparkSession, BATCH_TEXTS):
        segments.write.options(lineSep=END, maxRecordsPerFile=FILE_SEGMENTS, compression="none").text(folder)


def read_ids(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents as the files hold them: doc_id, start (ids of all documents before), n_tokens, ids_crc32 and, on request, token_ids."""

    def read(batch: pa.RecordBatch) -> dict | None:
        out: dict[str, list] = {name: [] for name in ("part", "doc_id", "at", "n_tokens", "ids_crc32", "token_ids")}
        for data in batch.column("content"):
            for segment in read_segments(data.as_buffer()):
                ids, end = segment.ids().astype("<u4"), 0
                for doc, known, n in segment.documents.tolist():
                    its, start, end = ids[end:end + n], end, end + n
                    for name, value in (("part", segment.header["part"]), ("doc_id", doc if known else None), ("at", int(segment.header["before"]) + start),
                                        ("n_tokens", n), ("ids_crc32", zlib.crc32(its.tobytes()))):
                        out[name].append(value)
                    if with_ids:
                        out["token_ids"].append(its.astype(np.int64))
        return out

    files = spark.read.format("binaryFile").load(folder).select("content")
    found = map_batches(files, read, "part int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", token_ids array<long>" * with_ids)

    def count(batch: pa.RecordBatch) -> dict:
        heads = [s.header for data in batch.column("content") for s in read_segments(data.as_buffer())]
        return {"part": [h["part"] for h in heads], "ids": [h["ids"] for h in heads]}

    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    firsts = map_batches(files, count, "part int, ids long").groupBy("part").agg(F.sum("ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(running), F.lit(0)).alias("first"))
    return found.join(firsts, "part").select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["token_ids"] * with_ids)


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """Write the token ids of all texts to files and read them back, as `write_ids` and `read_ids` say."""
    folder = scratch_path(docs.sparkSession, "token-ids")
    write_ids(docs, folder, tokenizer_file)
    return read_ids(docs.sparkSession, folder, with_ids)
