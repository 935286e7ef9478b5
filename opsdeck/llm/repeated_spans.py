"""Remove passages that an earlier document already holds, byte for byte.

Positions are compared at growing lengths, as in prefix doubling: first at half the threshold, then at all of it.
At half the threshold one position stands for all neighbouring windows of threshold length in which it has the
least rank, the hash of its bytes: equal windows agree on it.  Windows whose rank is found nowhere else drop out;
the rest meet at their rank and are compared whole.

Documents are dealt to parts and ranks to groups, both by hash.  A part tells each group its ranks once, however many of
its documents share them, so a passage that stands in very many documents makes no group large.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import as_bytes, staged
from .words import Block, blocks, mix

LEAST_BYTES = 50
PART_BYTES = 1 << 22
"""Bytes of text in a part."""
GROUP_BYTES = 1 << 23
"""Bytes of text whose ranks make a group."""
TASK_BYTES = 1 << 25
"""Bytes of text that a task takes; more of them need more tasks than the session's number of shuffle partitions."""
LEAST_PARTS = 256
"""Parts and groups of small tables, so that all tasks have some."""
MOST_WINDOWS = 63
"""Windows that one position stands for at most: their verdicts are the bits of a number."""
CACHED_BYTES = 1 << 16
"""Bytes hashed at a time, so that the hashes stay in the processor's cache."""


class Stretches:
    """Neighbouring windows of a part's texts that share the position of least rank.

    For each: the row of its text, the first window's start in `data`, the number of windows, the rank, and, if `compared`, a hash of all its bytes.
    """

    def __init__(self, column: pa.ChunkedArray, least: int, compared: bool = True):
        found, data, at = [], [], 0
        for b in blocks(column, CACHED_BYTES):
            text, start, count, rank = _stretches(b, least)
            whole = b.hashes(start, start + count + least - 1, False).view(np.int64) if compared else rank
            found.append((text + b.first, start + at, count, rank, whole))
            data.append(b.data)
            at += len(b.data)
        self.data = np.concatenate(data)
        self.text, self.start, self.count, self.rank, self.whole = (np.concatenate(c) for c in zip(*found, strict=True))


def _stretches(b: Block, least: int) -> tuple[np.ndarray, ...]:
    length = max(least // 2, least + 1 - MOST_WINDOWS)
    span = least - length + 1  # positions in a window
    if len(b.data) < least:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    low = b.rolling(length, spread=False)
    width = 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[:width - span], low[span - width:])
    starts, stops = b.bounds[:-1], b.bounds[1:] - least + 1  # of the windows within each text
    new = np.ones(len(low), bool)
    np.not_equal(low[1:], low[:-1], out=new[1:])
    new[starts[stops > starts]] = True
    first = np.flatnonzero(new)
    text = np.repeat(np.arange(len(starts)), np.diff(np.searchsorted(first, b.bounds)))
    count = np.minimum(np.append(first[1:], len(low)), stops[text]) - first
    inside = count > 0
    first, text, count = first[inside], text[inside], count[inside]
    if len(count) and count.max() > span:  # a text that repeats itself at once
        pieces = -(-count // span)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, text, count = np.repeat(first, pieces) + nth * span, np.repeat(text, pieces), np.minimum(np.repeat(count, pieces) - nth * span, span)
    return text, first, count, low[first].view(np.int64)


def _lists(name: str, to: np.ndarray, columns: dict) -> dict:
    """One row for each value of `to`, with its entries of the columns as lists."""
    order = np.argsort(to, kind="stable")
    to = to[order]
    first = np.flatnonzero(np.append(True, to[1:] != to[:-1])) if len(to) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(first, len(to)), pa.int32())
    return {name: pa.array(to[first], pa.int64())} | {k: pa.ListArray.from_arrays(offsets, pa.array(v).take(pa.array(order))) for k, v in columns.items()}


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _of_entries(table: pa.Table, name: str, lists: str) -> np.ndarray:
    """A column's value for each entry of a list column."""
    return np.repeat(table.column(name).to_numpy(), pc.list_value_length(table.column(lists)).to_numpy())


def _marks(rank: np.ndarray, groups: int) -> np.ndarray:
    """The group of each rank, and below it 32 bits that tell it from nearly all others of the group."""
    spread = mix(rank.view(np.uint64))
    return (spread % np.uint64(groups) << np.uint64(32) | spread >> np.uint64(32)).view(np.int64)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the keys, where each distinct one begins in it, and for each entry the number of its key."""
    order = np.argsort(keys)
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), number


def _firsts(keys: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key an entry with its smallest doc_id, and for each entry the number of its key."""
    order, begin, number = _numbered(keys)
    if not len(keys):
        return order, number
    smallest = np.flatnonzero(np.minimum.reduceat(doc_id[order], begin)[number] == doc_id)
    first = np.empty(len(begin), np.int64)
    first[number[smallest]] = smallest
    return first, number


def _repeated_windows(whole: np.ndarray, rank: np.ndarray, doc_id: np.ndarray, text: pa.Array, least: int) -> np.ndarray:
    """For each stretch of a group a number whose bit k says that window k also stands in a smaller document."""
    windows = pc.binary_length(text).to_numpy().astype(np.int64) - least + 1
    first, number = _firsts(whole, doc_id)
    # Different stretches of one rank may share single windows.
    _, of_rank, wholes = np.unique(rank[first], return_inverse=True, return_counts=True)
    open_ = first[wholes[of_rank] > 1]
    bits = np.zeros(len(whole), np.int64)
    if len(open_):
        keys = []
        for b in blocks(text.take(pa.array(open_)), CACHED_BYTES):
            hashes = b.rolling(least)
            inside = np.ones(len(b.data) + 1, bool)
            for back in range(least - 1):
                inside[b.bounds[1:] - 1 - back] = False
            keys.append(hashes[inside[:len(hashes)]])
        keys = np.concatenate(keys)
        stretch = np.repeat(open_, windows[open_])
        nth = np.arange(len(stretch)) - np.repeat(np.cumsum(windows[open_]) - windows[open_], windows[open_])
        earliest, of_key = _firsts(keys, doc_id[stretch])
        again = doc_id[stretch][earliest][of_key] < doc_id[stretch]
        np.add.at(bits, stretch[again], np.int64(1) << nth[again])
    return np.where(doc_id > doc_id[first][number], (np.int64(1) << windows) - 1, bits[first][number])


def _cut_repeats(docs: DataFrame, n_bytes: int, least: int) -> DataFrame:
    """n_removed, n_spans and kept_sha256 of the documents that lose bytes."""
    parts, groups = max(LEAST_PARTS, n_bytes // PART_BYTES), max(LEAST_PARTS, n_bytes // GROUP_BYTES)
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", "text")
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // TASK_BYTES)

    def deal(rows: DataFrame, by: str) -> DataFrame:
        return rows.repartition(tasks, by) if tasks * TASK_BYTES <= n_bytes else rows.repartition(by)

    texts = deal(texts, "part")

    def tell_ranks(docs: pa.Table) -> pa.Table:
        marks = np.unique(_marks(Stretches(docs.column("text"), least, compared=False).rank, groups))
        rows = _lists("group", marks >> 32, {"mark": marks.astype(np.int32)})
        return pa.table({"part": pa.repeat(docs.column("part")[0], len(rows["group"]))} | rows)

    def find_shared(told: pa.Table) -> pa.Table:
        mark, part = _flat(told, "mark"), _of_entries(told, "part", "mark")
        order = np.argsort(mark)
        same = mark[order][1:] == mark[order][:-1]
        shared = order[np.append(same, False) | np.append(False, same)]
        rows = _lists("part", part[shared], {"mark": mark[shared]})
        return pa.table({"group": pa.repeat(told.column("group")[0], len(rows["part"]))} | rows)

    def tell_stretches(docs: pa.Table, shared: pa.Table) -> pa.Table:
        s = Stretches(docs.column("text"), least)
        marks = _marks(s.rank, groups)
        order, begin, number = _numbered(marks)
        elsewhere = _of_entries(shared, "group", "mark") << 32 | _flat(shared, "mark").view(np.uint32)
        keep = np.flatnonzero(((np.diff(np.append(begin, len(order))) > 1) | np.isin(marks[order[begin]], elsewhere))[number])
        doc_id = docs.column("doc_id").to_numpy()[s.text]
        keep = keep[_firsts(s.whole[keep], doc_id[keep])[0]]
        raw = s.data.tobytes()
        text = [raw[a:z] for a, z in zip(s.start[keep].tolist(), (s.start + s.count + least - 1)[keep].tolist(), strict=True)]
        rows = _lists("group", marks[keep] >> 32, {"rank": s.rank[keep], "whole": s.whole[keep], "doc_id": doc_id[keep], "text": pa.array(text, pa.binary())})
        return pa.table({"part": pa.repeat(docs.column("part")[0], len(rows["group"]))} | rows)

    def find_repeats(told: pa.Table) -> pa.Table:
        whole = _flat(told, "whole")
        windows = _repeated_windows(whole, _flat(told, "rank"), _flat(told, "doc_id"), told.column("text").combine_chunks().flatten(), least)
        some = windows != 0
        return pa.table(_lists("part", _of_entries(told, "part", "whole")[some], {"whole": whole[some], "windows": windows[some]}))

    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        s = Stretches(docs.column("text"), least)
        ids = docs.column("doc_id").to_numpy()
        first, number = _firsts(s.whole, ids[s.text])
        known, windows = _flat(repeats, "whole"), _flat(repeats, "windows")
        _, here, there = np.intersect1d(s.whole[first], known, assume_unique=True, return_indices=True)
        bits = np.zeros(len(first), np.int64)
        bits[here] = windows[there]
        bits = np.where(ids[s.text] > ids[s.text][first][number], (np.int64(1) << s.count) - 1, bits[number])
        again = np.zeros(len(s.data) + 1, np.int8)
        for k in range(int(s.count.max(initial=0))):
            again[s.start[(bits >> k) & 1 == 1] + k] = 1
        again[least:] -= again[:-least].copy() if len(again) > least else 0
        gone = np.cumsum(again[:-1], dtype=np.int32) > 0
        out: dict = {"doc_id": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
        bounds = np.append(0, np.cumsum(pc.binary_length(docs.column("text")).to_numpy(), dtype=np.int64))
        for row in np.unique(s.text[bits != 0]).tolist():
            raw, lost = s.data[bounds[row]:bounds[row + 1]], gone[bounds[row]:bounds[row + 1]]
            out["doc_id"].append(ids[row])
            out["n_removed"].append(int(lost.sum()))
            out["n_spans"].append(int(lost[0]) + int((lost[1:] & ~lost[:-1]).sum()))
            out["kept_sha256"].append(hashlib.sha256(raw[~lost].tobytes()).hexdigest())
        return pa.table(out, pa.schema({"doc_id": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}))

    ranks = texts.groupBy("part").applyInArrow(tell_ranks, "part long, group long, mark array<int>")
    shared = deal(ranks, "group").groupBy("group").applyInArrow(find_shared, "group long, part long, mark array<int>")
    stretches = texts.groupBy("part").cogroup(deal(shared, "part").groupBy("part")).applyInArrow(
        tell_stretches, "part long, group long, rank array<long>, whole array<long>, doc_id array<long>, text array<binary>")
    repeats = deal(stretches, "group").groupBy("group").applyInArrow(find_repeats, "part long, whole array<long>, windows array<long>")
    return texts.groupBy("part").cogroup(deal(repeats, "part").groupBy("part")).applyInArrow(
        cut, "doc_id long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Per document n_bytes, n_removed, n_spans and kept_sha256.

    `docs` needs doc_id (unique) and text; other columns are ignored.  A byte goes if a string of `least` bytes
    that covers it also starts in a document with a smaller doc_id.  Ranks are 64-bit hashes.  Null and empty
    texts have no bytes; shorter texts than `least` stay; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    whole = staged(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), "text-digests")
    firsts = whole.where(F.col("n_bytes") >= least).groupBy("sha").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = staged(whole.join(firsts, "sha").where("doc_id != first").select("doc_id").distinct(), "whole-copies")
    originals = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= least)).join(copies, "doc_id", "left_anti")
    n_bytes = whole.agg(F.sum("n_bytes")).first()[0] or 0
    changed = staged(_cut_repeats(originals, n_bytes, least), "repeats")

    result = whole.join(copies.withColumn("copy", F.lit(True)), "doc_id", "left").join(changed, "doc_id", "left")
    nothing = hashlib.sha256(b"").hexdigest()
    return result.select(
        "doc_id", "n_bytes", F.when(F.col("copy"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copy"), F.lit(nothing)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"))
