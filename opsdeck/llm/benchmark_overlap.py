"""Find and cut passages of benchmark items in training documents.

All items together form one suffix automaton over word ids.  The words of a document stream through it,
and at each word the automaton knows the longest run ending there that some item holds.  A run of WINDOW
words, or a whole shorter item, marks its words as hit.  Word hashes first find the stretches made of
nothing but item words; only those reach the automaton, which compares the words themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import as_bytes, map_batches, staged
from .words import ALPHANUMERIC, blocks

WINDOW = 13
SHARD_WORDS = 1_000_000
"""Words of the items that one automaton holds; more items make more automata, one pass over the documents each."""


class ItemAutomaton:
    """Generalised suffix automaton of items, each a list of word ids."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        held: list[set[str]] = [set()]
        whole: dict[int, set[str]] = {}
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                held += [set() for _ in range(len(self.next) - len(held))]
        for item, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                held[state].add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, set()).add(item)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                held[self.link[state]] |= held[state]
        # what a match ending in a state proves: (length of a window, items that hold it), shortest last
        self.proves: list[list[tuple[int, frozenset]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            shorter = self.length[self.link[state]]
            own = []
            if state in whole:
                own.append((self.length[state], frozenset(whole[state])))
            if shorter < window <= self.length[state]:
                own.append((window, frozenset(held[state])))
            self.proves[state] = own + self.proves[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the state of what precedes it in the item, and return its state."""
        if (there := self.next[last].get(word)) is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            there = self.next[last][word]
            self.link[state] = there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        return state

    def _split(self, last: int, word: int, there: int) -> int:
        """Give the shorter strings of a state one of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[there]), self.link[there])
        self.link[there] = copy
        while last >= 0 and self.next[last].get(word) == there:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, frozenset]]:
        """(first word, end, items) of every window that occurs in a row of word ids."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            for length, items in self.proves[state]:
                if length <= matched:
                    yield at - length, at, items


def item_words(text: bytes) -> list[bytes]:
    """The words of one text, A-Z lowered."""
    return [text[s:e].lower() for b in blocks(pa.array([text], pa.binary())) for s, e in zip(*b.words(ALPHANUMERIC)[:2], strict=True)]


def _shards(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items, read in turn and packed into shards of at most SHARD_WORDS words (or one longer item)."""
    shard, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), as_bytes("text").alias("text")).distinct()
    for item, text in rows.toLocalIterator():
        words = item_words(bytes(text))
        if item is None or not words:
            continue
        if shard and size + len(words) > SHARD_WORDS:
            yield shard
            shard, size = [], 0
        shard.append((item, words))
        size += len(words)
    yield shard


def _search(docs: DataFrame, shard: list[tuple[str, list[bytes]]], window: int) -> DataFrame:
    """Per document its words, the byte ranges hit, and the items found, for one shard of items."""
    ids: dict[bytes, int] = {}
    for _, words in shard:
        for word in words:
            ids.setdefault(word, len(ids))
    shared = docs.sparkSession.sparkContext.broadcast(
        {"items": [(item, [ids[w] for w in words]) for item, words in shard], "ids": ids})
    least = min([window, *(len(words) for _, words in shard)])

    def scan(batch: pa.RecordBatch) -> dict:
        store = shared.value  # lives as long as the worker
        if "automaton" not in store:
            store["automaton"] = ItemAutomaton(store["items"], window)
            known = pa.array(list(store["ids"]), pa.binary())
            store["known"] = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
                b.hashes(b.bounds[:-1], b.bounds[1:], False) for b in blocks(known)]))
        automaton, known, words_of = store["automaton"], store["known"], store["ids"]
        out: dict = {"doc_id": batch.column("doc_id"), "n_words": [], "hit_words": [], "hit_bytes": [], "items": []}
        for b in blocks(batch.column("text")):
            starts, ends, first = b.words(ALPHANUMERIC)
            n = len(b.bounds) - 1
            hit: list[dict[int, int]] = [{} for _ in range(n)]
            items: list[set[str]] = [set() for _ in range(n)]
            if len(known) and len(starts):
                h = b.hashes(starts, ends, True)
                near = known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h
                breaks = np.flatnonzero(np.diff(np.concatenate([[0], near, [0]])))
                cuts = first[1:-1][near[np.minimum(first[1:-1], len(near) - 1)] & (first[1:-1] < len(near)) & (first[1:-1] > 0)]
                cuts = np.unique(cuts[near[cuts - 1]])
                edges = np.sort(np.concatenate([breaks, cuts, cuts]))
                froms, tos = edges[::2], edges[1::2]
                long = tos - froms >= least
                texts = np.searchsorted(first, froms, "right") - 1
                raw = b.data.tobytes() if long.any() else b""
                for lo, hi, k in zip(froms[long].tolist(), tos[long].tolist(), texts[long].tolist(), strict=True):
                    row = [words_of.get(raw[s:e].lower(), -1) for s, e in zip(starts[lo:hi].tolist(), ends[lo:hi].tolist(), strict=True)]
                    for a, z, found in automaton.hits(row):
                        items[k] |= found
                        hit[k][lo + a] = max(hit[k].get(lo + a, 0), lo + z)
            for k in range(n):
                spans: list[list[int]] = []
                for a in sorted(hit[k]):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], hit[k][a])
                    else:
                        spans.append([a, hit[k][a]])
                out["n_words"].append(int(first[k + 1] - first[k]))
                out["hit_words"].append([int(x - first[k]) for s in spans for x in s])
                out["hit_bytes"].append([int(x - b.bounds[k]) for a, z in spans for x in (starts[a], ends[z - 1])])
                out["items"].append(sorted(items[k]))
        return out

    return map_batches(docs, scan, "doc_id long, n_words long, hit_words array<long>, hit_bytes array<long>, items array<string>")


def _union(spans: list[int]) -> list[list[int]]:
    """Merge ranges given as from, to, from, to, ..."""
    merged: list[list[int]] = []
    for a, z in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], z)
        else:
            merged.append([a, z])
    return merged


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """One row per document: n_words, n_hit, n_items, items_sha256, contaminated and hit_bytes.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are ignored.  A document is
    contaminated when at least one in so many of its words is hit.  `hit_bytes` lists the hit UTF-8 ranges
    (from, to, from, to, ...).  Null and empty texts have no words, and items without words match nothing.
    Items with equal text each count; an empty benchmark hits nothing.  doc_id must be unique if the items
    need more than one automaton.
    """
    docs = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    parts = [staged(_search(docs, shard, window), "overlap") for shard in _shards(benchmark)]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("hit_words", "hit_bytes", "items")])

    def digest(batch: pa.RecordBatch) -> dict:
        items = [sorted(set(x)) for x in batch.column("items").to_pylist()]
        hits = [sum(z - a for a, z in _union(x)) for x in batch.column("hit_words").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"), "n_hit": hits, "n_items": [len(x) for x in items],
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items],
                "contaminated": [h > 0 and h * one_in >= n for h, n in zip(hits, batch.column("n_words").to_pylist(), strict=True)],
                "hit_bytes": [[x for s in _union(y) for x in s] for y in batch.column("hit_bytes").to_pylist()]}

    return map_batches(found, digest, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                                      "contaminated boolean, hit_bytes array<long>")


def cut(text: str, ranges: list[int]) -> str:
    """A text without the given UTF-8 ranges (from, to, from, to, ...), which are sorted and apart."""
    raw = text.encode()
    edges = [0, *ranges, len(raw)]
    return b"".join(raw[a:z] for a, z in zip(edges[::2], edges[1::2], strict=True)).decode()


def cut_overlap(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """`docs` without the passages that `find_overlap` found for each doc_id; n_chars follows the text.

    doc_id must be unique.  Documents without hits stay as they are.
    """
    hits = staged(overlap.where("size(hit_bytes) > 0").select(F.col("doc_id").alias("of_doc"), F.col("hit_bytes").alias("of_ranges")), "overlap-cuts")

    @F.pandas_udf("string")
    def without(text: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or t is None else cut(t, list(r)) for t, r in zip(text, ranges, strict=True)], dtype=object)

    changed = docs.join(hits, F.col("doc_id") == F.col("of_doc"), "left").withColumn("text", without("text", "of_ranges"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("of_ranges").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)
