"""Link texts whose sets of word n-grams are nearly equal.

A text can only link if nearly all of its n-grams also stand in some other text.  A share of the n-grams,
chosen by hash, already rules out most texts, so that whole sets are built for few.  Among those, a text's
rarest n-grams lead to all texts that it may link with; texts that hang together this way form a block.
Within a block an inverted index is searched for texts with enough n-grams in common: the short lists are
merged and counted, the long lists only probed for what the short ones leave (DivideSkip).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .staging import as_bytes, map_batches, staged
from .words import SPACED, blocks, mix, windows

TASK_SHINGLES = 1_500_000
"""Shingles that one task searches together; larger blocks are cut, and every two cuts are searched in a task."""


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `width` words; a shorter text is one run."""
    sets = []
    for b in blocks(texts):
        starts, ends, first = b.words(SPACED)
        h = b.hashes(starts, ends, True)
        runs, bounds = windows(h, first, width)
        for k in range(len(b.bounds) - 1):
            own = runs[bounds[k]:bounds[k + 1]]
            if not len(own) and (words := h[first[k]:first[k + 1]]).size:
                own = windows(words, np.array([0, len(words)]), len(words))[0] + np.uint64(len(words))
            sets.append(np.unique(own))
    return sets


def search_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set one set that stands for all that hang together with it by links, searched with DivideSkip.

    Sets link when 100 * intersection >= percent * union.  A set first tries a near one and the hub of its group;
    whatever it then hangs together with is left out of the counts.  The long lists are probed for few candidates,
    and counted like the short ones for many, so that a large group of near copies stays cheap.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    m = len(sets)
    names, shingle = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    owner = np.repeat(np.arange(m), sizes)
    pairs = np.sort(shingle.astype(np.int64) * m + owner)  # the inverted lists, one after the other
    holder = pairs % m
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    root, members = np.arange(m), {k: [k] for k in range(m)}
    hub = np.arange(m)  # of each root: the set that the last member to join had most in common with

    def counted(low: np.ndarray, high: np.ndarray, apart_from: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets in some stretches of the lists, without one group, and how often each stands there."""
        met = np.concatenate([holder[a:b] for a, b in zip(low, high)])
        met = met[root[met] != apart_from]
        if len(met) < m // 8:
            return np.unique(met, return_counts=True)
        times = np.bincount(met)
        found = np.flatnonzero(times)
        return found, times[found]

    def probed(lists: np.ndarray, found: np.ndarray) -> np.ndarray:
        """How many of the lists hold each set."""
        keys = lists[:, None] * m + found
        return (pairs[np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)] == keys).sum(axis=0)

    def join(q: int, found: np.ndarray, common: np.ndarray) -> None:
        near = 100 * common >= percent * (sizes[q] + sizes[found] - common)
        linked = found[near]
        for other in np.unique(root[linked]):
            small, large = sorted((int(other), int(root[q])), key=lambda r: len(members[r]))
            if small != large:
                root[members[small]] = large
                members[large] += members.pop(small)
        if len(linked):
            hub[root[q]] = linked[common[near].argmax()]

    for q in range(1, m):
        need = -(-percent * int(sizes[q]) // 100)
        smallest = np.searchsorted(sizes, need)
        if smallest >= q:
            continue
        mine = shingle[bounds[q]:bounds[q + 1]].astype(np.int64)
        # each list between the smallest set that can link and q itself
        low, high = np.searchsorted(pairs, mine * m + smallest), np.searchsorted(pairs, mine * m + q)
        lengths = high - low
        held = lengths > 0
        if held.sum() < need:
            continue
        nearest, times = np.unique(holder[high[held] - 1], return_counts=True)
        nearest = nearest[times.argmax()]
        first = np.array([hub[root[nearest]], nearest])
        join(q, first, probed(mine, first))
        by_length = np.argsort(lengths, kind="stable")
        n_long = min(need - 1, int(need / (0.01 * np.log2(max(2, lengths.max())) + 1)))
        short, long = by_length[:len(mine) - n_long], by_length[len(mine) - n_long:]
        found, common = counted(low[short], high[short], root[q])
        enough = common >= need - n_long
        found, common = found[enough], common[enough]
        if len(found) * n_long * 20 < lengths[long].sum():
            join(q, found, common + probed(mine[long], found))
        elif len(found):
            join(q, *counted(low, high, root[q]))
    back = np.empty(m, np.int64)
    back[order] = order[root]
    return back


def link_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document.

    `docs` needs doc_id (unique) and text; other columns are ignored.  Words end at white space and A-Z count as
    a-z.  Texts link when 100 * common shingles >= percent * all shingles of both.  Null and empty texts have no
    shingles and link with nothing.  Rows that repeat a doc_id are one document, of their longest set.  An empty
    table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    one_in = max(1, 40 // (100 - percent)) if percent < 100 else 1

    def outline(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column("text"), width)
        return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets],
                "low": [int(s.sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0 for s in sets],
                "high": [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0 for s in sets],
                "some": [(s[s % np.uint64(one_in) == 0]).astype(np.int64) for s in sets]}

    outlines = staged(map_batches(texts, outline, "doc_id long, n_shingles long, low long, high long, some array<long>"), "shingle-outlines")
    # equal sets are one: the smallest document stands for all
    same = ["n_shingles", "low", "high"]
    firsts = outlines.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = staged(outlines.drop("some").join(firsts, same).where("doc_id != first").select("doc_id", "first").distinct(), "equal-texts")

    distinct = outlines.where("n_shingles > 0").join(copies, "doc_id", "left_anti")
    alone = (distinct.select("doc_id", F.explode("some").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
             .where("n = 1").groupBy("doc_id").agg(F.count("*").alias("n_alone")))
    may_link = staged(distinct.select("doc_id", "n_shingles").join(alone, "doc_id", "left")
                      .where(f"coalesce(n_alone, 0) * 100 <= {100 - percent} * n_shingles").select("doc_id"), "may-link")

    whole = lambda batch: {"doc_id": batch.column("doc_id"), "shingles": [s.astype(np.int64) for s in shingle_sets(batch.column("text"), width)]}
    sets = staged(map_batches(texts.join(may_link, "doc_id"), whole, "doc_id long, shingles array<long>"), "shingle-sets")

    # a text's rarest shingles, enough that every link shares one of them
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = rows.join(spread, "shingle").groupBy("doc_id").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("known"))
    spare = F.size("known") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    leads = staged(shared.where(spare > 0).select("doc_id", F.explode(F.slice("known", F.lit(1), spare)).alias("k")).select("doc_id", "k.shingle"), "leads")
    hubs = leads.groupBy("shingle").agg(F.min("doc_id").alias("root"), F.max("doc_id").alias("last")).where("root != last").drop("last")
    blocks_of = components(leads.join(hubs, "shingle").select(F.col("doc_id").alias("node"), "root"))
    members = staged(blocks_of.unionByName(blocks_of.select(F.col("root").alias("node"), "root").distinct())
                     .join(sets.select(F.col("doc_id").alias("node"), F.size("shingles").alias("n")), "node"), "blocks")

    cuts = members.groupBy("root").agg(F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("cuts"))
    cut = members.join(cuts, "root").withColumn("cut", F.pmod(F.xxhash64("node"), "cuts").cast("int"))
    tasks = cut.select(F.col("node").alias("doc_id"), F.col("root").alias("block"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("cuts") - 1), lambda o: F.struct(F.least(o, "cut").alias("a"), F.greatest(o, "cut").alias("b")))).alias("t"))

    def search(table: pa.Table) -> pa.Table:
        found = search_block([np.asarray(s.values).view(np.uint64) for s in table["shingles"]], percent)
        ids = table["doc_id"].to_numpy()
        return pa.table({"node": ids, "root": ids[found]})

    links = tasks.join(sets, "doc_id").groupBy("block", "t").applyInArrow(search, "node long, root long").where("node != root")
    linked = components(links)

    reached = (outlines.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(copies, "doc_id", "left")
               .withColumn("node", F.coalesce("first", "doc_id")).join(linked, "node", "left"))
    return reached.select("doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id"))
