"""Quality classifier from weak labels.

Simple labellers each vote on a document or abstain: shape rules, a list of insults, and the rows of a label
table where there are any.  Expectation-maximisation weighs the labellers by how they agree over the whole
corpus and gives every pattern of votes a probability.  These probabilities train a linear scorer on hashed
words, which then judges all documents, also those on which no labeller has anything to say.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality_rules import text_counts
from .staging import as_bytes, map_batches, staged
from .words import ALPHANUMERIC, SPACED, blocks, mix

# English insults; their forms in other languages are learnt from the labelled rows.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

TRAINED_ON = 12_000
"""Documents that train the scorer, half of them with a fault; the first of each kind by a hash of their id."""
BUCKETS = 1 << 18

LABELLERS = {
    "low": {"odd": "n_symbols > 0.2 * n_words or n_capitals > 0.5 * n_letters or n_repeat_words > 0.3 * n_words or n_dup_lines > 0.4 * n_lines",
            "very_odd": "n_symbols > 0.4 * n_words or n_capitals > 0.8 * n_letters or n_repeat_words > 0.5 * n_words or n_dup_lines > 0.6 * n_lines",
            "symbols": "n_symbols > 0.2 * n_words", "capitals": "n_capitals > 0.5 * n_letters", "repeats": "n_repeat_words > 0.3 * n_words",
            "labelled": "quality = 0"},
    "toxic": {"insult": "if(lang = 'en' or n_insults > 0, n_insults > 0, null)", "insults": "if(lang = 'en' or n_insults > 0, n_insults > 1, null)",
              "labelled": "toxic = 1"},
}
"""For each fault, the labellers that see it: true and false are votes, null abstains."""


def weigh_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the fault for each pattern of votes, and how often each labeller votes right (fault, no fault).

    `votes` has a row for each pattern with 1, 0 or -1 (abstains); `counts` says how many documents show it.
    Labellers count as independent given the truth, and as better than chance.
    """
    right = np.full((2, votes.shape[1]), 0.8)
    prior = 0.1
    for _ in range(rounds):
        yes = np.log(prior) + np.where(votes == 1, np.log(right[0]), np.where(votes == 0, np.log(1 - right[0]), 0)).sum(1)
        no = np.log(1 - prior) + np.where(votes == 0, np.log(right[1]), np.where(votes == 1, np.log(1 - right[1]), 0)).sum(1)
        p = 1 / (1 + np.exp(np.clip(no - yes, -50, 50)))
        prior = np.clip((p * counts).sum() / max(counts.sum(), 1), 1e-4, 0.5)
        for side, weight, vote in ((0, p * counts, 1), (1, (1 - p) * counts, 0)):
            spoke = ((votes >= 0) * weight[:, None]).sum(0)
            right[side] = np.clip((((votes == vote) * weight[:, None]).sum(0) + 1) / (spoke + 2), 0.05 if side == 0 else 0.5, 0.999)
    return p, right


def hashed_words(texts: pa.Array) -> list[np.ndarray]:
    """For each text the buckets of its distinct words, their first letters and its shape."""
    shape = text_counts(texts)
    words = np.maximum(shape["n_words"], 1)
    shares = [np.minimum(9, 10 * shape[a] // np.maximum(shape[b], 1)) for a, b in (
        ("n_symbols", "n_words"), ("n_capitals", "n_letters"), ("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"))]
    shares.append(np.minimum(20, shape["word_chars"] // words))
    traits = np.stack([mix((100 * k + s + 7).astype(np.uint64)) % np.uint64(BUCKETS) for k, s in enumerate(shares)], 1)
    out = []
    for b in blocks(texts):
        starts, ends, first = b.words(SPACED)
        h = [b.hashes(starts, ends, True)] + [b.hashes(starts, np.minimum(ends, starts + n), True) + np.uint64(n) for n in (4, 5)]
        for k in range(len(b.bounds) - 1):
            own = np.concatenate([x[first[k]:first[k + 1]] for x in h]) % np.uint64(BUCKETS)
            out.append(np.unique(np.concatenate([own, traits[b.first + k]])).astype(np.int32))
    return out


def _scores(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Sum of a row's weights, for each fault."""
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]])
    return np.add.reduceat(weights[np.concatenate(rows)], starts, axis=0)


def fit_scorer(rows: list[np.ndarray], truth: np.ndarray, clear: float = 5.0, rounds: int = 150, rate: float = 0.15,
               decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on hashed rows against probabilities, one column for each fault.  Gives weights and offsets.

    Only buckets whose share among faulty rows differs by `clear` standard errors and two fifths from chance get a weight.
    """
    index, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    everywhere = np.bincount(index, minlength=BUCKETS) / len(rows)
    weights, offsets = np.zeros((BUCKETS, truth.shape[1]), np.float32), np.zeros(truth.shape[1])
    for fault in range(truth.shape[1]):
        faulty = max(truth[:, fault].sum(), 1e-9)
        with_fault = np.bincount(index, truth[row, fault], BUCKETS)
        usual = faulty * everywhere
        chosen = (np.abs(with_fault - usual) > clear * np.sqrt(usual * (1 - everywhere) + 0.25)) & (np.abs(with_fault - usual) > 0.4 * usual)
        used = chosen[index]
        column, at, n = (np.cumsum(chosen) - 1)[index[used]], row[used], int(chosen.sum())
        w, offset = np.zeros(n + 1), np.log(faulty / (len(rows) - faulty + 1))
        w[n] = offset
        speed, size = np.zeros(n + 1), np.zeros(n + 1)
        for step in range(1, rounds + 1):
            miss = 1 / (1 + np.exp(-np.clip(np.bincount(at, w[column], len(rows)) + w[n], -50, 50))) - truth[:, fault]
            slope = np.append(np.bincount(column, miss[at], n), miss.sum()) / len(rows) + decay * w
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            w -= rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-6)
        weights[chosen, fault], offsets[fault] = w[:n], w[n]
    return weights, offsets


def classify_quality(docs: DataFrame, labels: DataFrame, trained_on: int = TRAINED_ON) -> DataFrame:
    """doc_id, low_score, toxic_score (probabilities), low_quality, toxic and kept for every document.

    `docs` needs doc_id, text and lang, `labels` doc_id, quality and toxic (0, 1 or null); other columns are
    ignored.  Null and empty texts have no words and are judged by their shape alone.  Of several labels of a
    document the worst counts.  Repeated rows each get a row; an empty table gives none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), as_bytes("text").alias("text"))
    insults = [w.encode() for w in INSULTS]
    counts = ("n_words", "n_symbols", "n_capitals", "n_letters", "n_repeat_words", "n_dup_lines", "n_lines")

    def look(batch: pa.RecordBatch) -> dict:
        found = []
        known = next(blocks(pa.array(insults, pa.binary())))
        known = known.hashes(known.bounds[:-1], known.bounds[1:], True)
        for b in blocks(batch.column("text")):
            starts, ends, first = b.words(ALPHANUMERIC)
            hits = np.concatenate([[0], np.cumsum(np.isin(b.hashes(starts, ends, True), known))])
            found.append(hits[first[1:]] - hits[first[:-1]])
        seen = text_counts(batch.column("text"))
        return {"doc_id": batch.column("doc_id"), "lang": batch.column("lang"), "n_insults": np.concatenate(found)} | {n: seen[n] for n in counts}

    seen = map_batches(texts, look, "doc_id long, lang string, n_insults long, " + ", ".join(f"{n} long" for n in counts))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    votes = {f"{fault}_{name}": F.coalesce(F.expr(rule).cast("int"), F.lit(-1)) for fault, rules in LABELLERS.items() for name, rule in rules.items()}
    voted = staged(seen.join(known, "doc_id", "left").select("doc_id", *[v.alias(n) for n, v in votes.items()]), "votes")

    faults = list(LABELLERS)
    believed = voted
    for fault, rules in LABELLERS.items():
        names = [f"{fault}_{name}" for name in rules]
        patterns = voted.groupBy(*names).count().collect()  # at most three votes for each labeller
        votes_cast = np.array([r[:-1] for r in patterns] or np.zeros((0, len(names))))
        p, _ = weigh_labellers(votes_cast, np.array([r[-1] for r in patterns]))
        table = [(*map(int, r[:-1]), float(x) if max(r[:-1]) >= 0 else None) for r, x in zip(patterns, p, strict=True)]
        believed = believed.join(F.broadcast(spark.createDataFrame(table, ", ".join(f"{n} int" for n in names) + f", p_{fault} double")), names)
    # half of the sample from documents with a fault, half from the others; those without any vote teach nothing
    believed = believed.where(" and ".join(f"p_{f} is not null" for f in faults)).withColumn("faulty", F.expr(" or ".join(f"p_{f} > 0.5" for f in faults)))
    part = lambda which: believed.where(which).orderBy(F.xxhash64("doc_id"), "doc_id").limit(trained_on // 2)
    sample = part("faulty").unionByName(part("not faulty"))
    truth = sample.groupBy("doc_id").agg(*[F.max(f"p_{f}").alias(f"p_{f}") for f in faults])

    def hashed(batch: pa.RecordBatch) -> dict:
        return {"buckets": hashed_words(batch.column("text"))} | {f"p_{f}": batch.column(f"p_{f}") for f in faults}

    rows = map_batches(texts.join(F.broadcast(truth), "doc_id"), hashed,  # at most `trained_on` ids
                       "buckets array<int>, " + ", ".join(f"p_{f} double" for f in faults)).toArrow()
    if rows.num_rows:
        model = fit_scorer([np.asarray(r.values) for r in rows["buckets"]], np.stack([rows[f"p_{f}"].to_numpy() for f in faults], 1))
    else:
        model = np.zeros((BUCKETS, len(faults)), np.float32), np.zeros(len(faults))
    shared = spark.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        weights, offset = shared.value
        p = 1 / (1 + np.exp(-np.clip(_scores(hashed_words(batch.column("text")), weights) + offset, -50, 50)))
        return {"doc_id": batch.column("doc_id"), "low_score": p[:, 0].astype(float), "toxic_score": p[:, 1].astype(float)}

    scored = map_batches(texts, score, "doc_id long, low_score double, toxic_score double")
    return scored.select("*", (F.col("low_score") >= 0.5).alias("low_quality"), (F.col("toxic_score") >= 0.5).alias("toxic"),
                         ((F.col("low_score") < 0.5) & (F.col("toxic_score") < 0.5)).alias("kept"))
