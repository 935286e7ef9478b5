"""Quality rules whose limits adapt to each language and source.

Every text gets a few shape figures (share of symbols, capitals, repeated lines, word length).  Their
distribution is kept as a mergeable quantile sketch per language and source; sketches of small groups
are merged into their language's, and those into one for the whole corpus.  A text goes when a figure
lies far outside the middle of its own group.  Texts of under ten words, or of which more than a fifth
are repeated passages, always go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import as_bytes, map_batches, staged
from .words import SPACED, blocks, mix, windows

SHAPES = {"symbol_share": 0.025, "capital_share": 0.05, "repeated_line_share": 0.05, "word_length": 1.0}
"""Figures judged against their group, each with the least spread that a group is taken to have."""

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[[*map(ord, "#*$%&|<>")]] = 1
_CAPITAL, _LETTER = np.zeros(256, np.int64), np.zeros(256, np.int64)
_CAPITAL[65:91] = 1
_LETTER[[*range(65, 91), *range(97, 123)]] = 1
_POINT = (np.arange(256) & 0xC0 != 0x80).astype(np.int64)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _within(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal keys of the same text."""
    return mix(keys + mix(text.astype(np.uint64) + np.uint64(1)))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """COUNTS for each text of a batch.  Lines and five-word runs are compared by 64-bit hashes."""
    found: dict[str, list[np.ndarray]] = {name: [] for name in COUNTS}
    for b in blocks(texts):
        n = len(b.bounds) - 1
        starts, ends, first = b.words(SPACED)
        counts = np.diff(first)
        # lines that hold a word
        cuts = np.flatnonzero(b.data == 10)
        line_starts = np.unique(np.concatenate([b.bounds[:-1], cuts + 1]))
        line_starts = line_starts[line_starts < len(b.data)]
        line_ends = np.minimum(np.append(line_starts[1:], len(b.data)), np.append(cuts, len(b.data))[np.searchsorted(cuts, line_starts)])
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[filled], line_ends[filled]
        line_text = np.searchsorted(b.bounds, line_starts, "right") - 1
        lines = np.bincount(line_text, minlength=n)
        _, once = np.unique(_within(b.hashes(line_starts, line_ends, False), line_text), return_index=True)
        distinct = np.bincount(line_text[once], minlength=n)
        # words inside five-word runs that their text holds twice or more
        runs, bounds = windows(b.hashes(starts, ends, False), first, 5)
        run_text = np.repeat(np.arange(n), np.diff(bounds))
        _, same, times = np.unique(_within(runs, run_text), return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[same] > 1)
        at = again - bounds[run_text[again]] + first[run_text[again]]
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + 5, -1)
        for name, value in zip(COUNTS, (
                counts, _sums(_POINT[b.data] * SPACED[b.data], b.bounds), _sums(_SYMBOL[b.data], b.bounds), lines,
                lines - distinct, _sums(np.cumsum(cover[:-1]) > 0, first), _sums(_CAPITAL[b.data], b.bounds),
                _sums(_LETTER[b.data], b.bounds)), strict=True):
            found[name].append(value)
    return {name: np.concatenate(parts).astype(np.int64) for name, parts in found.items()}


def shape_limits(figures: DataFrame, least_texts: int, width: float) -> DataFrame:
    """Upper limit of each figure per (lang, source), from merged quantile sketches.

    A limit is the median plus `width` times the distance to the upper quartile.  A group's limit is
    blended with that of its language, and a language's with that of all texts: at `least_texts` texts half and half.
    """
    groups = figures.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(name).alias(name) for name in SHAPES])
    groups = staged(groups, "sketches")
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in SHAPES])
    corpus = groups.agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in SHAPES])
    wide = (groups.withColumnRenamed("lang", "group_lang").join(languages, F.col("group_lang").eqNullSafe(F.col("lang")))
            .drop("lang").join(F.broadcast(corpus)))  # one row

    def limit(name: str, spread: float):
        most = F.lit(None).cast("double")
        for sketch in (f"all_{name}", f"lang_{name}", name):  # each narrower group counts by its size
            n = F.kll_sketch_get_n_double(sketch)
            middle = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
            share = n / (n + least_texts)
            own = F.when(n > 0, middle(0.5) + width * F.greatest(middle(0.75) - middle(0.5), F.lit(spread)))
            most = F.coalesce(own * share + most * (1 - share), own, most)
        return most.alias(f"most_{name}")

    return wide.select("group_lang", F.col("source").alias("group_source"), *[limit(n, s) for n, s in SHAPES.items()])


def judge_quality(docs: DataFrame, least_texts: int = 200, width: float = 8.0) -> DataFrame:
    """One row per document: its counts, `base_failed` and `kept`.

    `docs` needs doc_id, text, lang and source; other columns are ignored.  A null or empty text has no
    words and fails.  Null languages and sources form groups of their own.  Repeated rows are judged
    each for itself, and an empty table gives no rows.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in COUNTS)

    def count(batch: pa.RecordBatch) -> dict:
        return {n: batch.column(n) for n in ("doc_id", "lang", "source")} | text_counts(batch.column("text"))

    counted = map_batches(docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                                      as_bytes("text").alias("text")), count, schema)
    words = F.col("n_words")
    figures = staged(counted, "shape").withColumns({
        "symbol_share": F.when(words > 0, F.col("n_symbols") / words),
        "capital_share": F.when(F.col("n_letters") > 0, F.col("n_capitals") / F.col("n_letters")),
        "repeated_line_share": F.when(F.col("n_lines") > 0, F.col("n_dup_lines") / F.col("n_lines")),
        "word_length": F.when(words > 0, F.col("word_chars") / words),
        "base_failed": (words < 10) | (100 * F.col("n_repeat_words") > 20 * words)})
    limits = shape_limits(figures, least_texts, width)
    far_out = F.lit(False)
    for name in SHAPES:
        far_out = far_out | F.coalesce(F.col(name) > F.col(f"most_{name}"), F.lit(False))
    return (figures.join(limits, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~far_out).alias("kept"), *SHAPES, "lang", "source"))
