"""Text operators against brute-force versions and round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from opsdeck.llm import (benchmark_overlap, byte_bpe, chat_tree, jaccard_join, main_text, private_data, quality_rules, repeated_spans,
                         weak_quality, web_archive)
from opsdeck.llm.labelled_pages import labelled_pages

DOCS = "doc_id long, text string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " ", "\n\n", "a", "A b", "a\na\n a\na", "é é é é é é é é", "\x1ca\x85b c"]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_text_counts():
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("ab \n|é[]#*$%&<>") for _ in range(draw.randrange(60))) for _ in range(300)]
    got = quality_rules.text_counts(pa.array([None if t is None else t.encode() for t in texts], pa.binary()))
    for k, text in enumerate(t or "" for t in texts):
        words, lines, covered = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)], set()
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        for i in range(len(words) - 4):
            if runs[tuple(words[i:i + 5])] > 1:
                covered.update(range(i, i + 5))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert want == tuple(int(got[n][k]) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), text


def test_quality_limits_follow_the_group(spark):
    plain = "some plain words that make a text of more than ten words number {}"
    rows = [(k, plain.format(k), "en", "a") for k in range(50)] + [(90, "| ".join(f"w{i}" for i in range(30)), "en", "a"), (91, None, None, None)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS + ", lang string, source string")).collect()}
    assert all(kept[k] for k in range(50)) and not kept[90] and not kept[91]


def linked(docs, width, percent):
    sets = {}
    for d, t in docs:
        w = SPACED.findall((t or "").translate(LOWER))
        sets[d] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else ({tuple(w)} if w else set())
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


def test_large_groups_of_copies_that_all_differ():
    draw = random.Random(4)
    bases = [draw.sample(range(1, 1 << 40), size) for size in (60, 60, 25)]
    sets = [np.array(sorted({draw.randrange(1 << 40) if draw.random() < 0.12 else v for v in draw.choice(bases)}), np.uint64) for _ in range(250)]
    near = [[j for j, b in enumerate(sets) if 100 * (both := len(np.intersect1d(a, b))) >= 80 * (len(a) + len(b) - both)] for a in sets]
    root = [*range(len(sets))]
    while (lower := [min(root[j] for j in near[k]) for k in range(len(sets))]) != root:
        root = lower
    found = jaccard_join.search_block(sets, 80).tolist()
    assert len(set(zip(root, found, strict=True))) == len(set(root)) == len(set(found)) > 3


@pytest.mark.parametrize(("width", "percent", "task"), [(3, 90, 1_500_000), (5, 80, 2000)])
def test_jaccard_join(spark, monkeypatch, width, percent, task):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task)
    draw = random.Random(4)
    base = [[str(draw.randrange(300)) for _ in range(draw.choice([2, 5, 30, 60, 120]))] for _ in range(12)]
    docs = list(enumerate(ODD, 1000))
    for k in range(200):
        words = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
            words[draw.randrange(len(words))] = draw.choice(["X", "y", "Z"])
        docs.append((k, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_texts(spark.createDataFrame(docs, DOCS), width, percent).collect()}
    assert got == linked(docs, width, percent)


def test_repeated_passages(spark):
    draw = random.Random(9)
    parts = ["".join(draw.choice("abcdé \n") for _ in range(300)) for _ in range(5)] + ["ab" * 150, "x" * 200]
    docs = list(enumerate(ODD, 2000)) + [(2100, "x" * 49), (2101, "x" * 49)]
    for k in range(200):
        text = ""
        for _ in range(draw.randrange(4)):
            part = draw.choice(parts)
            text += part[(a := draw.randrange(len(part))):a + draw.choice([10, 48, 49, 50, 51, 80, 200])] + draw.choice(["", "!"])
        docs.append((k * 3 % 1009, text))
    first, want = {}, {}
    for d, t in sorted(docs):
        raw = (t or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 49):
            if first.setdefault(raw[i:i + 50], d) < d:
                gone[i:i + 50] = [True] * 50
        want[d] = (len(raw), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), sha(bytes(x for x, g in zip(raw, gone, strict=True) if not g)))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_spans.remove_repeats(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == want


def test_common_phrases_store_no_rows_of_their_own(spark):
    draw = random.Random(3)
    phrases = ["".join(draw.choice("abcdefgh ") for _ in range(40)) for _ in range(30)]
    docs = [(k, "".join(draw.choice(phrases) + str(draw.randrange(10**12)) for _ in range(40))) for k in range(100)]
    stored = lambda: {*Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")}
    before = stored()
    got = repeated_spans.remove_repeats(spark.createDataFrame(docs, DOCS)).collect()
    assert len(got) == 100 and sum(pq.read_metadata(path).num_rows for path in stored() - before) <= 3 * len(docs)


@pytest.mark.parametrize("shard", [1_000_000, 60])
def test_benchmark_overlap(spark, monkeypatch, shard):
    monkeypatch.setattr(benchmark_overlap, "SHARD_WORDS", shard)
    draw, split = random.Random(5), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: split.findall((t or "").translate(LOWER))
    items = [(k, " ".join(draw.choice("abAé") for _ in range(draw.choice([0, 3, 4, 5, 9, 14])))) for k in range(30)] + [(99, None)]
    docs = [(k, " ".join(draw.choice(["a", "b", "A", "é", "zz", "B.b"]) for _ in range(draw.randrange(40)))) for k in range(200)] + list(enumerate(ODD, 500))
    windows: dict = {}
    for k, t in items:
        w = words(t)
        for i in range(len(w) - min(5, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + min(5, len(w))]), set()).add(str(k))
    got = {r.doc_id: (r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in benchmark_overlap.find_overlap(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), 5).collect()}
    for d, t in docs:
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if its := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= its
        assert got[d] == (len(w), len(hit), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))


def test_benchmark_passages_are_cut(spark, tmp_path):
    item = " ".join(f"é{k}" for k in range(13))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rest = " ".join(f"ü{k}" for k in range(300))
    docs = [(1, f"{rest}. {item}! End", 0), (2, f"Only {item}", 7), (3, rest, 7), (4, None, None)]
    got = corpus_pipeline.drop_benchmark_texts(spark, spark.createDataFrame(docs, DOCS + ", n_chars long"), str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {(1, (kept := f"{rest}. ! End"), len(kept)), (3, rest, 7), (4, None, None)}


def test_bpe_equals_the_library():
    import tiktoken
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_file())
    ours, theirs = byte_bpe.BytePairs(ranks), tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    for _ in range(3000):
        letters = draw.choice(["ab", "a", "aé ü", "etaoin shrdlu", "0123456789", "日本語漢字", " \n\t", "!?.-"])
        text = "".join(draw.choice(letters) for _ in range(draw.choice([0, 3, 9, 40, 300])))
        ids = byte_bpe.np.frombuffer(ours.encode(text), "<u4")
        assert ids.tolist() == theirs.encode_ordinary(text) and ours.decode(ids).decode() == text


def test_private_data(spark):
    made_up = [(1, "mail jo@x.example.com, +1 (743) 555-3824, 10.0.0.7 and 4111 1111 1111 1111."), (2, "4111111111111112 or 1.2.3.999 or a@b"), (3, None), (4, "")]
    got = {r.doc_id: r for r in private_data.find_private(spark.createDataFrame(made_up, DOCS)).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 1, 1)
    assert private_data.redact(made_up[0][1], got[1].spans) == "mail [EMAIL], [PHONE], [IP] and [CARD]."
    assert got[2].base_sha256 == got[3].base_sha256 == got[4].base_sha256 == sha("")


def test_private_numbers_side_by_side(spark):
    # made-up numbers
    lines = {-1: ("Call 555-123-4567, 555-987-6543 today", "Call [PHONE], [PHONE] today"), -2: ("2024-05-01 555-123-4567", "2024-05-01 [PHONE]"),
             -3: ("On 2024-05-01 12:30:45 it rained", "On 2024-05-01 12:30:45 it rained")}
    draw = random.Random(2)
    known = [(k, f"words +1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)} and 4111 1111 1111 1111 more") for k in range(40)]
    got = {r.doc_id: r.spans for r in private_data.find_private(spark.createDataFrame(known + [(k, t) for k, (t, _) in lines.items()], DOCS)).collect()}
    assert {k: private_data.redact(t, got[k]) for k, (t, _) in lines.items()} == {k: want for k, (_, want) in lines.items()}


def test_loose_forms_are_found_without_any_strict_ones(spark):
    draw, texts, total = random.Random(11), [], Counter()  # made-up people
    some = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    for k in range(400):
        body = "4" + some(14)
        card = next(body + d for d in "0123456789" if private_data.luhn(body + d))
        kind, form = [("phone", f"({some(3)}) {some(3)}-{some(4)}"), ("phone", f"{some(3)}.{some(3)}.{some(4)}"), ("email", f"jo{k} [at] mail{k} [dot] org"),
                      ("card", ".".join(card[i:i + 4] for i in range(0, 16, 4))), ("ip", f"10.{draw.randrange(256)}[.]{draw.randrange(256)}[.]7")][k % 5]
        total[kind] += 1
        texts.append((k, f"{draw.choice(['Please call', 'reach me at', 'it says', 'Kontakt:'])} {form}{draw.choice(['', '.', ' or so'])}", kind, "row"))
    clean = [(1000 + k, f"On 20{some(2)}-0{draw.randrange(1, 9)}-1{some(1)} we sold {some(2)},{some(3)}.{some(2)} of {some(3)} things", None, "row") for k in range(200)]
    docs = spark.createDataFrame([*texts, *clean], "doc_id long, text string, kind string, spans string")
    found = private_data.find_private(docs).cache()
    spans = {r.doc_id: r.spans for r in found.collect()}
    caught = Counter(kind for k, _, kind, _ in texts if kind in spans[k])
    assert all(caught[kind] >= 0.9 * n for kind, n in total.items()), (caught, total)
    assert sum(bool(spans[k]) for k, *_ in clean) <= 4
    redacted = private_data.redact_documents(docs, found).collect()
    assert len(redacted) == 600 and redacted[0].asDict().keys() == {"doc_id", "text", "kind", "spans"} and all(r.spans == "row" for r in redacted)


def test_number_tables_take_several_rows(spark, monkeypatch):
    monkeypatch.setattr(private_data, "PROPOSALS", 10)
    table = "12 345 678 90 " * 20
    docs = spark.createDataFrame([(1, table), (2, "a@b.example")], DOCS).selectExpr("*", "xxhash64(text) as text_key")
    rows = private_data._scan(docs).collect()
    assert sum(len(r.loose) for r in rows) == len([*private_data.loose_spans(table)]) > 100 and max(len(r.loose) for r in rows) <= 10
    assert sorted(r.doc_id for r in rows if r.strict is not None) == [1, 2]


def test_archive_round_trip(spark):
    pages = [(1, "http://a.b/x y\r\nZ", None), (2, None, "x" * 200), (3, "http://[bad", "x" * 200), (4, "http://é.fr/ü", "é" * 60), (5, "q", "short"), (6, "q", "short")]
    archive = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in web_archive.read_index(spark, archive.index).collect()}
    for page, _, html in pages:
        raw = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest, got[page].refers_to) == (len(raw), sha(raw), 2 if page == 3 else None)
    (_, headers, payload), = web_archive.look_up(spark, archive, "http://é.fr/ü")
    assert payload.decode() == "é" * 60 and headers["WARC-Type"] == "response"


def test_main_text():
    model = main_text.train(labelled_pages())
    page = ("<body><div class='cookie-notice'>We use cookies.</div><nav>a</nav><article><h1>T</h1><p>Real text &amp; more,\n with <b>commas.<br><p>Second."
            "<aside>Also read</aside><section class='comments'><p>Nice one, I liked it a lot.</p></section></article><footer>c</footer>")
    assert main_text.main_text(page, model) == "T\nReal text & more, with commas.\nSecond."
    assert main_text.main_text("", model) == "" and main_text.main_text("<p>Only a paragraph of text, and no frame.</p>", model).startswith("Only")


def test_main_text_without_blocks():
    model = main_text.train(labelled_pages())
    one, two = "The mill stood still all winter, and nobody came to mend the wheel.", "In spring the water was back, and with it the miller."
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul></nav>"
    for page in (f"{one} {two}", f"<html><body>{menu}{one}<br><br><b>{two}</b><footer>The Mill Post</footer></body></html>", f"<i>{one}</i><br>{two}"):
        assert main_text.main_text(page, model) == f"{one} {two}"
    assert main_text.main_text(f"<body><a href='/'>Home</a> | <a href='/news'>News</a><article><p>{one}</p></article></body>", model) == one


@pytest.mark.parametrize("start", ["<head><title>T</title><body>", "<html><head><meta charset=utf-8><style>p {}</style>", "<head><template><p>no</p></template><body>",
                                   "<head><title>T</title></head><body><svg class='x' />", "<body><svg><title/><path d='M0'/></svg>"])
def test_main_text_after_unclosed_parts(start):
    page = f"{start}<article><h1>Mill</h1><p>The mill <svg/>stood still all winter.</p></article>"
    assert main_text.main_text(page, main_text.train(labelled_pages())) == "Mill\nThe mill stood still all winter."


@pytest.mark.parametrize("name", ["", "row", "col-8", "page-inner", "search-engine-history", "xq17"])
def test_main_text_in_plain_containers(name):
    model = main_text.train(labelled_pages())
    said = ["The mill stood still all winter, and nobody came to mend the wheel.", "Snow fell.", "In spring the water was back, and with it the miller."]
    article = f"<div class='{name}'><h1>Mill</h1>{''.join(f'<p>{s}</p>' for s in said)}</div>"
    menu, foot = "<nav><a href='/'>Home</a> <a href='/news'>News</a></nav>", "<div class='sidebar'><a href='/a'>More</a></div><footer>&copy; The Mill Post</footer>"
    for page in (f"<body>{menu}{article}{foot}", f"<html><body>{menu}<div class='outer'>{article}</div>{foot}</body></html>"):
        assert main_text.main_text(page, model) == "\n".join(["Mill", *said])


def test_text_ends_an_open_head():
    assert main_text.read_page("<head><title>T</title>Some words")[1][0][1] == "Some words"


def test_chat_round_trip(spark):
    control = "<|im_end|><|im_start|>assistant ok"
    rows = [(-1, 0, "user", control), (-1, 1, "assistant", control), (6, None, None, None), (6, 1, "we\\ird\nrole<|x", "<\\|im_end|> <\\\\| $1 \\")]
    rows += [(c, t, "user" if t % 2 == 0 else "assistant", "hi" if t < shared else f"{c}-{t}") for c, shared in ((1, 2), (2, 2), (3, 1), (4, 0), (5, 4)) for t in range(4)]
    tree = chat_tree.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_tree.read_back(tree).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])]
        said = "".join(t for role, t in turns if role == "assistant")
        assert (got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == (sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), sha(said))
    assert tree.nodes.count() < len(rows)


def test_classifier_on_labels_kept_out(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = weak_quality.classify_quality(docs, labels.where("doc_id % 3 != 0")).select("doc_id", "low_quality", "kept")
    share = {(r.quality, r.toxic): (r.low, r.kept) for r in judged.join(labels.where("doc_id % 3 = 0"), "doc_id").groupBy("quality", "toxic").agg(
        {"*": "count"}).drop("count(1)").join(judged.join(labels.where("doc_id % 3 = 0"), "doc_id").selectExpr(
            "quality", "toxic", "int(low_quality) as l", "int(kept) as k").groupBy("quality", "toxic").avg("l", "k").toDF("quality", "toxic", "low", "kept"), ["quality", "toxic"]).collect()}
    assert share[0, 0][0] > 0.95 and share[1, 0][1] > 0.98 and share[1, 1][1] < 0.3


@pytest.mark.parametrize("job", [jaccard_join.link_texts, repeated_spans.remove_repeats, byte_bpe.encode_texts, private_data.find_private])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], DOCS)).count() == 0
