"""Main text of web pages by a graphical model on the tree of their elements.

Each block element is a node that belongs to the article or not.  A node's tag, names, links and text speak
for either; a potential between parent and child says how often membership carries on.  Messages passed from
the leaves to the root and back (sum-product) give every node its exact marginal probability.  All
potentials are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled_pages import labelled_pages
from .staging import map_batches

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(>|\Z)|<(/?)([A-Za-z][^\s/>]*)([^>]*)(>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|data-main|data-other)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[a-z]+")

UNSEEN = {"script", "style", "noscript", "template", "iframe", "svg", "math", "textarea", "title", "object", "canvas", "head"}
"""Elements whose content is never part of a page's text."""
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
"""Elements that hold no tags: they end at their own end tag."""
HEAD = {"html", "head", "title", "meta", "link", "base", "basefont", "bgsound", "script", "style", "noscript", "noframes", "template"}
"""Elements that can stand in a head or before it; any other, and any text, ends an open head."""
DRAWN = {"svg", "math"}
"""Elements that a "/" at the end of their start tag closes, like all elements inside them."""
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
FRAMES = {"#page", "html", "body"}
"""Elements that hold whole pages and never belong to an article themselves; a run of text right in them is a node of its own."""
BARE = "#text"
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
"""Open elements that a start tag ends; any block also ends an open paragraph."""


class Node:
    __slots__ = ("tag", "names", "parent", "chars", "link_chars", "main")

    def __init__(self, tag: str, names: tuple[tuple[str, ...], ...], parent: int, main: bool):
        self.tag, self.names, self.parent, self.main = tag, names, parent, main
        self.chars = self.link_chars = 0


def read_page(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, and the text blocks between their tags, each with its element."""
    nodes, blocks = [Node("#page", (), -1, False)], []
    open_tags: list[tuple[str, int]] = []  # name, node (of the block it stands in)
    count: Counter[str] = Counter()
    text: list[str] = []
    here = links = unseen = at = bare = 0
    bare_main = False

    def flush() -> None:
        nonlocal bare
        if text and (block := " ".join(html.unescape("".join(text)).split())):
            blocks.append((bare or here, block))
        text.clear()
        bare = 0

    def close(name: str) -> None:
        nonlocal here, links, unseen
        while True:
            tag, _ = open_tags.pop()
            count[tag] -= 1
            links -= tag == "a"
            unseen -= tag in UNSEEN
            if tag not in INLINE:
                flush()
                here = nodes[here].parent
            if tag == name:
                return

    while True:
        found = _TAG.search(page, at)
        piece = page[at:found.start() if found else len(page)]
        if count["head"] and open_tags[-1][0] == "head" and piece.strip():
            close("head")
        if piece and not unseen:
            text.append(piece)
            size = len(piece.strip())
            if size and not bare and nodes[here].tag in FRAMES:
                nodes.append(Node(BARE, (), here, bare_main))
                bare = len(nodes) - 1
            nodes[bare or here].chars += size
            if links:
                nodes[bare or here].link_chars += size
        if not found:
            break
        at = found.end()
        end, tag, names, stop = found.group(1, 2, 3, 4) if found[2] else found.group(5, 6, 7, 8)
        if not tag or not stop:
            continue
        tag = tag.lower()
        if end:
            if count[tag]:
                close(tag)
            continue
        if count["head"] and open_tags[-1][0] == "head" and tag not in HEAD:
            close("head")
        if names.endswith("/") and (tag in DRAWN or count["svg"] or count["math"]):
            continue
        if tag == "br":
            text.append(" ")
        if tag in VOID:
            if tag == "hr":
                flush()
            continue
        if tag not in INLINE:
            if count["p"]:
                close("p")
            for other in CLOSES.get(tag, ()):
                if count[other] and any(t == other for t, _ in open_tags[-3:]):
                    close(other)
            flush()
            marks, words = set(), []
            for key, value in _NAMES.findall(names) if names else ():
                marks.add(key.lower())
                words += [tuple(_WORD.findall(name)) for name in value.lower().split()]
            main = nodes[here].main if not marks & {"data-main", "data-other"} else "data-main" in marks
            if tag in FRAMES:
                main, bare_main = False, main
            nodes.append(Node(tag, tuple(dict.fromkeys(words)), here, main))
            here = len(nodes) - 1
        open_tags.append((tag, here))
        count[tag] += 1
        links += tag == "a"
        unseen += tag in UNSEEN
        if tag in RAW:
            stop_at = re.compile(rf"</{tag}\b", re.I).search(page, at)
            at = stop_at.start() if stop_at else len(page)
    flush()
    return nodes, blocks


def _shape(node: Node) -> str:
    """Length of a node's own text and the share of it that is links; judged among nodes of the same tag."""
    return f"{node.tag} {len(str(node.chars)) if node.chars else 0} {int(4 * node.link_chars / node.chars) if node.chars else 0}"


def _words(node: Node, known: dict | None = None) -> list[str]:
    """The telling words of a node's names, or the mark of an element that has none.

    A name of mostly unknown words, such as a page's subject, says nothing.
    """
    words = [w for name in node.names if known is None or 2 * sum(w in known for w in name) >= len(name) for w in name if known is None or w in known]
    return [*dict.fromkeys(words)] or [f"{node.tag} unnamed"]


def _framed(nodes: list[Node], node: Node) -> bool:
    return nodes[node.parent].tag in FRAMES


def train(pages: list[str]) -> dict:
    """Count the potentials on labelled pages.

    `odds`: log odds of each name and text shape.  `enters`: for each tag, the chance that such an element is
    part of the article if its parent is not, and if it is.  Elements right below the body have chances of
    their own.  Rare tags lean on the chance over all tags.
    """
    seen, tags, follows = Counter(), Counter(), Counter()
    for page in pages:
        nodes, _ = read_page(page)
        for node in nodes[1:]:
            seen.update((name, node.main) for name in (_shape(node), *_words(node)))
            tags[node.tag, node.main] += 1
            for tag in (node.tag, ""):
                follows[tag, _framed(nodes, node), nodes[node.parent].main, node.main] += 1
    odds = {}
    for name, _ in [*seen]:
        tag = name.split()[0] if " " in name else None
        main, other = ((seen[name, m] + 0.2) / (tags[tag, m] + 1 if tag else 1) for m in (True, False))
        odds[name] = math.log(main / other)

    def chance(tag: str, framed: bool, parent: bool, lean: float) -> float:
        return (follows[tag, framed, parent, True] + lean) / (follows[tag, framed, parent, True] + follows[tag, framed, parent, False] + 1)

    usual = {(f, a): chance("", f, a, 0.5) for f in (False, True) for a in (False, True)}
    return {"odds": odds, "enters": {(tag, f): (chance(tag, f, False, usual[f, False]), chance(tag, f, True, usual[f, True]))
                                     for tag in {t for t, *_ in follows} for f in (False, True)}}


def marginals(nodes: list[Node], model: dict) -> list[float]:
    """Probability that each node belongs to the article: one pass of messages up the tree and one down."""
    odds, enters = model["odds"], model["enters"]
    chances = [enters.get((n.tag, f := _framed(nodes, n)), enters["", f]) for n in nodes]
    # ratios of main to other; frames are never part of it
    belief = [1e-9 if n.tag in FRAMES else math.exp(max(-30.0, min(30.0, odds.get(_shape(n), 0.0) + sum(odds.get(e, 0.0) for e in _words(n, odds)))))
              for n in nodes]
    up = [1.0] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        b, (enter, stay), p = belief[k], chances[k], nodes[k].parent
        up[k] = (stay * b + 1 - stay) / (enter * b + 1 - enter)
        if nodes[p].tag not in FRAMES:
            belief[p] = max(1e-30, min(1e30, belief[p] * up[k]))
    for k in range(1, len(nodes)):
        if nodes[k].tag not in FRAMES:
            enter, stay = chances[k]
            rest = belief[nodes[k].parent] / up[k]
            belief[k] = max(1e-30, min(1e30, belief[k] * (stay * rest + enter) / ((1 - stay) * rest + 1 - enter)))
    return [b / (1 + b) for b in belief]


def main_text(page: str, model: dict) -> str:
    nodes, blocks = read_page(page)
    likely = marginals(nodes, model)
    return "\n".join(text for node, text in blocks if likely[node] >= 0.5)


def extract_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    `pages` needs page_id, url and html; other columns are ignored.  White space inside a block becomes one
    space, blocks are joined by line ends.  Null or empty html has an empty text; cut-off pages give the text
    up to the cut; repeated rows each get a row.
    """
    model = train(labelled or labelled_pages())

    def extract(batch: pa.RecordBatch) -> dict:
        texts = [main_text(p or "", model) for p in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": [*map(len, texts)]}

    return map_batches(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")), extract,
                       "page_id long, url string, text string, n_chars long")
