"""Main text of web pages, from a probabilistic model of their element tree.

Every element and every run of text is a node that is main text or not. A node's
own looks (tag, class names, length, links) speak for one or the other, and a
potential on each edge says how often a child is like its parent. Sum-product
message passing, once up from the leaves and once down from the root, gives each
run of text its exact marginal probability; runs above one half are kept. All
potentials are counted in labelled pages.

Pages are parsed without recursion, so neither depth nor broken markup matters.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.llm.labelled_pages import labelled_pages
from lakeloom.llm.tables import text_slices

#: Elements that flow within a line of text; all others begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("annotation annotation-xml iframe noscript object script select style svg template textarea title".split())
#: What can stand in the head; anything else ends it, as its tags may be left out.
HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Their content is text up to the end tag, whatever it looks like.
RAW = frozenset("script style textarea title iframe noscript".split())
#: An element here ends an open one of the same set, up to the given container.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
_BODY = re.compile(r"(?=<body[\s>])", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.IGNORECASE)
_MAIN = re.compile(r"\bmain(?:=(no))?(?=\s|$)")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """An element, or a run of text (``tag`` is ``#text``)."""

    parent: int
    tag: str
    attributes: str = ""
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def parse(page: str) -> list[Node]:
    """The blocks of a page and their runs of text, parents before children."""
    nodes = [Node(-1, "html")]
    open_ = [0]
    run: Node | None = None
    links = 0
    skip = ""
    depth = 0
    in_head = False
    at = 0
    while at <= len(page):
        found = _MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at and not skip and not (in_head and page[at:end].isspace()):
            in_head = False
            if run is None:
                run = Node(open_[-1], "#text")
                nodes.append(run)
            piece = page[at:end]
            run.pieces.append(piece)
            if links:
                run.linked += len(piece)
        if not found:
            break
        at = found.end()
        close, tag, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if skip:
            if tag == skip:
                depth += -1 if close else 1
                if depth <= 0:
                    skip = ""
            continue
        if tag == "head":
            in_head = not close and len(open_) == 1
            run = None if in_head else run
            continue
        in_head = in_head and tag in HEAD
        if tag in HIDDEN and not attributes.endswith("/"):
            if close:
                continue
            if tag in RAW:
                # Without an end tag, the body at least is not part of it.
                stop = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at) or _BODY.search(page, at)
                at = stop.end() if stop else len(page)
            else:
                skip, depth = tag, 1
            run = None if tag not in ("annotation", "annotation-xml", "script", "style", "svg", "noscript", "template") else run
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if close else 1
            elif tag in ("br", "wbr") and tag == "br" and run is not None:
                run.pieces.append(" ")
            continue
        run = None
        links = 0
        if close:
            for place in range(len(open_) - 1, 0, -1):
                if nodes[open_[place]].tag == tag:
                    del open_[place:]
                    break
            continue
        if tag in ("html", "body") and any(nodes[n].tag == tag for n in open_):
            continue
        if nodes[open_[-1]].tag == "p":
            open_.pop()
        if tag in SIBLINGS:
            same, within = SIBLINGS[tag]
            for place in range(len(open_) - 1, 0, -1):
                if nodes[open_[place]].tag in within:
                    break
                if nodes[open_[place]].tag in same:
                    del open_[place:]
                    break
        if tag not in VOID:
            nodes.append(Node(open_[-1], tag, attributes))
            open_.append(len(nodes) - 1)
    for node in nodes:
        if node.pieces:
            text = "".join(node.pieces)
            node.text = " ".join((html.unescape(text) if "&" in text else text).split())
    return nodes


#: Their children are of all kinds, so what they are themselves says nothing.
TOP = frozenset(("html", "body"))


def _place(tag: str, parent: Node) -> str:
    """Name of the edge potential between a tag (``*``: any) and its parent."""
    return f"{tag}<{'top' if parent.tag in TOP else 'element'}"


def element_looks(attributes: str) -> tuple[str, ...]:
    """What an element shows of its purpose beside its tag: the words of its names."""
    names = " ".join(value.strip("\"'") or hidden for value, hidden in _NAMES.findall(attributes))
    return tuple(sorted({part.lower().rstrip("s") for part in _PART.findall(names)}))


def text_looks(node: Node, parent: Node) -> tuple[str, ...]:
    """What a run of text shows: its length, its share of links, its last mark, its place."""
    size = len(node.text)
    share = node.linked / max(1, sum(map(len, node.pieces)))
    return (
        f"size {min(3, size.bit_length() // 2 - 1)}",
        f"links {round(2 * share)}",
        f"sentence {node.text[-1:] in '.!?:;…\"”»'}",
        f"in {parent.tag}",
        f"rights {'©' in node.text}",
    )


class PageModel:
    """Potentials of nodes and edges, counted in labelled pages."""

    #: Weight of what is expected beside what was counted.
    SMOOTHING = 1.0

    def __init__(self, pages: list[str]):
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        totals = [0, 0]
        edges: Counter[tuple[str, int, int]] = Counter()
        for page in pages:
            nodes = parse(page)
            labels = self._labels(nodes)
            for node, label in zip(nodes, labels):
                if label is None or node.parent < 0:
                    continue
                parent = nodes[node.parent]
                looks = text_looks(node, parent) if node.tag == "#text" else element_looks(_MAIN.sub("", node.attributes))
                seen[label].update(looks)
                totals[label] += 1
                for up in (0, 1) if parent.tag in TOP else (labels[node.parent] or 0,):
                    for tag in (node.tag, "*"):
                        edges[_place(tag, parent), up, label] += 1
        s = self.SMOOTHING
        self.odds = {
            look: ((seen[1][look] + s) / (totals[1] + 2 * s)) / ((seen[0][look] + s) / (totals[0] + 2 * s))
            for look in {*seen[0], *seen[1]}
        }
        # P(child is not main text), P(child is main text) for a parent that is not, and for one that is.
        self.edges: dict[str, tuple[tuple[float, float], tuple[float, float]]] = {}
        for place in sorted({place for place, _, _ in edges}, key=lambda name: (not name.startswith("*"), name)):
            general = self.edges.get(f"*{place[place.index('<') :]}", ((0.5, 0.5), (0.5, 0.5)))
            pairs = []
            for up in (0, 1):
                count = [edges[place, up, down] + s * general[up][down] for down in (0, 1)]
                pairs.append((count[0] / sum(count), count[1] / sum(count)))
            self.edges[place] = (pairs[0], pairs[1])
        self._element_odds: dict[str, float] = {}

    @staticmethod
    def _labels(nodes: list[Node]) -> list[int | None]:
        """1 for main text; an element is what most of the text below it is."""
        marks: list[int] = []
        weight = [0] * len(nodes)
        for node in nodes:
            mark = _MAIN.search(node.attributes)
            marks.append(marks[node.parent] if mark is None and node.parent >= 0 else int(bool(mark) and not mark[1]))
        for at in range(len(nodes) - 1, -1, -1):
            weight[at] += len(nodes[at].text) * (1 if marks[at] else -1)
            if at:
                weight[nodes[at].parent] += weight[at]
        return [int(w > 0) if w else None for w in weight]

    def _odds(self, node: Node, parent: Node) -> float:
        if node.tag == "#text":
            looks = text_looks(node, parent)
        else:
            known = self._element_odds.get(node.attributes)
            if known is not None:
                return known
            looks = element_looks(node.attributes)
        odds = 1.0
        for look in looks:
            odds *= self.odds.get(look, 1.0)
        if node.tag == "#text":
            # The looks of a text go together, so they do not count in full.
            odds **= 0.7
        odds = min(max(odds, 1e-6), 1e6)
        if node.tag != "#text" and len(self._element_odds) < 100_000:
            self._element_odds[node.attributes] = odds
        return odds

    def _edge(self, node: Node, parent: Node) -> tuple[tuple[float, float], tuple[float, float]]:
        return self.edges.get(_place(node.tag, parent)) or self.edges[_place("*", parent)]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Exact probability of being main text for each node."""
        below = [1.0] * len(nodes)
        upward = [1.0] * len(nodes)
        edges = [((0.5, 0.5), (0.5, 0.5))] * len(nodes)
        # Everything is kept as odds of 1 against 0, so nothing can underflow.
        for at in range(len(nodes) - 1, -1, -1):
            node = nodes[at]
            below[at] = min(max(below[at] * self._odds(node, nodes[node.parent]), 1e-30), 1e30)
            if at:
                (no_no, no_yes), (yes_no, yes_yes) = edges[at] = self._edge(node, nodes[node.parent])
                upward[at] = (yes_no + yes_yes * below[at]) / (no_no + no_yes * below[at])
                below[node.parent] = min(max(below[node.parent] * upward[at], 1e-30), 1e30)
        belief = below[:]
        for at in range(1, len(nodes)):
            node = nodes[at]
            (no_no, no_yes), (yes_no, yes_yes) = edges[at]
            rest = belief[node.parent] / upward[at]
            belief[at] = below[at] * (no_yes + yes_yes * rest) / (no_no + yes_no * rest)
        return [odds / (1 + odds) for odds in belief]

    def main_text(self, page: str) -> str:
        """Blocks of main text in page order, with an empty line between them."""
        nodes = parse(page)
        chances = self.marginals(nodes)
        return "\n\n".join(node.text for node, chance in zip(nodes, chances) if node.text and chance > 0.5)


@cache
def page_model() -> PageModel:
    """The model of the built-in labelled pages, once for each Python worker."""
    return PageModel(labelled_pages())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, from its whole ``html``.

    White space inside a block is one space, character references are decoded,
    blocks are joined by an empty line. The text is empty for a page that is NULL,
    empty or has no main text. One row per input row; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = page_model()
        for batch in batches:
            addresses = iter(batch.column("url").to_pylist())
            for keys, texts in text_slices(iter([batch]), "page_id", "html"):
                found = [model.main_text(text.decode()) for text in texts]
                urls = [next(addresses) for _ in keys]
                columns = [pa.array(keys, pa.int64()), pa.array(urls, pa.string()), pa.array(found, pa.string())]
                yield pa.record_batch(columns, names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
