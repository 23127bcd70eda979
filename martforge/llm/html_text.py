"""Main text of web pages by minimum cut.

A page is cut into blocks of text.  A linear classifier over a block's
ancestors, links and sentences gives the cost of calling it content or
boilerplate; these costs are the capacities to the two terminals of a graph.
Neighbours on the page are tied by edges that are stronger the closer they are
in the document tree.  The minimum cut labels all blocks at once, so a short
paragraph inside an article stays with it.  A second cut keeps what the first
one kept and adds ties between siblings, which can only bring in more of them.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from html.parser import HTMLParser
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common

#: Elements that begin and end a block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements whose text is never shown as part of the page's prose.
UNSEEN = frozenset("""script style template noscript title head textarea select option button svg iframe object canvas annotation
    annotation-xml""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element of these kinds ends when one of the named elements begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
#: Log-odds of content given an enclosing element, and given a word of its class, id or role.
ELEMENT_WEIGHT = {"article": 5, "main": 4, "nav": -7, "footer": -7, "aside": -7, "form": -7, "menu": -7, "dialog": -7,
                  "header": -5, "search": -7, "fieldset": -5}
NAME_WEIGHT = {w: -7 for w in """ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar
    comment comments disqus cookie cookies consent notice notices alert newsletter subscribe signup login related recommended share
    sharing social menu navbar nav navigation breadcrumb breadcrumbs footer masthead widget popup modal overlay pagination pager
    complementary contentinfo dialog search toolbar copyright legal discussion replies reply reactions""".split()} | {
    w: 4 for w in "article post entry story content main body text".split()}
#: Log-odds given a name that only has such a word as a part, beside a name that speaks for content.
PART_WEIGHT = -3
#: Parts of names that tell what an element has, lacks or is filed under, not what it is.
ABOUT = frozenset("with has have no not without tag tags category cat topic subject keyword free".split())
#: Listed words that also name subjects, so they say nothing as the name of an article or the id of a section.
SUBJECTS = frozenset("""cookie cookies consent notice notices alert share sharing social navigation search copyright legal discussion
    promotion advertising reactions""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Evidence further out in the tree counts less by this factor.
FADE = 0.4
LINK_WEIGHT, SENTENCE_WEIGHT, PRIOR = -4.0, 1.5, 0.2
ADJACENT, SIBLING = 1.5, 1.0

_NAME = re.compile(r"[a-z]+")


class Block:
    """A run of text: its own element, what it shares with its siblings, its depth and its evidence."""

    __slots__ = ("depth", "element", "kin", "linked", "parts", "score")

    def __init__(self, element: int, kin: tuple[int, str, float], depth: int, score: float):
        self.element, self.kin, self.depth, self.score = element, kin, depth, score
        self.parts: list[str] = []
        self.linked = 0


class _Blocks(HTMLParser):
    """Collects text blocks with the evidence of the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float, int]] = []
        self.unseen = self.links = self.count = 0
        self.blocks: list[Block] = []
        self.block: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            if tag in BLOCKS:
                self.block = None
            return
        while self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
            self._close()
        if tag in BLOCKS or tag in UNSEEN:
            self.count += 1
            self.open.append((tag, self._weight(tag, attrs), self.count))
            self.unseen += tag in UNSEEN
            if tag in BLOCKS:
                self.block = None
        elif tag == "a":
            self.links += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif (tag in BLOCKS or tag in UNSEEN) and any(t == tag for t, _, _ in self.open):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        if self.block is None:
            if not data.strip():
                return
            tag, weight, element = self.open[-1] if self.open else ("", 0, 0)
            parent = self.open[-2][2] if len(self.open) > 1 else 0
            self.block = Block(element, (parent, tag, weight), len(self.open), self._evidence())
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data)

    def _close(self) -> str:
        tag = self.open.pop()[0]
        self.unseen -= tag in UNSEEN
        if tag in BLOCKS:
            self.block = None
            self.links = 0
        return tag

    def _weight(self, tag: str, attrs: list[tuple[str, str | None]]) -> float:
        weight = ELEMENT_WEIGHT.get(tag, 0)
        if tag == "header" and any(t in ("article", "main") for t, _, _ in self.open):
            weight = 0
        good, whole, part = [], [], []
        for name, value in attrs:
            if name == "hidden" or name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return -9
            if name not in ("class", "id", "role") or not value or name == "id" and tag in HEADINGS:
                continue
            subject = tag == "article" or name == "id" and tag == "section"
            for token in value.lower().split():
                words = _NAME.findall(token)
                if ABOUT.intersection(words):
                    continue
                known = [NAME_WEIGHT[w] for w in words if w in NAME_WEIGHT]
                if min(known, default=0) >= 0:
                    good += known
                elif not (subject and SUBJECTS.issuperset(w for w in words if NAME_WEIGHT.get(w, 0) < 0)):
                    (whole if len(known) == len(words) else part).append(min(known))
        if tag in ("body", "main"):  # they hold the article whatever they are called
            return max([weight, *good])
        if not whole and not part:
            return weight if weight < 0 else max([weight, *good])
        against = min(whole) if whole else PART_WEIGHT if good else min(part)
        if good and (weight > 0 or weight == 0 and not whole):
            return weight + max(good) + against
        return min(weight, against)

    def _evidence(self) -> float:
        total, factor = PRIOR, 1.0
        for _, weight, _ in reversed(self.open):
            if weight:
                total += factor * weight
                factor *= FADE
        return total


def text_blocks(html: str) -> tuple[list[str], list[Block]]:
    """Texts of a page's blocks, in page order, and what is known of each."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    texts, blocks = [], []
    for block in parser.blocks:
        joined = "".join(block.parts)
        text = " ".join(joined.split())
        if text:
            block.score += LINK_WEIGHT * block.linked / len(joined)
            block.score += SENTENCE_WEIGHT * (text[-1] in ".!?…。\"'”»)")
            texts.append(text)
            blocks.append(block)
    return texts, blocks


def neighbours(blocks: Sequence[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours on the page."""
    edges = []
    for at, (before, block) in enumerate(zip(blocks, blocks[1:], strict=False)):
        apart = 0 if before.element == block.element else 1 + abs(before.depth - block.depth)
        edges.append((at, at + 1, ADJACENT / (1 + apart)))
    return edges


def siblings(blocks: Sequence[Block]) -> list[tuple[int, int, float]]:
    """Edges between successive blocks whose elements have the same parent, kind and weight.

    So paragraphs are tied across an advert that stands between them, but not to it.
    """
    edges, last = [], {}
    for at, block in enumerate(blocks):
        if block.kin in last:
            edges.append((last[block.kin], at, SIBLING))
        last[block.kin] = at
    return edges


def ties(blocks: Sequence[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours on the page and between successive siblings."""
    return neighbours(blocks) + siblings(blocks)


def minimum_cut(scores: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut.

    A score above 0 is a node's capacity from the source, one below 0 that to the sink.  A node whose
    capacity outweighs all its edges keeps its side, so it is decided first and its edges are passed
    to its neighbours' terminals; the maximum flow is sought among the rest.
    """
    score, side = list(scores), [None] * len(scores)
    near: list[dict[int, float]] = [{} for _ in score]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    bound = [sum(n.values()) for n in near]
    queue = deque(range(len(score)))
    while queue:
        a = queue.popleft()
        if side[a] is None and abs(score[a]) >= bound[a]:
            side[a] = score[a] > 0
            for b, weight in near[a].items():
                if side[b] is None:
                    score[b] += weight if side[a] else -weight
                    bound[b] -= weight
                    queue.append(b)
    rest = [a for a, s in enumerate(side) if s is None]
    free = [{b: w for b, w in n.items() if side[b] is None} if side[a] is None else {} for a, n in enumerate(near)]
    for start in rest:
        while score[start] > 1e-9 and side[start] is None:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, room in free[a].items():
                    if room > 1e-9 and b not in came and side[b] is None:
                        came[b] = a
                        if score[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:  # nothing here reaches the sink any more
                for a in came:
                    side[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(score[start], -score[end], *(free[a][b] for b, a in zip(path, path[1:], strict=False)))
            for b, a in zip(path, path[1:], strict=False):
                free[a][b] -= flow
                free[b][a] += flow
            score[start] -= flow
            score[end] += flow
    return [bool(s) for s in side]


def main_text(html: str) -> str:
    """Text of the blocks labelled content, parted by empty lines."""
    texts, blocks = text_blocks(html)
    alone = minimum_cut([b.score for b in blocks], neighbours(blocks))
    content = minimum_cut([inf if kept else b.score for b, kept in zip(blocks, alone, strict=True)], ties(blocks))
    return "\n\n".join(t for t, kept in zip(texts, content, strict=True) if kept)


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add ``column``, the main text of each row's whole ``html``.

    White space in a block becomes one blank, character references are decoded, and blocks are joined
    in page order by an empty line.  Null and empty pages, and pages without content, give an empty text.
    A column already so named is replaced; all others and repeated rows stay.
    """
    common.require(pages, "html")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(h or "") for h in batch["html"].to_pylist()], pa.string())]

    return common.add_columns(pages, compute, [T.StructField(column, T.StringType())], "html")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, without menus, adverts, notices and comments."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
