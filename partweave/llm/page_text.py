"""Extract the main text of web pages with boosted trees over the elements of a page.

Every block element is described by its subtree (text, links, elements, punctuation),
its tag and attribute names, its depth and its siblings. Gradient-boosted trees, trained
on practice pages with known text, say how likely it holds main text. These chances
can contradict each other, so the final choice is made for the page as a whole: an
element is kept only if all elements around it are, and of all such choices the likeliest is taken.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partweave.llm.page_layouts import practice_page
from partweave.llm.workers import ship_package

PRACTICE_PAGES = 1000
TREES, TREE_DEPTH = 16, 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Elements whose text is never shown as text; annotations repeat a formula in another notation.
UNSHOWN = frozenset("annotation annotation-xml audio canvas head iframe noscript object script select style svg template textarea title video".split())
#: Elements that hold drawings and formulas, in a notation of their own.
FOREIGN = frozenset({"svg", "math"})
#: Elements that can stand in a head; any other ends a head that was not closed.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: What each group of tags and of attribute words suggests; each group is one feature.
TAGS = tuple(map(frozenset, ("nav header footer aside menu dialog".split(), "form button fieldset".split(), "article main".split(),
                             "p blockquote pre".split(), "h1 h2 h3 h4 h5 h6".split(), "ul ol li dl dt dd".split())))
NAMES = tuple(map(frozenset, (
    "alert ad adbox ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer header legal masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related search share sidebar signup social "
    "sponsored subscribe tabs widget login recommended copyright bottom top logo tags".split(),
    "comment comments discussion disqus replies reply respond responses".split(),
    "article body content entry main post story text".split())))
_WORD = re.compile(r"[A-Z]?[a-z]+")
_CLOSES = {t: frozenset({t}) for t in ("p", "li", "option", "tr")} | {t: frozenset({"td", "th"}) for t in ("td", "th")} | {
    t: frozenset({"dt", "dd"}) for t in ("dt", "dd")}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class PageReader(HTMLParser):
    """Reads a page into block elements in page order, and its text pieces by element and block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[list] = []  # parent, end, depth, tag bits, name bits, bits around it, text, link text, stops, label
        self.texts: list[tuple[int, int, str]] = []
        self.open: list[tuple[str, int]] = []
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.block = self.links = self.unshown = 0
        self._push("html", {})

    def read(self, html: str) -> PageReader:
        self.feed(html)
        self.close()
        while self.open:
            self._pop()
        return self

    def _push(self, tag: str, attrs: dict[str, str | None]) -> None:
        at = len(self.nodes)
        parent = self.open[-1][1] if self.open else -1
        around = self.nodes[parent] if self.open else [0, 0, -1, 0, 0, 0, 0, 0, 0, 0]
        words = {w.lower() for n in ("class", "id", "role") if attrs.get(n) for w in _WORD.findall(attrs[n])}
        tags = sum(1 << i for i, group in enumerate(TAGS) if tag in group)
        names = sum(1 << i for i, group in enumerate(NAMES) if not group.isdisjoint(words)) if words else 0
        part = attrs.get("data-part")
        label = around[9] if part is None else int(part == "text")
        self.nodes.append([parent, 0, around[2] + 1, tags, names, around[5] | around[3] | around[4] << len(TAGS), 0, 0, 0, label])
        self._enter(tag, at)
        self.block += 1

    def _enter(self, tag: str, at: int) -> None:
        self.depths[tag].append(len(self.open))
        self.open.append((tag, at))

    def _pop(self) -> None:
        tag, at = self.open.pop()
        self.depths[tag].pop()
        if tag in INLINE:
            self.links -= tag == "a"
        elif tag in UNSHOWN:
            self.unshown -= 1
        else:
            self.nodes[at][1] = len(self.nodes)
            self.block += 1

    def _close_open(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies inside."""
        depth = self._innermost(tags)
        if depth and depth >= self._innermost(within):
            while len(self.open) > depth:
                self._pop()

    def _innermost(self, tags: frozenset[str]) -> int:
        """How deep the innermost open element of ``tags`` lies; 0 if there is none."""
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=0)

    def _end_head(self) -> None:
        """Close a head that is the innermost open element."""
        if self.open[-1][0] == "head":
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._close_open(frozenset({"head"}), frozenset({"template"}))
        elif tag not in IN_HEAD:
            self._end_head()
        if tag in ("html", "body"):
            self.block += 1
            return
        if tag in _ENDS_P:
            self._close_open(_CLOSES["p"], frozenset({"td", "th", "button", "div", "section", "article", "li"}))
        if tag in _CLOSES and tag != "p":
            self._close_open(_CLOSES[tag], frozenset({"table", "ul", "ol", "dl", "select"}))
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.block += 1
        elif tag in INLINE:
            self.links += tag == "a"
            self._enter(tag, self.open[-1][1])
        elif tag in UNSHOWN:
            self.unshown += 1
            self._enter(tag, self.open[-1][1])
        else:
            self._push(tag, dict(attrs))
        # a slash at the end closes elements of drawings and formulas; elsewhere it says nothing
        if tag not in VOID and self._innermost(FOREIGN) and self.get_starttag_text().endswith("/>"):
            self._pop()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close_open(frozenset({tag}), frozenset({"table"}) if tag in ("p", "li", "div") else frozenset())

    def handle_data(self, data: str) -> None:
        if self.unshown and not data.isspace():
            self._end_head()
        if self.unshown:
            return
        at = self.open[-1][1]
        self.texts.append((at, self.block, data))
        size = len(data) - data.count(" ")
        if size:
            node = self.nodes[at]
            node[6] += size
            node[7] += size * (self.links > 0)
            node[8] += data.count(".") + data.count(",")


def describe(nodes: np.ndarray) -> np.ndarray:
    """Features of all elements of many pages; ``nodes`` has global parent and end numbers (a root is its own parent)."""
    parent, end, depth, tags, names, around, text, links, stops = nodes[:, :9].T
    at = np.arange(len(nodes))
    whole = [np.concatenate([[0], np.cumsum(c)]) for c in (text, links, stops)]
    text_in, links_in, stops_in = (c[end] - c[at] for c in whole)
    size = end - at
    siblings = np.bincount(parent, minlength=len(nodes))[parent]
    level_text = np.bincount(parent, weights=text_in, minlength=len(nodes))[parent] / siblings
    root = np.maximum.accumulate(np.where(parent == at, at, 0))
    page_text = np.maximum(text_in[root], 1)
    bits = [(tags >> i) & 1 for i in range(len(TAGS))] + [(names >> i) & 1 for i in range(len(NAMES))]
    bits += [(around >> i) & 1 for i in range(len(TAGS) + len(NAMES))]
    return np.column_stack([
        np.log1p(text_in), links_in / np.maximum(text_in, 1), text_in / size, stops_in / np.maximum(text_in, 1), np.log1p(size),
        np.log1p(text), depth, siblings, text_in / np.maximum(text_in[parent], 1), np.log1p(level_text), text_in / page_text,
        (whole[0][at] - whole[0][root]) / page_text, np.log1p(text_in[parent]),
        links_in[parent] / np.maximum(text_in[parent], 1), text_in[parent] / page_text, *bits])


def number_nodes(pages: list[list[list]]) -> np.ndarray:
    """The elements of several pages in one table, numbered on from page to page."""
    out, first = [], 0
    for nodes in pages:
        rows = np.array(nodes, np.int64)
        rows[:, :2] += first
        rows[0, 0] = first
        out.append(rows)
        first += len(rows)
    return np.concatenate(out)


def likeliest_parts(parent: np.ndarray, depth: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Which elements to keep, so that what surrounds a kept element is kept too."""
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    keep, drop = np.log(chance), np.log1p(-chance)
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
    for level in levels[:0:-1]:
        np.add.at(keep, parent[level], np.maximum(keep[level], drop[level]))
        np.add.at(drop, parent[level], drop[level])
    kept = keep > drop
    for level in levels[1:]:
        kept[level] &= kept[parent[level]]
    return kept


def train_trees(spark: SparkSession, pages: int = PRACTICE_PAGES) -> list[list[tuple]]:
    """Train on ``pages`` practice pages. Each tree is a list of nodes (feature, threshold, left, right, value)."""
    read = [PageReader().read(practice_page(seed)).nodes for seed in range(pages)]
    for nodes in read:
        for node in reversed(nodes[1:]):  # what holds main text is kept as well
            nodes[node[0]][9] |= node[9] if node[0] >= 0 and node[9] and not nodes[node[0]][9] else 0
    table = number_nodes(read)
    rows = [(float(label), Vectors.dense(x)) for label, x in zip(table[:, 9], describe(table))]
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=1).fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(2))
    return [_flat(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]


def _flat(root: Any, weight: float) -> list[tuple]:
    out: list[tuple] = []

    def add(node: Any) -> int:
        at = len(out)
        out.append(())
        if node.getClass().getSimpleName() == "LeafNode":
            out[at] = (0, np.inf, at, at, weight * node.prediction())
        else:
            split = node.split()
            out[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        return at

    add(root)
    return out


def chance_of_text(features: np.ndarray, trees: list[list[tuple]]) -> np.ndarray:
    """What the boosted trees say about each row of features."""
    score, rows = np.zeros(len(features)), np.arange(len(features))
    for tree in trees:
        feature, threshold, left, right, value = (np.array(c) for c in zip(*tree))
        at = np.zeros(len(features), int)
        for _ in range(TREE_DEPTH):
            at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
        score += value[at]
    return 1 / (1 + np.exp(-2 * score))


def main_texts(pages: list[str], trees: list[list[tuple]]) -> list[str]:
    """The main text of each page: blocks in page order, one line each."""
    read = [PageReader().read(html) for html in pages]
    if not read:
        return []
    table = number_nodes([p.nodes for p in read])
    kept = likeliest_parts(table[:, 0], table[:, 2], chance_of_text(describe(table), trees)).tolist()
    out, first = [], 0
    for page in read:
        blocks: dict[int, list[str]] = {}
        for at, block, text in page.texts:
            if kept[first + at]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        out.append("\n".join(line for line in lines if line))
        first += len(page.nodes)
    return out


def extract_main_text(pages: DataFrame, trees: list[list[tuple]], id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Id, address, ``text`` and ``n_chars`` of every row; the text is empty where a page has none.

    Null pages count as empty. Each row gives one row, null and repeated ids included;
    other columns are ignored. No shuffle: each task reads whole pages on its own.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html:
            found = [t for i in range(0, len(batch), 500) for t in main_texts(batch.iloc[i:i + 500].tolist(), trees)]
            yield pd.Series(found, dtype=object)

    return (pages.select(id_col, url_col, text_of(F.coalesce(html_col, F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
