"""Main text of web pages by boosted trees over the nodes of a page.

A page is read as a tree of block elements whose leaves are blocks of text.
Boosted trees judge each node by its text and link density, depth, siblings and
the words in its tags and attributes. Single judgements can contradict each
other, so the page is decoded as a whole: rejecting a node rejects all below
it, and of all such choices the likeliest is taken.

The trees learn from pages that mark their article with HTML elements. Examples
are also shown without that mark, so that other pages are read as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.samples import hashed_sample

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|iframe)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: Ends of elements that are left out if they have one.
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("noscript", "template", "select", "button", "svg")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr input link meta".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE_TAGS = set("nav footer aside form header menu dialog".split())
_ARTICLE_TAGS = {"article", "main"}
#: Words in classes, ids and roles that name what isn't main text, and what is.
_ASIDE_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies reply share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())
_ARTICLE_WORDS = set("article body content entry main post story text".split())
_KINDS = {"p": 3, "blockquote": 3, "pre": 3, "h1": 2, "h2": 2, "h3": 2, "h4": 2, "h5": 2, "h6": 2, "li": 1, "td": 1, "th": 1, "dd": 1, "dt": 1}
#: Elements that an opening tag ends if they are open.
_CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}
FEATURES = 14
#: Features that tell of an article's marks: on the node, and above it.
_MARKS = [6, 7]


@dataclass
class Node:
    """A block element, or with ``text`` a block of text."""

    parent: int
    tag: str
    depth: int
    aside: bool = False
    article: bool = False
    text: str = ""
    linked: int = 0
    children: list[int] = field(default_factory=list)


def page_tree(page: str) -> list[Node]:
    """Nodes in page order; the first is the page itself and parents come before children."""
    nodes, open_tags, parts = [Node(-1, "", 0)], [("", 0)], []
    linked = in_link = at = 0
    endless: set[str] = set()  # elements of _ENDS without an end in the rest of the page

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            place = next(n for _, n in reversed(open_tags) if n >= 0)
            nodes[place].children.append(len(nodes))
            nodes.append(Node(place, nodes[place].tag, nodes[place].depth + 1, text=text, linked=min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(k: int) -> None:
        nonlocal in_link
        if any(n >= 0 for _, n in open_tags[k:]):
            flush()
        in_link -= sum(t == "a" for t, _ in open_tags[k:])
        del open_tags[k:]

    while token := _TOKEN.search(page, at):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += (token.start() - at) * (in_link > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _ENDS and not token["end"]:
            if tag == "svg" and token["attributes"].endswith("/"):
                continue
            if tag not in endless:
                if end := _ENDS[tag].search(page, at):
                    at = end.end()
                    continue
                endless.add(tag)
        if tag in _VOID:
            if tag in ("br", "hr"):
                parts.append(" ")
            continue
        if token["end"]:
            k = next((k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == tag), 0)
            if k:
                close(k)
            continue
        if tag in _INLINE:
            open_tags.append((tag, -1))
            in_link += tag == "a"
            continue
        ends = _CLOSES.get(tag, set()) | {"p"}
        for k in range(len(open_tags) - 1, 0, -1):
            name = open_tags[k][0]
            if name in ends:
                close(k)
                break
            if name not in _INLINE:
                break
        flush()
        words = {w for m in _NAMES.findall(token["attributes"].lower()) for w in _WORD.findall(m)} if token["attributes"] else set()
        parent = next(n for _, n in reversed(open_tags) if n >= 0)
        nodes[parent].children.append(len(nodes))
        open_tags.append((tag, len(nodes)))
        aside = tag in _ASIDE_TAGS or bool(words & _ASIDE_WORDS)
        nodes.append(Node(parent, tag, nodes[parent].depth + 1, aside, tag in _ARTICLE_TAGS or bool(words & _ARTICLE_WORDS) and not aside))
    parts.append(page[at:])
    flush()
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row of features for each node."""
    n = len(nodes)
    size, links, marks, prose = [0] * n, [0] * n, [0] * n, [0] * n
    for i in range(n - 1, -1, -1):
        node = nodes[i]
        if node.text:
            size[i], links[i] = len(node.text), node.linked
            marks[i] = node.text.count(",") + node.text.count(".")
            prose[i] = size[i] if _KINDS.get(node.tag) == 3 else 0
        if node.parent >= 0:
            for total in (size, links, marks, prose):
                total[node.parent] += total[i]
    same = [1.0] * n  # share of siblings with the same tag
    for node in nodes:
        tags = [nodes[k].tag for k in node.children]
        times = Counter(tags)
        for k, tag in zip(node.children, tags, strict=True):
            same[k] = times[tag] / len(tags)
    above = [(0, 0)] * n
    rows = []
    for i, node in enumerate(nodes):
        parent = nodes[node.parent] if i else node
        aside, article = above[node.parent] if i else (0, 0)
        if i:
            above[i] = aside, article = aside + parent.aside, article + parent.article
        siblings = parent.children or [0]
        length = size[i] or 1
        rows.append((np.log1p(size[i]), links[i] / length, 100 * marks[i] / length, node.depth, node.aside, min(aside, 3), node.article, min(article, 3), _KINDS.get(node.tag, 0), min(len(siblings), 50), size[i] / (size[node.parent] or 1) if i else 1.0, same[i], i / n, prose[i] / length))
    return np.array(rows, float)


def marked_labels(nodes: list[Node]) -> np.ndarray:
    """Whether each node holds main text, by the page's own marks; without an article element, all but asides."""
    marked = any(node.tag in _ARTICLE_TAGS for node in nodes)
    inside, aside, label = np.zeros(len(nodes), bool), np.zeros(len(nodes), bool), np.zeros(len(nodes))
    for i, node in enumerate(nodes):
        above = node.parent
        inside[i] = node.tag in _ARTICLE_TAGS or i > 0 and inside[above]
        aside[i] = node.aside or i > 0 and aside[above]
    for i in range(len(nodes) - 1, -1, -1):
        if nodes[i].text and (inside[i] or not marked) and not aside[i]:
            label[i] = 1
        if label[i] and i:
            label[nodes[i].parent] = 1
    return label


@dataclass
class BoostedTrees:
    """Trees that ask the same question at all nodes of a level, so a leaf is the binary number of its answers."""

    start: float
    questions: np.ndarray  #: feature and limit of each level of each tree
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for levels, values in zip(self.questions, self.leaves, strict=True):
            leaf = np.zeros(len(rows), np.int64)
            for column, limit in levels:
                leaf = 2 * leaf + (rows[:, int(column)] > limit)
            total += values[leaf]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 24) -> BoostedTrees:
    """Boost trees under the logistic loss with second-order leaf values."""
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(x, c, "left") for x, c in zip(limits, rows.T, strict=True)])
    share = min(0.99, max(0.01, labels.mean()))
    margin = np.full(len(rows), np.log(share / (1 - share)))
    model = BoostedTrees(float(margin[0]), np.zeros((trees, depth, 2)), np.zeros((trees, 2**depth)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        leaf = np.zeros(len(rows), np.int64)
        for level in range(depth):
            best = (-np.inf, 0, 0)
            for column, edges in enumerate(limits):
                size = len(edges) + 1
                place = leaf * size + binned[column]
                g, h = (np.cumsum(np.bincount(place, x, size << level).reshape(-1, size), axis=1) for x in (slope, curve))
                gain = (g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)).sum(axis=0)[:-1]
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), column, int(gain.argmax()))
            _, column, cut = best
            model.questions[tree, level] = column, limits[column][cut]
            leaf = 2 * leaf + (binned[column] > cut)
        model.leaves[tree] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + 1)
        margin += model.leaves[tree][leaf]
    return model


def kept_blocks(nodes: list[Node], margins: np.ndarray) -> list[str]:
    """Text blocks of the likeliest choice in which nothing is kept below a rejected node."""
    keep, reject = np.clip(margins, -8, 8).tolist(), [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # gain over rejecting all below; children come after their parent
        if keep[i] > 0:
            keep[nodes[i].parent] += keep[i]
    chosen = [True] * len(nodes)
    for i in range(1, len(nodes)):
        chosen[i] = chosen[nodes[i].parent] and keep[i] > reject[i]
    return [node.text for node, c in zip(nodes, chosen, strict=True) if c and node.text]


def main_text(model: BoostedTrees, page: str | Column) -> Column:
    """Main text of a page: its blocks in page order with an empty line between.

    Character references are decoded and white space within a block is one
    space. Null and empty pages, and those without main text, give an empty string.
    """

    def extract(pages: pa.Array) -> pa.Array:
        texts: list[str] = []
        for start in range(0, len(pages), 256):
            trees = [page_tree(x or "") for x in pages.slice(start, 256).to_pylist()]
            margins = model.margins(np.concatenate([node_features(t) for t in trees]))
            cuts = np.cumsum([len(t) for t in trees])[:-1]
            texts += ["\n\n".join(kept_blocks(t, m)) for t, m in zip(trees, np.split(margins, cuts), strict=True)]
        return pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")(page)


def fit_main_text(pages: DataFrame, max_pages: int = 1000, html_col: str = "html") -> BoostedTrees:
    """Learn from about ``max_pages`` pages; empty and null pages teach nothing, and without any other no text is kept."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch["html"].to_pylist():
                nodes = page_tree(page)
                rows = np.c_[node_features(nodes), marked_labels(nodes)]
                yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64()))], ["row"])

    pages = hashed_sample(pages.select(F.col(html_col).alias("html")).where(F.length("html") > 0), max_pages, "html")
    found = pages.mapInArrow(examples, "row array<double>").toArrow()["row"].combine_chunks()
    rows = found.flatten().to_numpy().reshape(-1, FEATURES + 1)
    if not len(rows):
        return BoostedTrees(-1.0, np.zeros((0, 1, 2)), np.zeros((0, 2)))
    rows = rows[np.lexsort(rows.T)]  # the same model whatever the order in which tasks end
    return fit_trees(*_varied(rows))


def _varied(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of rows, also without an article's marks and with all but the marks taken from other rows.

    One corpus may have its menus in lists and nothing else; the last variant
    keeps the trees from learning that lists are menus.
    """
    unmarked = rows.copy()
    unmarked[:, _MARKS] = 0
    both = np.concatenate([rows, unmarked])
    mixed = both[np.random.default_rng(11).permutation(len(both))]
    fixed = [4, 5, *_MARKS, FEATURES]
    mixed[:, fixed] = both[:, fixed]
    both = np.concatenate([both, mixed])
    return both[:, :FEATURES], both[:, FEATURES]
