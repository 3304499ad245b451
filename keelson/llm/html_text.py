"""Extract the main text of web pages.

A page becomes a tree of its block elements.  Gradient-boosted trees rate each
element by its text, its links, the words in its attributes, its depth and its
siblings; decoding then picks the best set of elements that makes sense as a
whole: content is one or more subtrees, from which parts may be cut, and
nothing inside a cut part comes back.

The trees learn from pages that mark their article themselves.  Half of these
examples hide the marks, so that text and shape have to do.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment or declaration ends with the page if nothing else ends it.  A tag holds no "<" outside quotes, so that
#: unclosed tags are text, and few of them are searched for their end across the same characters.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>\"']*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL
)
#: Elements whose content is not text of the page.
_HIDDEN = frozenset("script style template noscript head title svg annotation annotation-xml iframe select textarea button".split())
_RAW = frozenset("script style textarea title iframe noscript template".split())
#: Elements that do not break a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp "
    "small source span strike strong sub sup time tt u var wbr object param "
    "math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group closes.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_BOUNDS = frozenset("ul ol dl table body html".split())
_UNWANTED_TAGS = frozenset("nav header footer aside form menu dialog".split())
_ARTICLE = re.compile(r"""<(?:article|main)\b|itemprop=["']?articleBody|role=["']?main""", re.IGNORECASE)
_UNWANTED = re.compile(
    r"(?:^|[\s\"'_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|form|header|masthead|menu|"
    r"modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s\"'_-])", re.IGNORECASE)
_WANTED = re.compile(r"article|main|content|post|story|entry|text", re.IGNORECASE)
_MARKS = ("article", "unwanted tag", "unwanted words", "wanted words")


@dataclass
class Element:
    """A block element: its place in the tree, its own text and link characters."""

    tag: str
    attributes: str
    parent: int
    depth: int
    own: int = 0
    linked: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """(elements, blocks) of a page: parents come first, and blocks are (element, text) in order.

    White space within a block is one space.  Tags that are missing or crossed
    are closed as a browser would in the usual cases.
    """
    elements, blocks = [Element("", "", -1, 0)], []
    stack, links, hidden = [0], 0, 0
    open_at: dict[str, list[int]] = {}  # places in the stack of each tag, and of the tags in _BOUNDS as ""
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1], text))
            elements[stack[-1]].own += len(text)

    def last(tag: str) -> int:
        return open_at[tag][-1] if open_at.get(tag) else 0

    def close(names: set[str], bounded: bool = True) -> None:
        """Close the innermost element of these names, unless it lies outside a list or table that is open."""
        place = max(map(last, names))
        if place > (last("") if bounded else 0):
            end_block()
            while len(stack) > place:
                tag = elements[stack.pop()].tag
                open_at[tag].pop()
                if tag in _BOUNDS:
                    open_at[""].pop()

    at = 0
    while at < len(page):
        m = _TOKEN.search(page, at)
        text = page[at : m.start() if m else len(page)]
        if text and not hidden:
            pieces.append(text)
            if links:
                elements[stack[-1]].linked += len(text)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in _RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag in _HIDDEN:
            # The body ends a head that was left open.
            hidden = max(0, hidden + (-1 if closing else 1))
        elif tag in _INLINE:
            if tag == "a":
                links = int(not closing)
            elif tag == "br":
                pieces.append(" ")
        elif closing:
            close({tag}, bounded=False)
        else:
            if tag == "body":
                hidden = 0
            end_block()
            close({"p"})
            if tag in _SIBLINGS:
                close(_SIBLINGS[tag])
            if tag not in _VOID:
                parent = stack[-1]
                elements[parent].children.append(len(elements))
                for name in (tag, "") if tag in _BOUNDS else (tag,):
                    open_at.setdefault(name, []).append(len(stack))
                stack.append(len(elements))
                elements.append(Element(tag, m[3], parent, elements[parent].depth + 1))
                links = 0
    end_block()
    return elements, blocks


def features(elements: list[Element]) -> np.ndarray:
    """One row per element; the first columns are the marks that an author may set (``_MARKS``)."""
    n = len(elements)
    text, linked = [e.own for e in elements], [min(e.linked, e.own) for e in elements]
    size, marks = [1] * n, [[False] * len(_MARKS)]
    for i in range(n - 1, 0, -1):  # children come after parents
        parent = elements[i].parent
        text[parent] += text[i]
        linked[parent] += linked[i]
        size[parent] += size[i]
    text, linked, size = (np.array(x, float) for x in (text, linked, size))
    for i, e in enumerate(elements):
        if i:
            named = e.attributes.strip()
            own = (bool(_ARTICLE.match(f"<{e.tag}") or named and _ARTICLE.search(named)), e.tag in _UNWANTED_TAGS,
                   bool(named and _UNWANTED.search(named)), bool(named and _WANTED.search(named)))
            marks.append([a or b for a, b in zip(own, marks[e.parent], strict=True)])
    parent = np.array([max(0, e.parent) for e in elements])
    brothers = np.array([len(elements[p].children) for p in parent], float)
    place = [0.0] * n
    for e in elements:
        for rank, child in enumerate(e.children):
            place[child] = rank / max(1, len(e.children) - 1)
    own = np.array([e.own for e in elements], float)
    density, links = text / size, linked / np.maximum(text, 1)
    return np.column_stack([
        marks, np.log1p(own), np.log1p(text), np.log1p(density), links, size, [e.depth for e in elements],
        brothers, place, text / np.maximum(text[parent], 1), text / max(text[0], 1), np.log1p(density[parent]), links[parent],
        [e.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") for e in elements], [e.tag in ("li", "ul", "ol", "td", "tr") for e in elements],
    ])


def article_elements(elements: list[Element]) -> np.ndarray | None:
    """Which elements the author marks as article, less its menus, notices and the like; None without such a mark."""
    marks = features(elements)[:, :3].astype(bool)
    return marks[:, 0] & ~marks[:, 1] & ~marks[:, 2] if marks[:, 0].any() else None


@dataclass
class BoostedTrees:
    """Trees of fixed depth over binned features; their sum is the log-odds of being content."""

    edges: list[np.ndarray]
    start: float
    trees: list[tuple[list[np.ndarray], np.ndarray]]

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T, strict=True)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        x, out = self.binned(x), np.full(len(x), self.start)
        rows = np.arange(len(x))
        for levels, leaves in self.trees:
            leaf = np.zeros(len(x), int)
            for splits in levels:
                column, cut = splits[leaf].T
                leaf = 2 * leaf + (x[rows, column] > cut)
            out += leaves[leaf]
        return out


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit trees to labels 0 and 1 by gradient boosting of the logistic loss."""
    share = np.clip(y.mean(), 0.01, 0.99)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    model = BoostedTrees(edges, float(np.log(share / (1 - share))), [])
    binned, score = model.binned(x), np.full(len(x), model.start)
    columns = np.arange(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, bend, leaf, levels = y - p, p * (1 - p), np.zeros(len(x), int), []
        for level in range(depth):
            cells = ((leaf[:, None] * len(columns) + columns) * bins + binned).ravel()
            shape = (2**level, len(columns), bins)
            g, h = (
                np.bincount(cells, np.repeat(v, len(columns)), np.prod(shape)).reshape(shape).cumsum(axis=2) for v in (slope, bend)
            )
            gain = g**2 / (h + 1) + (g[:, :, -1:] - g) ** 2 / (h[:, :, -1:] - h + 1)
            best = gain.reshape(len(gain), -1).argmax(axis=1)
            splits = np.column_stack([best // bins, best % bins])
            levels.append(splits)
            leaf = 2 * leaf + (binned[np.arange(len(x)), splits[leaf, 0]] > splits[leaf, 1])
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        model.trees.append((levels, leaves))
        score += leaves[leaf]
    return model


def decode(elements: list[Element], odds: np.ndarray) -> list[bool]:
    """The likeliest content elements such that every path from the root is outside, then content, then cut."""
    # Log-odds against "not content": outside and cut count nothing, content counts its own.
    inside, outside = odds.tolist(), [0.0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        inside[elements[i].parent] += max(0.0, inside[i])  # below content: content or cut
        outside[elements[i].parent] += max(outside[i], inside[i])
    content, open_ = [False] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements):
        if e.parent < 0 or open_[e.parent]:
            content[i] = inside[i] > outside[i]
            open_[i] = not content[i]
        elif content[e.parent]:
            content[i] = inside[i] > 0
    return content


def train_on(pages: DataFrame, page: str = "html", most: int = 400, longest: int = 100_000) -> BoostedTrees | None:
    """Trees trained on at most ``most`` pages that mark their article, each of at most ``longest`` characters."""
    marked = pages.where((F.length(page) <= longest) & F.col(page).rlike(r"(?i)<(article|main)\b|articleBody|role=.?main"))
    # Chosen by hash first, so that only the chosen pages travel.
    chosen = [r[0] for r in marked.select(F.xxhash64(page).alias("h")).distinct().orderBy("h").limit(most).collect()]
    rows = marked.where(F.xxhash64(page).isin(chosen)).select(F.col(page).alias("page")).distinct().orderBy("page").collect()
    x, y = [], []
    for number, row in enumerate(rows):
        elements, _ = parse(row.page)
        labels = article_elements(elements)
        if labels is not None:
            own = features(elements)
            if number % 2:
                own[:, : len(_MARKS)] = 0
            x.append(own)
            y.append(labels)
    return boost(np.concatenate(x), np.concatenate(y).astype(float)) if x else None


def main_texts(pages: list[str | None], model: BoostedTrees | None) -> list[str]:
    """Of each page, the blocks of its main text, joined by an empty line.

    Without a model, that is all text outside marked menus and the like.
    """
    parsed = [parse(page or "") for page in pages]
    rows = [features(elements) for elements, _ in parsed]
    # One prediction for all pages: the trees cost the same for one row as for many.
    odds = np.split(model.predict(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if model and rows else rows
    out = []
    for (elements, blocks), own, odd in zip(parsed, rows, odds, strict=True):
        content = decode(elements, odd) if model else ~own[:, 1:3].any(axis=1)
        out.append("\n\n".join(text for i, text in blocks if content[i]))
    return out


def extract_text(pages: DataFrame, model: BoostedTrees | None, page: str = "html") -> DataFrame:
    """``pages`` with a column ``main_text``: the article's blocks in order, joined by an empty line.

    Null and empty pages, and pages without an article, give an empty text.  A
    column of ``pages`` already named ``main_text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            slices = (some.iloc[i : i + 100].tolist() for i in range(0, len(some), 100))
            yield pd.Series([text for pages in slices for text in main_texts(pages, shared.value)], dtype=object)

    return pages.withColumn("main_text", extract(page))
