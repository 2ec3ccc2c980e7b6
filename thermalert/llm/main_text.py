"""Extract the main text of web pages with a graphical model over the DOM tree.

Every element that is more than a part of a line is either content or not.
How likely each is depends on the element's tag, on the words of its
``class``, ``id`` and ``role``, on how much of its text is links and whether it has
sentences, and on its parent: content mostly holds content, and menus hold
menus.  These potentials are counted on the pages of ``labelled_pages``.  On a page to extract, messages pass from the leaves
to the root and back (sum-product), which gives each element the exact
probability of being content given the whole page.

The text of all elements more likely content than not is joined in page
order.  Character references are decoded and each stretch of white space
becomes one space.  Null, empty and unparsable pages give an empty text.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalert.llm.labelled_pages import labelled_pages
from thermalert.llm.tables import corpus_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template noscript textarea title iframe svg".split())
# Elements that don't break the line of text they stand in.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Opening one of these closes an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Opening one of these closes an open paragraph.
BLOCKS = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
# An end tag or an implied one does not reach beyond these.
BARRIERS = frozenset("html body main article section aside nav header footer div form table td th ul ol dl blockquote figure button".split())

OUTERMOST = ("#page", "html", "body")
# Features of all elements that stand in the page itself, and of all others.
TOP, INNER = "top", "inner"
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？", '"', "”", "»")

_NAME = re.compile(r"/?([A-Za-z][^\s/>]*)")
_MARKS = re.compile(r"""\b(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile("[a-z]+")


@dataclass
class Page:
    """Elements in page order, so parents come before their children, and pieces of text with their element."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    marks: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, str]] = field(default_factory=list)  # element -1: a break
    linked: list[int] = field(default_factory=lambda: [0])  # characters of text in links, by element


def _tags(html: str) -> Iterator[tuple[str, str]]:
    """Text and tags in turn: ("", text) or (tag, what the tag holds)."""
    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        if start < 0:
            yield "", html[at:]
            return
        if start > at:
            yield "", html[at:start]
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = size if end < 0 else end + 3
        elif html.startswith(("<!", "<?"), start):
            end = html.find(">", start)
            at = size if end < 0 else end + 1
        elif m := _NAME.match(html, start + 1):
            end = html.find(">", start)
            while end > 0 and (inner := html[m.end() : end]).count('"') % 2 and (quote := html.find('"', end)) > 0:
                end = html.find(">", quote)
            if end < 0:
                return
            inner, name, at = html[m.end() : end], m[1].lower(), end + 1
            yield ("/" if html[start + 1] == "/" else "") + name, inner
            if name in RAW and html[start + 1] != "/":
                close = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
                at = close.start() if close else size
        else:
            yield "", "<"
            at = start + 1


def parse(html: str) -> Page:
    """The tree of elements, with missing end tags supplied."""
    page, stack, in_link = Page(), [0], False

    def close(names: set[str] | frozenset[str], barriers: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[depth]]
            if tag in names:
                del stack[depth:]
                return
            if tag in barriers:
                return

    for tag, inner in _tags(html):
        if not tag:
            text = unescape(inner)
            page.texts.append((stack[-1], text))
            page.linked[stack[-1]] += len(text.strip()) * in_link
            continue
        name = tag.lstrip("/")
        if name in INLINE:
            if name == "a":
                in_link = tag[0] != "/"
            continue
        page.texts.append((-1, " "))
        if tag[0] == "/":
            close({name}, frozenset() if name in BARRIERS else BARRIERS)
            continue
        if name in BLOCKS:
            close({"p"}, BARRIERS)
        if name in CLOSES:
            close(CLOSES[name], BARRIERS - CLOSES[name])
        if name not in VOID and name not in RAW:
            page.tags.append(name)
            page.parents.append(stack[-1])
            page.marks.append(inner)
            page.linked.append(0)
            if not inner.endswith("/") or name not in ("path", "circle"):
                stack.append(len(page.tags) - 1)
    return page


def features(page: Page) -> list[list[str]]:
    """What the model sees of each element."""
    n = len(page.tags)
    text, linked, sentences = [0] * n, page.linked[:], [0] * n
    for at, piece in page.texts:
        if at >= 0:
            text[at] += len(piece.strip())
            sentences[at] += piece.rstrip().endswith(SENTENCE_ENDS)
    for i in range(n - 1, 0, -1):
        above = page.parents[i]
        text[above] += text[i]
        linked[above] += linked[i]
        sentences[above] += sentences[i]
    out = []
    for i, tag in enumerate(page.tags):
        above = page.tags[page.parents[i]] if i else "#page"
        place = f"{tag} in {'page' if above in OUTERMOST else above}"
        own = [TOP if above in OUTERMOST else INNER, f"tag {tag}", place]
        if text[i] and tag not in OUTERMOST:
            own.append(f"links {4 * linked[i] // text[i]} of 4")
            own.append(f"sentences {min(sentences[i], 2)}")
        words = {w for name, value in _MARKS.findall(page.marks[i]) if name.lower() != "data-main" for w in _WORDS.findall(value.lower())}
        own += [f"mark {w}" for w in words] or [f"plain {place}"]
        out.append(own)
    return out


def _log_sum(x: float) -> float:
    """``log(1 + exp(x))``"""
    return x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))


def _expected(odds: float, share: float) -> float:
    """The log of ``exp(odds)`` for a share of elements and of 1 for the others."""
    return math.log(1 - share) + _log_sum(odds + math.log(share / (1 - share)))


@dataclass(frozen=True)
class TreeModel:
    """Log potentials of being content, against not."""

    feature: dict[str, float]
    # How often a child is content: in the page itself, in other elements, and in content.
    in_page: float
    in_other: float
    in_content: float

    def content(self, page: Page) -> list[float]:
        """The probability of each element to be content."""
        own = [sum(self.feature.get(f, 0.0) for f in fs) for fs in features(page)]
        starts = [self.in_page if page.tags[above] in OUTERMOST else self.in_other for above in page.parents]
        return marginals(own, page.parents, starts, self.in_content)


def marginals(own: list[float], parents: list[int], starts: list[float], stays: float) -> list[float]:
    """The probability of each element to be content, by messages from the leaves to the root and back.

    ``own`` has each element's log potential, ``starts`` how often one like it is content in a parent that is
    not, and ``stays`` how often in one that is.  The first element, the page itself, is no content.
    """
    up = own[:]  # log odds of an element from all below it
    message = [0.0] * len(own)
    for i in range(len(own) - 1, 0, -1):
        message[i] = _expected(up[i], stays) - _expected(up[i], starts[i])
        up[parents[i]] += message[i]
    full = up[:]
    full[0] = -math.inf
    for i in range(1, len(own)):
        above = full[parents[i]] - message[i]
        # The odds of this element by its parent alone.
        p = math.exp(above - _log_sum(above)) if above > -math.inf else 0.0
        share = p * stays + (1 - p) * starts[i]
        full[i] = up[i] + math.log(share / (1 - share))
    return [math.exp(x - _log_sum(x)) if x > -math.inf else 0.0 for x in full]


def fit(pages: list[str], strength: float = 0.1, turns: int = 10) -> TreeModel:
    """Learn from pages whose elements carry ``data-main="1"`` or ``"0"``; others are as their parents.

    A logistic regression tells how likely an element is content by its
    features alone, held back by ``strength`` times half the squares of its weights.
    Its odds, against those of all elements at the top or further in, are the element's potential.
    """
    names: dict[str, int] = {TOP: 0, INNER: 1}
    rows, columns, labels, moves = [], [], [], np.zeros((3, 2))
    for html in pages:
        page, own = parse(html), [0]
        for i in range(1, len(page.tags)):
            marks = {k.lower(): v.strip("\"'") for k, v in _MARKS.findall(page.marks[i])}
            above = page.parents[i]
            own.append(int(marks.get("data-main", own[above])))
            moves[2 if own[above] else int(page.tags[above] not in OUTERMOST), own[i]] += 1
        for i, known in enumerate(features(page)):
            columns += [names.setdefault(f, len(names)) for f in known]
            rows += [len(labels) + i] * len(known)
        labels += own
    x = np.zeros((len(labels), len(names)), np.float32)
    x[rows, columns] = 1
    y, weights = np.array(labels), np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x + strength * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (y - p) - strength * weights)
    for i in (0, 1):
        share = y[x[:, i] > 0].mean()
        weights[i] -= math.log(share / (1 - share))
    shares = (moves[:, 1] + 0.5) / (moves.sum(axis=1) + 1)
    return TreeModel(dict(zip(names, weights.tolist(), strict=True)), *shares.tolist())


@cache
def default_model() -> TreeModel:
    return fit(labelled_pages())


def main_text(html: str | None, model: TreeModel) -> str:
    page = parse(html or "")
    content = model.content(page)
    return " ".join("".join(" " if at < 0 else text if content[at] >= 0.5 else " " for at, text in page.texts).split())


def with_main_text(pages: DataFrame, model: TreeModel | None = None, text: str = "text") -> DataFrame:
    """``pages`` with the main text of their ``html``."""
    chosen = model or default_model()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, chosen) for p in pages], dtype=object)

    return pages.withColumn(text, extract("html"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: its main text and how long it is."""
    pages = with_main_text(corpus_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
