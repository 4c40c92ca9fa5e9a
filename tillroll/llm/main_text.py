"""The main text of web pages by tag-path ratios.

Text of one kind sits under the same path of tags from the root. For each path of a page
its text length and punctuation are added up; long, punctuated text marks content, short
link-like text marks menus. The ratios are smoothed over neighbouring blocks and fused, and
weighed down where a tag or label such as "sidebar" tells that a path stands around an
article. Text above the page's threshold counts for the elements around it and text below
it against them; the element with the most in its favour is the content. From there the
article's own element is looked up, so that its title and short lines stay.

The work grows in proportion to the page, however deeply its elements are nested.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[a-z!?/][^>]*>)", re.IGNORECASE | re.DOTALL)
_LABEL = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。、！？]")
_SPACE = re.compile(r"\s+")
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay inside a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold the article.
_APART = frozenset("head nav footer aside button select menu dialog".split())
# Words in class, id and role that name what stands around an article.
_LABELS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice "
                    "alert popup modal newsletter subscribe signup sidebar nav navbar navigation menu breadcrumb "
                    "breadcrumbs footer header masthead share sharing social pagination pager toolbar search login "
                    "complementary contentinfo".split())
# The same for other texts, which can be longer than the article and be articles themselves.
_OTHER_TEXTS = frozenset("comment comments disqus replies reply related recommended".split())
# Words beside a label that make it tell of the layout ("no-sidebar"), or of the article's own header ("entry-header").
_LAYOUT = frozenset("no not with without has have hide hidden".split())
_OWN = frozenset("entry post article story content".split())
_HEADERS = frozenset("header masthead banner".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that an opening tag of the same group ends.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


# How an element stands apart: never the article, other texts, or only by its label; and the weight of its paths.
_NEVER, _OTHER, _LABELLED = 3, 2, 1
_WEIGHTS = np.array([1.0, 0.05, 0.05, 0.0])
# Share of the page's mean ratio from which text counts as content.
_THRESHOLD = 0.4


class Element(NamedTuple):
    parent: int  # its place in the list of elements; smaller than the element's own
    tag: str
    kind: int  # how it stands apart, 0 if it doesn't
    path: int  # number of its tag path


class Block(NamedTuple):
    element: int
    text: str
    linked: bool  # a link and no heading


def _apart(tag: str, attributes: str, owned: bool) -> int:
    """How an element stands apart; 0 if it doesn't. ``owned``: it is inside an article or main element."""
    if tag in _APART or tag == "header" and not owned:
        return _NEVER
    kind = _LABELLED if tag == "form" else 0
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return kind
    for m in _LABEL.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.split(r"[^a-z]+", name))
            if not words.isdisjoint(_LAYOUT):
                continue
            if not words.isdisjoint(_OTHER_TEXTS):
                return _OTHER
            named = words & _LABELS
            if named and not (named <= _HEADERS and (owned or words & _OWN)):
                kind = _LABELLED
    return kind


class _Open(NamedTuple):
    tag: str
    element: int  # the element that its text belongs to; one inside a line has none of its own unless it stands apart
    linked: bool
    line: int  # place on the stack of the nearest element that is not inside a line, itself included


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page from the root, and its blocks of text, both in page order."""
    elements = [Element(0, "", 0, 0)]
    paths: dict[tuple[int, str, int], int] = {}
    found: list[Block] = []
    stack = [_Open("", 0, False, 0)]
    opened: Counter[str] = Counter()
    held: dict[int, list] = {}  # parts of the open block by element: whether all are links, texts
    at = 0

    def text(part: str) -> None:
        if part:
            block = held.setdefault(stack[-1].element, [True, []])
            block[0] = block[0] and (stack[-1].linked or part.isspace())
            block[1].append(part)

    def close_block() -> None:
        for e, (linked, parts) in held.items():
            if joined := _SPACE.sub(" ", references.unescape("".join(parts))).strip():
                found.append(Block(e, joined, linked and elements[e].tag not in _HEADINGS))
        held.clear()

    def close(size: int) -> None:
        opened.subtract(e.tag for e in stack[size:])
        del stack[size:]

    for m in _MARKUP.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text(" ")
            continue
        if tag not in _INLINE:
            close_block()
        if m[2]:
            if opened[tag]:
                size = len(stack) - 1
                while stack[size].tag != tag:
                    size -= 1
                close(size)
        elif tag not in _VOID and not m[4].endswith("/"):
            if tag not in _INLINE:
                ends, i = _ENDS.get(tag, {"p"}), stack[-1].line
                while stack[i].tag == "p" and "p" not in ends:
                    i = stack[i - 1].line
                if stack[i].tag in ends:
                    close(i)
            above = stack[-1]
            kind = _apart(tag, m[4], opened["article"] + opened["main"] > 0)
            e = above.element
            if kind or tag not in _INLINE:
                path = paths.setdefault((elements[e].path, tag, kind), len(paths) + 1)
                elements.append(Element(e, tag, kind, path))
                e = len(elements) - 1
            stack.append(_Open(tag, e, above.linked or tag == "a", above.line if tag in _INLINE else len(stack)))
            opened[tag] += 1
    text(page[at:])
    close_block()
    return elements, found


def _summed(elements: list[Element], own: list[float]) -> list[float]:
    """For each element the sum over itself and all inside it."""
    total = list(own)
    for e in range(len(elements) - 1, 0, -1):
        total[elements[e].parent] += total[e]
    return total


def path_weights(elements: list[Element], found: list[Block]) -> list[float]:
    """How far the tags and labels around each element let it be content.

    A label is not taken at its word if its element holds most of the punctuated text, which
    is that of the main element or articles if there are any.
    """
    articles, other = [False] * len(elements), [False] * len(elements)
    for e, (parent, tag, kind, _) in enumerate(elements):
        other[e] = other[parent] or kind > _LABELLED
        articles[e] = (articles[parent] or tag in ("article", "main")) and not other[e]
    inside, anywhere = [0.0] * len(elements), [0.0] * len(elements)
    for b in found:
        if not other[b.element] and _PUNCTUATION.search(b.text):
            anywhere[b.element] += len(b.text)
            inside[b.element] += len(b.text) * articles[b.element]
    held = _summed(elements, inside if any(inside) else anywhere)
    weights = [1.0] * len(elements)
    for e, (parent, _, kind, _) in enumerate(elements):
        covers = kind == _LABELLED and 2 * held[e] > held[0]
        weights[e] = weights[parent] * (1.0 if covers else _WEIGHTS[kind])
    return weights


def path_ratios(elements: list[Element], found: list[Block]) -> np.ndarray:
    """The fused, smoothed and weighted ratio of each block's tag path."""
    path = np.array([elements[b.element].path for b in found])
    blocks = np.bincount(path)[path]
    length = np.bincount(path, [len(b.text) for b in found])[path] / blocks
    marks = (1 + np.bincount(path, [len(_PUNCTUATION.findall(b.text)) for b in found])[path]) / blocks
    fused = np.log1p(length) * np.log1p(marks)
    smooth = np.convolve(np.pad(fused, 1, mode="edge"), [0.25, 0.5, 0.25], "valid")
    weights = path_weights(elements, found)
    return smooth * np.array([weights[b.element] for b in found])


def _holders(elements: list[Element], found: list[Block], gain: list[float], total: list[float]) -> set[int]:
    """The elements that make up the article: those around or inside the one with the most content."""
    best = top = max(range(len(elements)), key=lambda e: (total[e], e))
    while top:
        if elements[top].tag in ("article", "main"):
            return {top}
        top = elements[top].parent
    # Articles inside it, if they hold most of the content and are denser than what is around them.
    within, articles = [False] * len(elements), set()
    within[best] = True
    for e in range(best + 1, len(elements)):
        parent = elements[e].parent
        within[e] = within[parent] and parent not in articles
        if within[e] and elements[e].tag in ("article", "main") and total[e] > 0:
            articles.add(e)
    sizes = [0.0] * len(elements)
    for b in found:
        sizes[b.element] += len(b.text)
    sizes = _summed(elements, sizes)
    content, size = sum(total[e] for e in articles), sum(sizes[e] for e in articles)
    rest = sizes[best] - size
    if 2 * content > total[best] and (not rest or content / size - (total[best] - content) / rest > 1e-9):
        return articles
    # A title can stand just outside. Going up must not add more menus and the like than text.
    heads, own, around = ([0.0] * len(elements) for _ in range(3))
    for b, g in zip(found, gain):
        heads[b.element] += elements[b.element].tag in _HEADINGS
        (around if b.linked or g < 0 and elements[b.element].tag not in _HEADINGS else own)[b.element] += len(b.text)
    heads, own, around = (_summed(elements, v) for v in (heads, own, around))
    while best and not heads[best]:
        up = best
        while up and heads[up] == heads[best]:
            up = elements[up].parent
        if heads[up] == heads[best] or around[up] - around[best] > own[up] - own[best]:
            break
        best = up
    return {best}


def main_text(page: str) -> str:
    """The article of one page, a line for each block; empty if the page has no text."""
    elements, found = parse(page)
    if not found:
        return ""
    ratio = path_ratios(elements, found)
    size = np.array([len(b.text) for b in found])
    if not ratio.any():
        return ""
    gain = ((ratio - _THRESHOLD * (ratio * size).sum() / size.sum()) * size).tolist()
    own = [0.0] * len(elements)
    for b, g in zip(found, gain):
        own[b.element] += g
    total = _summed(elements, own)
    holders = _holders(elements, found, gain, total)
    semantic = all(elements[e].tag in ("article", "main") for e in holders)
    inside = [False] * len(elements)
    for e, (parent, _, kind, _) in enumerate(elements):
        inside[e] = e in holders or inside[parent] and not (kind and total[e] <= 0)
    return "\n".join(b.text for b, g in zip(found, gain)
                     if inside[b.element] and (semantic or g > 0 or not b.linked))


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out. Null and empty pages, and pages without text, give an empty text.
    A column already called ``name`` is replaced.
    """
    hidden = "_extracted"
    while hidden in pages.columns:
        hidden += "_"
    wide = pages.select("*", F.lit(None).cast("string").alias(hidden))
    place = pages.columns.index(html)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([main_text(p or "") for p in batch.column(place).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=batch.schema.names)

    return wide.mapInArrow(run, wide.schema).drop(name).withColumnRenamed(hidden, name)
