"""Main text of web pages by tag-path ratios.

Every block of text has a tag path, the chain of elements and their classes
from the root to it.  Paragraphs of an article share a path and hold much text
with punctuation; menus, teasers and short comments hold little.  Text length
and punctuation are summed per path, smoothed over neighbouring blocks and
fused into one value.  Paths above a threshold mark the sections that hold the
content.  Paragraphs, lists and headings directly in these are taken whatever
their length, and so are sections inside them that hold a sentence or
preformatted text.  Headings above a section of content are taken too.

Class names, ids and roles can mark an element as surroundings, unless the
ratios show that the page's main text is in it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import read_table, text_slices

# A path is content from this share of the page's highest fused value.
THRESHOLD = 0.25
# Weight of each neighbour's path in smoothing, if it is in the same section.
NEIGHBOUR = 0.25
# Factor on the values inside a page's only article or main element; several are often teasers.
ARTICLE_WEIGHT = 1.5

# Elements whose text no reader sees, elements without content, and elements inside a line of text.
HIDDEN = "script style noscript template textarea select svg iframe object title"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements and words in class, id or role that mark what surrounds an article.
AROUND = frozenset("nav footer aside form button dialog menu".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promotion related replies responses share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget complementary contentinfo".split()
)
# Words beside them in a name, as in "no-sidebar", tell how an element is laid out, not what it is.
LAYOUT_WORDS = frozenset("no has with without open closed".split())
ARTICLE = frozenset("article main".split())
# Elements that names do not mark as surroundings.
NEVER_NAMED = ARTICLE | {"html", "body"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are part of the section around them; all others are sections.
FLOW = HEADINGS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure header hgroup li ol p pre summary table tbody td tfoot th thead tr ul".split()
)
# Opening one of these closes an open element of the same group.
CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
BLOCKS_CLOSE_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

# A "<" outside of quotes begins the next tag, so an unfinished one ends there.
_ATTRIBUTES = r"""(?:[^"'<>]++|"[^"]*+"|'[^']*+')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN.replace(' ', '|')})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[/!?][^>]*(?:>|\Z)|<[a-z][^<]*\Z",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
_SENTENCE = re.compile(r"[.;:?…](?:\s|\Z)|[。；：？]")


class Element(NamedTuple):
    """An element of a page; ``parent``, ``section`` and ``article`` are numbers of elements, 0 for the page itself."""

    tag: str
    parent: int
    path: int  # the same for all elements with the same tags and classes from the root
    section: int  # the innermost section it is in, or itself
    article: int  # the outermost article or main element it is in, or itself
    around: bool  # whether its tag, or one it is in, stands for what surrounds an article
    named: bool  # whether its own class, id or role does


def _element(tag: str, attributes: str, number: int, parent: int, above: Element, paths: dict[tuple[int, str, str], int]) -> Element:
    values = {name.lower(): "".join(found) for name, *found in reversed(_ATTRIBUTE.findall(attributes))}
    names = [set(re.split(r"[^a-z0-9]+", name)) for key in ("class", "id", "role") for name in values.get(key, "").lower().split()]
    classes = values.get("class", "")
    hidden = "hidden" in values or values.get("aria-hidden", "").lower() == "true" or bool(_NOT_SHOWN.search(values.get("style", "")))
    around = above.around or tag in AROUND or hidden or (tag == "header" and not above.article)
    article = above.article or (number if tag in ARTICLE or any("main" in words for words in names) and tag not in NEVER_NAMED else 0)
    named = tag not in NEVER_NAMED and any(words & AROUND_WORDS and not words & LAYOUT_WORDS for words in names)
    path = paths.setdefault((above.path, tag, classes), len(paths) + 1)
    return Element(tag, parent, path, above.section if tag in FLOW else number, article, around, named)


def text_blocks(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The page's elements, and its blocks of text in order: element number and text with single spaces."""
    elements, paths = [Element("", 0, 0, 0, 0, False, False)], {}
    blocks, open_elements, text, at = [], [0], [], 0
    still_open: Counter[str] = Counter()

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((open_elements[-1], joined))
        text.clear()

    def close(names: str) -> None:
        """Close the innermost open element of one of these names, and all within it."""
        wanted = names.split()
        while any(still_open[name] for name in wanted):
            tag = elements[open_elements.pop()].tag
            still_open[tag] -= 1
            if tag in wanted:
                return

    for m in _MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in ("br", "wbr", "img"):
            text.append(" " if tag == "br" else "")
            continue
        end_block()
        if m[2]:
            close(tag)
            continue
        if tag in BLOCKS_CLOSE_P and elements[open_elements[-1]].tag == "p":
            close("p")
        if tag in CLOSES and elements[open_elements[-1]].tag in CLOSES[tag].split():
            close(CLOSES[tag])
        if tag not in VOID:
            parent = open_elements[-1]
            open_elements.append(len(elements))
            still_open[tag] += 1
            elements.append(_element(tag, m[4], len(elements), parent, elements[parent], paths))
    text.append(page[at:])
    end_block()
    return elements, blocks


def _content_paths(elements: list[Element], blocks: list[tuple[int, str]]) -> set[int]:
    """Paths whose smoothed and fused value is above the threshold."""
    if not blocks:
        return set()
    holders = [elements[e] for e, _ in blocks]
    sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for holder, (_, text) in zip(holders, blocks):
        sums[holder.path] += (len(text), len(_PUNCTUATION.findall(text)), 1)
    # Characters per block of the path, and punctuation per block, along the page.
    means = {path: (chars / n, 1 + marks / n) for path, (chars, marks, n) in sums.items()}
    ratios = np.array([means[h.path] for h in holders])
    smooth = ratios.copy()
    sections = np.array([h.section for h in holders])
    together = (sections[1:] == sections[:-1])[:, None]
    step = NEIGHBOUR * np.diff(ratios, axis=0) * together
    smooth[:-1] += step
    smooth[1:] -= step
    only = len({h.article for h in holders} - {0}) == 1
    fused: dict[int, float] = defaultdict(float)
    for holder, value in zip(holders, smooth.prod(1).tolist()):
        fused[holder.path] = max(fused[holder.path], value * (ARTICLE_WEIGHT if only and holder.article else 1))
    level = THRESHOLD * max(fused.values())
    return {path for path, value in fused.items() if value >= level}


def _without_named(elements: list[Element], blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Leave out blocks in elements named as surroundings, unless these hold the main text.

    An element holds it with most of the page's sentences in content paths, if
    the page's title is in it too, or if no other such sentence and no article
    is outside of it.
    """
    if not any(element.named for element in elements):
        return blocks
    content = _content_paths(elements, blocks)
    # Per element: characters of sentences in content paths, titles, and blocks in articles.
    held = [[0, 0, 0] for _ in elements]
    for e, text in blocks:
        held[e][0] += len(text) if elements[e].path in content and _PUNCTUATION.search(text) else 0
        held[e][1] += elements[e].tag == "h1"
        held[e][2] += elements[e].article > 0
    for e in range(len(elements) - 1, 0, -1):
        above = held[elements[e].parent]
        above[:] = [a + b for a, b in zip(above, held[e])]
    out = [False]
    for element, (chars, titles, in_articles) in zip(elements[1:], held[1:]):
        main = 2 * chars > held[0][0] and (titles > 0 or (chars == held[0][0] and in_articles == held[0][2]))
        out.append(out[element.parent] or (element.named and not main))
    return [(e, text) for e, text in blocks if not out[e]]


def main_text(page: str) -> str:
    """The article's text: its blocks in page order, joined by one space."""
    elements, blocks = text_blocks(page)
    blocks = _without_named(elements, [(e, text) for e, text in blocks if not elements[e].around])
    content = _content_paths(elements, blocks)
    sections = {elements[e].section for e, _ in blocks if elements[e].path in content}
    spoken = {elements[e].section for e, text in blocks if elements[e].tag == "pre" or _SENTENCE.search(text)}
    # Elements inside a section of content; a parent comes before its children.
    inside = [False]
    for element in elements[1:]:
        above = elements[element.parent]
        inside.append(inside[element.parent] or (above.section in sections and elements[above.section].tag not in ("", "html", "body")))
    taken, leading = [], set()  # leading: elements with content further down the page
    for e, text in reversed(blocks):
        element = elements[e]
        if element.section in sections or (inside[element.section] and element.section in spoken):
            taken.append(text)
            while e and e not in leading:
                leading.add(e)
                e = elements[e].parent
        elif element.tag in HEADINGS and element.section in leading and elements[element.section].tag not in ("", "html", "body"):
            taken.append(text)
    return " ".join(reversed(taken))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            texts = [main_text(page or "") for page in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars``.

    Null counts as an empty page; a page without an article has empty text.
    Unclosed and stray tags are allowed.  Other columns are ignored.
    """
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("text"))
    found = pages.mapInArrow(_extract, f"id {pages.schema['id'].dataType.simpleString()}, url string, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
