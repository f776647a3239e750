"""Main text of web pages by classifying flat text blocks.

A page is flattened to blocks of text.  A small decision tree, grown from a
labelled table of example blocks, decides about each block from its word
count and link density, those of its neighbours, and whether the nearest
telling element around it holds content (article, main) or furniture (nav,
footer, aside, forms, adverts, comments).
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import with_id

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|template|noscript|textarea|svg|iframe|title|select)\b[^>]*+>?"
    r".*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9-]*+)"
    r"(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)>?",
    re.DOTALL | re.IGNORECASE)
# White space of any kind, no-break spaces included.
_BLANKS = re.compile(r"\s+")
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
_CONTAINERS = frozenset(
    "article aside blockquote body details dialog div dl fieldset figure footer form head header li main "
    "menu nav ol section table td tr ul".split())
_INLINE = frozenset("a b em font i ins label small span strong".split())
_FURNITURE = frozenset("aside dialog fieldset footer form head header menu nav".split())
_CONTENT = frozenset(("article", "main"))
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Whole names, alone or with a place or number: "site-footer", but not "has-sidebar" or "header-fixed".
_FURNITURE_NAME = re.compile(
    r"(?<![^\s\"'])(?:(?:site|page|main|global|primary|secondary|left|right|top|bottom)[-_])?(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|"
    r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[-_](?:left|right|top|bottom|primary|secondary|area|box|list|section|\d+))?(?![^\s\"'])"
    # What stands around articles, named with its place or content: "post-comments", "related-articles".
    r"|(?<![^\s\"'])(?:(?:article|blog|content|entry|post|reader|story|user)[-_])?"
    r"(?:ads?|advert\w*|comments?|cookies?|newsletter|promo\w*|related|replies|share|sharing|sidebar|social|subscribe)"
    r"(?:[-_](?:articles?|banner|bar|buttons?|consent|content|form|items|links|notice|posts|signup|stories|thread))?"
    r"(?![^\s\"'])", re.IGNORECASE)

# Example blocks: region (1 content, 0 unknown, -1 furniture), words and link density of the
# block, of the one before and of the one after; and whether the block is main text.
EXAMPLES = np.array([
    (1, 40, 0.0, 35, 0.0, 50, 0.0, 1), (1, 3, 0.0, 60, 0.0, 45, 0.0, 1), (1, 8, 0.0, 12, 0.0, 70, 0.0, 1),
    (1, 1, 0.0, 30, 0.0, 4, 0.0, 1), (1, 25, 0.3, 30, 0.0, 30, 0.0, 1), (1, 6, 1.0, 40, 0.0, 20, 0.0, 1),
    (1, 90, 0.1, 6, 1.0, 2, 0.0, 1), (1, 15, 0.0, 0, 0.0, 0, 0.0, 1), (1, 2, 0.0, 2, 1.0, 3, 1.0, 1),
    (-1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 2, 1.0, 0, 0.0, 2, 1.0, 0), (-1, 9, 0.0, 1, 1.0, 10, 0.0, 0),
    (-1, 12, 0.0, 80, 0.0, 0, 0.0, 0), (-1, 45, 0.0, 30, 0.0, 50, 0.0, 0), (-1, 70, 0.1, 12, 0.0, 8, 0.0, 0),
    (-1, 5, 0.2, 40, 0.0, 6, 1.0, 0), (-1, 30, 0.0, 1, 1.0, 40, 0.0, 0), (-1, 3, 0.0, 20, 0.0, 90, 0.0, 0),
    (0, 35, 0.0, 8, 0.0, 40, 0.0, 1), (0, 60, 0.1, 50, 0.0, 30, 0.0, 1), (0, 22, 0.0, 4, 0.0, 0, 0.0, 1),
    (0, 18, 0.2, 45, 0.0, 33, 0.1, 1), (0, 7, 0.0, 2, 1.0, 55, 0.0, 1), (0, 4, 0.0, 38, 0.0, 41, 0.0, 1),
    (0, 1, 1.0, 1, 1.0, 2, 1.0, 0), (0, 3, 1.0, 30, 0.0, 2, 1.0, 0), (0, 14, 0.9, 3, 1.0, 5, 1.0, 0),
    (0, 25, 0.8, 20, 0.9, 18, 0.7, 0), (0, 4, 0.0, 2, 1.0, 3, 0.0, 0), (0, 6, 0.0, 5, 0.5, 0, 0.0, 0),
    (0, 2, 0.0, 3, 0.0, 1, 1.0, 0), (0, 5, 0.6, 50, 0.0, 40, 0.0, 0),
    # Long text before a heading, a short line, a link or nothing.
    (0, 45, 0.0, 50, 0.0, 0, 0.0, 1), (0, 80, 0.0, 3, 0.0, 4, 0.0, 1), (0, 30, 0.0, 60, 0.0, 2, 1.0, 1),
    (0, 26, 0.1, 0, 0.0, 12, 0.0, 1), (0, 150, 0.0, 5, 0.0, 20, 0.0, 1), (0, 60, 0.0, 1, 1.0, 1, 1.0, 1),
    # First headings, and items of lists between each other and next to long text.
    (0, 3, 0.0, 0, 0.0, 60, 0.0, 1), (0, 6, 0.0, 0, 0.0, 35, 0.0, 1), (0, 2, 0.0, 3, 1.0, 80, 0.0, 1),
    *((0, words, 0.0, before, 0.0, after, 0.0, 1)
      for words in (1, 2, 4, 9, 14) for before, after in ((50, 50), (50, 4), (4, 50), (4, 4), (1, 1))),
    # Content and furniture of every length.
    *((region, words, 0.0, before, 0.0, after, 0.0, int(region > 0))
      for region in (-1, 1) for words in (1, 4, 8, 14, 18, 19, 20, 21, 22, 23, 24, 26, 35, 60, 90, 150)
      for before, after in ((0, 0), (40, 40), (4, 60), (60, 4))),
])


def grow_tree(table: np.ndarray) -> tuple | int:
    """A decision tree (column, bound, tree up to the bound, tree above it) or a class."""
    labels = table[:, -1]
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for column in range(table.shape[1] - 1):
        values = np.unique(table[:, column])
        for bound in (values[1:] + values[:-1]) / 2:
            low = table[:, column] <= bound
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, float(bound))
    if best is None:
        return int(labels.mean() >= 0.5)
    low = table[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(table[low]), grow_tree(table[~low])


def _named_furniture(attributes: str) -> bool:
    """Whether an element's class, id or role says that it is no part of an article."""
    named = " ".join(_NAMED.findall(attributes)) if attributes else ""
    return bool(named and _FURNITURE_NAME.search(named))


def _region(name: str, attributes: str, around: int) -> int:
    """The region inside an element: 1 content, 0 unknown, -1 furniture by its class, id or role, -2 by its element.

    An article inside furniture that only a name tells is content, unless it has such a name itself.
    """
    if name in _FURNITURE:
        return -2
    if name in _CONTENT and around >= 0:
        return 1
    if name == "body" or around == -2:
        return around
    if _named_furniture(attributes):
        return -1
    return 1 if name in _CONTENT else around


def text_blocks(page: str) -> list[tuple[int, str, int, int]]:
    """The page's non-empty text blocks in order: region, text, words and linked words.

    Buttons and inline elements named as furniture are left out of their block.
    """
    blocks: list[tuple[int, str, int, int]] = []
    open_elements: list[tuple[str, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    region, in_link, at = 0, False, 0
    # Whether the block's own element is named as furniture; the inline element being left out, and its depth.
    own, skipped, depth = False, "", 0

    def close_block() -> None:
        text = _BLANKS.sub(" ", html.unescape("".join(parts))).strip(" ")
        if text:
            links = len(_BLANKS.sub(" ", html.unescape("".join(linked))).split())
            blocks.append((-1 if own else max(region, -1), text, text.count(" ") + 1, links))
        parts.clear()
        linked.clear()

    for tag in _TAG.finditer(page):
        if tag.start() > at and not skipped:
            parts.append(page[at:tag.start()])
            if in_link:
                linked.append(page[at:tag.start()] + " ")
        at = tag.end()
        name = tag["name"]
        if name is None:
            continue
        name = name.lower()
        if skipped and name not in _BLOCKS:
            depth += (-1 if tag["close"] else 1) if name == skipped else 0
            skipped = skipped if depth else ""
        elif name == "button" or name in _INLINE and _named_furniture(tag["attributes"]):
            skipped, depth = ("", 0) if tag["close"] else (name, 1)
        elif name == "a":
            in_link = not tag["close"]
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close_block()
            in_link, skipped, depth = False, "", 0
            own = name not in _CONTAINERS and not tag["close"] and _named_furniture(tag["attributes"])
            if name not in _CONTAINERS:
                continue
            if not tag["close"]:
                region = _region(name, tag["attributes"], region)
                open_elements.append((name, region))
            elif any(name == element for element, _ in open_elements):
                while open_elements.pop()[0] != name:
                    pass
                region = open_elements[-1][1] if open_elements else 0
    if not skipped:
        parts.append(page[at:])
    close_block()
    return blocks


def main_text(page: str, tree: tuple | int) -> str:
    """The blocks that the tree accepts, one per line."""
    blocks = text_blocks(page)
    around = [(0, 0.0), *((words, min(1.0, links / words)) for _, _, words, links in blocks), (0, 0.0)]
    kept = []
    for i, (region, text, _, _) in enumerate(blocks):
        features = (region, *around[i + 1], *around[i], *around[i + 2])
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      examples: np.ndarray = EXAMPLES) -> DataFrame:
    """(id, text) for every page; the text is empty for NULL, empty and text-free pages.

    Character references are decoded, white space inside a block becomes one
    space, and unclosed or cut-off markup is read as far as it goes.  Repeated
    rows give repeated results; other columns are not read.
    """
    tree = grow_tree(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, with_id(rows, "text string"))
