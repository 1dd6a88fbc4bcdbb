"""Main text of web pages by tag-path ratios.

A page falls into text blocks, each under a path of tags from the root. Paths that carry the article
hold much text and many sentence marks per block, menus and notices little of both. The two ratios are
summed per path, smoothed over the page, multiplied and held against a threshold. The chosen paths show where
the article is; the lists, tables and titles in the same element belong to it too. Elements whose own
tag or role says that they are no article text are left out from the start. An <article> or <main>
element that holds most of the page's text raises the score of what is in it; smaller ones may as well
be teasers, and say nothing. Classes and ids that name other parts of a page lower the score, unless
their element holds most of the text with its headings: then they speak of the layout around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A path is content from this share of the page's best smoothed and fused ratio.
LEAST_SHARE = 0.12
#: The same for paths outside the element that holds the best one, and for articles of their own in it.
LEAST_SHARE_OUTSIDE = 0.3
#: Factor on the ratio of blocks in an <article> or <main> element with most of the page's text.
ARTICLE_WEIGHT = 2.0
#: Factor on the ratio of blocks in an element whose class or id names a part other than the article.
MARKED_WEIGHT = 0.05

#: The article's element holds at least this share of the text that the ratios chose.
LEAST_IN_REGION = 0.8

#: Elements whose content is no markup and no text of the page.
_RAW = frozenset("script style title textarea noscript iframe template xmp noembed noframes svg math object".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold no article text wherever they stand.
_OTHER = frozenset("nav footer aside form button select input dialog menu fieldset option datalist".split())
_ARTICLE = frozenset(("article", "main"))
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
#: Words of class and id attributes that name parts other than the article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar "
    "aside widget footer masthead comment comments disqus respond replies related recommended share sharing social "
    "newsletter subscribe signup login search toolbar skip".split()
)
#: First words of names that tell what an element has beside its text, as in has-sidebar.
_LAYOUT = frozenset("has no with without".split())
#: An open element that the start of one of the others ends, as its own end tag may be missing.
_ENDS = {"body": {"head"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements open at once; what opens beyond them counts as part of the innermost.
DEEPEST = 256
_SCOPE = frozenset("ul ol dl table body html article main section div td th blockquote".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    # A quote that is never closed ends with the tag. A tag that is never closed takes the rest of the page.
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:[\"'][^>]*+)?)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_HEADING = re.compile(r"/h[1-6]\Z")
_SENTENCE_MARK = re.compile(r"[.,;:!?、。，！？؟،।]")


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says of itself that it is no article text."""
    if tag in _OTHER or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if (name == "role" and value in _ROLES) or name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether an element's class or id names a part other than the article."""
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    named = (m for m in _ATTRIBUTE.finditer(attributes) if m[1].lower() in ("class", "id"))
    names = [re.split("[_-]+", name) for m in named for name in (m[2] or m[3] or m[4] or "").lower().split()]
    return any(words[0] not in _LAYOUT and not _MARKS.isdisjoint(words) for words in names)


def text_blocks(html: str) -> list[tuple[str, tuple[int, ...], tuple[int, ...], int, str]]:
    """(path, elements around it, telling ones of them, characters in links, text) of each block, in page order.

    Elements are known by where their content begins. Telling ones are <article> and <main>, and with negative
    numbers those with the class or id of another part.
    """
    blocks, text, linked = [], [], 0
    # Tag, whether it or an outer one is left out, telling elements, whether in a link, path, elements.
    stack: list[tuple[str, bool, tuple[int, ...], bool, str, tuple[int, ...]]] = []

    def close() -> None:
        nonlocal linked
        words = " ".join("".join(text).split())
        if words:
            _, _, telling, _, path, elements = stack[-1] if stack else ("", False, (), False, "", ())
            blocks.append((path, elements, telling, linked, words))
        text.clear()
        linked = 0

    def drop(tags: set[str] | frozenset[str], scope: frozenset[str]) -> None:
        """Closes the innermost of `tags`, unless an element of `scope` stands before it."""
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in tags:
                del stack[k:]
                return
            if stack[k][0] in scope:
                return

    at, end = 0, len(html)
    while at < end:
        token = _TOKEN.search(html, at)
        if at < (stop := token.start() if token else end) and not (stack and stack[-1][1]):
            piece = unescape(html[at:stop])
            text.append(piece)
            linked += len(piece.strip()) if stack and stack[-1][3] else 0
        if not token:
            break
        at = token.end()
        if token[0].startswith("<![CDATA[") and not (stack and stack[-1][1]):
            text.append(token[0][9:].removesuffix("]]>"))
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in _RAW and not token[1]:
            if not token[3].endswith("/"):
                over = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
                at = over.end() if over else end
            continue
        if tag == "br":
            text.append(" ")
        if tag not in _INLINE:
            close()
            if not token[1]:
                drop({"p"}, _SCOPE)
                if tag in _ENDS:
                    drop(_ENDS[tag], _SCOPE - {tag})
        if token[1]:
            if any(tag == open_ for open_, *_ in stack):
                drop({tag}, _SCOPE - {tag} if tag in _INLINE or tag == "p" else frozenset())
        elif tag not in _VOID and len(stack) < DEEPEST:
            out, telling, in_link, path, elements = stack[-1][1:] if stack else (False, (), False, "", ())
            marked = _is_marked(tag, token[3])
            if tag in _ARTICLE or marked:
                telling = (*telling, at if tag in _ARTICLE else -at)
            out = out or (marked and tag in _INLINE) or _is_other(tag, token[3], any(x > 0 for x in telling))
            if tag not in _INLINE:
                path, elements = f"{path}/{tag}".lstrip("/"), (*elements, at)
            stack.append((tag, out, telling, in_link or tag == "a", path, elements))
    close()
    return blocks


def _complete(taken: list[bool], blocks: list[tuple], weights: list[float], articles: set[int]) -> None:
    """Adds the rest of the article to the blocks that the ratios chose: lists, code, tables, quotes and titles.

    The article is the innermost element with most of the chosen text, or an <article> or <main> element around
    it with most of the page's. Parts with the class or id of something else stay out, and so do elements of
    their own kind in it, such as reader comments. Outside <article> and <main>, so do blocks that are mostly links.
    """
    around: dict[tuple[int, ...], int] = defaultdict(int)
    for (_, elements, _, _, text), take in zip(blocks, taken, strict=True):
        around[elements] += len(text) if take else 0
    chosen: dict[int, int] = defaultdict(int)
    for elements, size in around.items():
        for element in elements:
            chosen[element] += size
    whole = sum(around.values())
    region = max((x for x, size in chosen.items() if whole and size >= LEAST_IN_REGION * whole), default=None)
    if region is None:
        return
    outer = next(elements for elements in around if region in elements)
    own = [x for x in outer[: outer.index(region) + 1] if x in articles]
    region = own[-1] if own else region
    depth = outer.index(region) + 1
    tags = {elements: path.split("/") for path, elements, *_ in blocks if region in elements}
    if any(names[depth - 1] in ("html", "body") for names in tags.values()):
        return
    for k, (_, elements, _, linked, text) in enumerate(blocks):
        if elements in tags and weights[k] >= 1:
            taken[k] |= "article" not in tags[elements][depth:] and (bool(own) or 2 * linked <= len(text))


def content_blocks(blocks: list[tuple[str, tuple[int, ...], tuple[int, ...], int, str]]) -> list[str]:
    """The texts of the blocks that make up the article."""
    if not blocks:
        return []
    held: dict[int, int] = defaultdict(int)
    for _, _, telling, _, text in blocks:
        for element in telling:
            held[element] += len(text)
    most = sum(len(text) for *_, text in blocks) / 2
    headings = [telling for path, _, telling, *_ in blocks if _HEADING.search(path)]
    layout = {x for x, size in held.items() if size > most and (not headings or any(x in telling for telling in headings))}
    weights = []
    for _, _, telling, *_ in blocks:
        weight = ARTICLE_WEIGHT if any(x > 0 and held[x] > most for x in telling) else 1
        weights.append(weight * (MARKED_WEIGHT if any(x < 0 and x not in layout for x in telling) else 1))
    # Blocks of one path but different weights are judged apart.
    paths = [(path, weight) for (path, *_), weight in zip(blocks, weights, strict=True)]
    sums: dict[tuple[str, float], np.ndarray] = defaultdict(lambda: np.zeros(3))
    for path, (*_, linked, text) in zip(paths, blocks, strict=True):
        sums[path] += (max(len(text) - 2 * linked, 0), len(_SENTENCE_MARK.findall(text)), 1)
    ratios = np.array([sums[path][:2] / sums[path][2] for path in paths])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = np.minimum((padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4, 2 * ratios)
    fused = np.sqrt(smooth[:, 0] * (smooth[:, 1] + 0.05)) * weights
    best: dict[tuple[str, float], float] = defaultdict(float)
    for path, value in zip(paths, fused, strict=True):
        best[path] = max(best[path], float(value))
    top = max(best, key=best.__getitem__)
    around = top[0].rpartition("/")[0] + "/"
    inside = lambda path: f"{path}/".startswith(around) and "article" not in path[len(around) :].split("/")
    least = {path: best[top] * (LEAST_SHARE if inside(path[0]) else LEAST_SHARE_OUTSIDE) for path in best}
    taken = [best[path] > 0 and best[path] >= least[path] for path in paths]
    _complete(taken, blocks, weights, {x for x, size in held.items() if x > 0 and size > most})
    for k in range(len(blocks) - 2, -1, -1):  # a heading has no sentences; it goes with what it stands above
        taken[k] |= taken[k + 1] and weights[k] >= weights[k + 1] and _HEADING.search(blocks[k][0]) is not None
    return [text for (*_, text), take in zip(blocks, taken, strict=True) if take]


def main_text(html: str | None) -> str:
    """The page's article: one line for each block, white space within a block as one space."""
    return "\n".join(content_blocks(text_blocks(html or "")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html); null pages are empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")
