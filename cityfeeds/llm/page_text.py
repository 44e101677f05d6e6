"""Main text of web pages by the best contiguous stretch of words and tags.

A page is a sequence of words and tags. Words score by where they stand (in an
article, a menu, a link ...), tags cost something. The stretch with the highest
sum, found in one pass, is the article; blocks inside it whose own words sum to
less than nothing, such as an advert between paragraphs, are left out. All
weights are log odds counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from cityfeeds.llm.page_samples import PAGES, Main

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z|["'][^>]*(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "button", "object", "canvas"}
# Elements that run on within a line of text; all others start and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that can hold a part of a page.
HOLDERS = {"article", "aside", "body", "dd", "details", "div", "dl", "fieldset", "footer", "form", "header", "li", "main", "menu", "nav", "ol", "section", "table", "td", "th", "tr", "ul"}
PARTS = {"nav": "menu", "menu": "menu", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "article": "main", "main": "main"}
# What the words of a class, id or role say about a part of a page.
PART_WORDS = {
    "comment": {"comment", "comments", "commentlist", "disqus", "replies", "reply", "respond"},
    "advert": {"ad", "ads", "adsense", "advert", "advertisement", "adverts", "promo", "promotion", "sponsor", "sponsored"},
    "notice": {"alert", "banner", "consent", "cookie", "cookies", "gdpr", "modal", "newsletter", "notice", "paywall", "popup", "subscribe"},
    "menu": {"breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation", "pager", "pagination", "toc"},
    "aside": {"aside", "related", "recommended", "share", "sharing", "sidebar", "social", "widget"},
    "footer": {"colophon", "copyright", "footer"},
    "header": {"header", "masthead"},
    "form": {"login", "search", "signup"},
    "main": {"article", "content", "entry", "main", "post", "story"},
}
# A name with one of these tells how an element looks or what it is filed under (has-sidebar, comments-open, ad-free), not what it is.
STATES = {
    "category", "closed", "disabled", "enabled", "format", "free", "has", "hidden", "hide", "is", "no", "off", "on", "open", "show", "status", "tag", "target",
    "type", "with", "without",
}

MOST_COST = -2.0


@cache
def _part(name: str, named: str) -> str | None:
    """The part of a page that an element is, by its name and by each name in its class, id and role.

    Of a name made of several words the last known one counts: an article-sidebar is a
    sidebar. Names of one word go before longer ones, and main text before the rest.
    Main and article elements are what they are called, except comments and adverts.
    """
    found: dict[bool, set[str]] = {True: set(), False: set()}
    for each in named.lower().split():
        words = _WORD.findall(each)
        parts = [part for w in words for part, known in PART_WORDS.items() if w in known]
        if parts and not STATES & set(words):
            found[len(words) == 1 and words[0] == each].add(parts[-1])
    if name == "main":
        return "main"
    order = ["main", *PART_WORDS]
    said = next((part for sure in (True, False) for part in order if part in found[sure]), None)
    if PARTS.get(name) == "main" and said not in ("comment", "advert"):
        return "main"
    return said or PARTS.get(name)


@dataclass
class Piece:
    """A tag (``words`` is None) or a run of text, with the part of the page it stands in."""

    at: int
    kind: str
    words: list[str] | None = None
    glued: tuple[bool, bool] = (False, False)
    block: int = 0
    holder: int = 0


@dataclass
class Holder:
    """An element that can hold a part of a page, the one around it, and what its name, class, id and role say."""

    name: str
    around: int
    part: str | None


def _parts(holders: list[Holder], plain: set[int]) -> list[str]:
    """The part of the page that each holder stands for; those in ``plain`` are only wrappers."""
    parts = ["plain"]
    for k, holder in enumerate(holders[1:], 1):
        inside = parts[holder.around]
        part = holder.part if inside in ("plain", "main") and (k not in plain or holder.part == "main") else None
        if inside == "main" and part == "header":  # the article's own heading
            part = None
        parts.append(part or inside)
    return parts


def _wrappers(found: list[Piece], holders: list[Holder]) -> set[int]:
    """Elements around the page's main element or, without one, around its longest article.

    An article counts only if it is longer than all text in no part of the page,
    or a teaser in a sidebar would pass for the page's own article.
    """
    marked = [k for k, h in enumerate(holders) if h.name in ("article", "main") and h.part == "main"]
    if not marked:
        return set()
    sizes = [0] * len(holders)
    for p in found:
        sizes[p.holder] += len(p.words or ())
    free = sum(n for n, part in zip(sizes, _parts(holders, set()), strict=True) if part == "plain")
    for k in range(len(holders) - 1, 0, -1):
        sizes[holders[k].around] += sizes[k]
    longest = max(marked, key=lambda k: (holders[k].name == "main", sizes[k]))
    if holders[longest].name != "main" and sizes[longest] <= free:
        return set()
    around = set()
    while longest := holders[longest].around:
        around.add(longest)
    return around


def pieces(page: str) -> list[Piece]:
    """Tags and texts in page order. Markup that is cut off or never closed ends with the page."""
    holders = [Holder("", 0, None)]
    found = list(_pieces(page, holders))
    parts = _parts(holders, _wrappers(found, holders))
    for p in found:
        if p.words is not None:
            p.kind = parts[p.holder] + p.kind
    return found


def _pieces(page: str, holders: list[Holder]) -> Iterator[Piece]:
    """The pieces, of which texts have no part yet; ``holders`` is filled on the way."""
    open_ = [0]
    at, links, block, end = 0, 0, 0, len(page)

    def text(first: int, last: int) -> Piece | None:
        raw = html.unescape(page[first:last]) if "&" in page[first:last] else page[first:last]
        found = raw.split()
        if not raw:
            return None
        return Piece(first, " link" if links else "", found, (not raw[0].isspace(), not raw[-1].isspace()), block, open_[-1])

    while at < end:
        tag = _TAG.search(page, at)
        if found := text(at, tag.start() if tag else end):
            yield found
        if not tag:
            return
        at = tag.end()
        closing, name, rest = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name in HIDDEN:
            if not closing and not rest.endswith("/"):
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
                at = close.end() if close else end
            yield Piece(at, name, None, (False, False), block)
            continue
        if name not in INLINE:
            block += 1
            links = 0
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            yield Piece(tag.start(), "", [], (False, False), block, open_[-1])
        if name in HOLDERS:
            if closing:
                depth = next((k for k in range(len(open_) - 1, 0, -1) if holders[open_[k]].name == name), None)
                if depth:
                    del open_[depth:]
            else:
                named = " ".join(filter(None, (x for m in _NAMES.findall(rest) for x in m)))
                holders.append(Holder(name, open_[-1], None if name == "body" else _part(name, named)))
                open_.append(len(holders) - 1)
        yield Piece(tag.start(), name, None, (False, False), block)


def placed(page: str) -> list[Piece]:
    """The pieces; where marked articles hold most of the free text, the rest of it stands ``beside`` them."""
    found = pieces(page)
    words = Counter()
    for p in found:
        words[p.kind.split()[0]] += len(p.words or ())
    if words["main"] > words["plain"]:
        for p in found:
            if p.words is not None:
                p.kind = p.kind.replace("plain", "beside")
    return found


@dataclass
class Weights:
    """Score of a word by its place, and of a tag by its name."""

    words: dict[str, float]
    tags: dict[str, float]
    other_tag: float = -0.1


def learn(pages: list[list[str]]) -> Weights:
    """Log odds of lying in the main text, counted on labelled pages. Tags always cost something."""
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    tags: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for page in pages:
        ends, total = [], 0
        for part in page:
            total += len(part)
            ends.append((total, isinstance(part, Main)))
        for piece in placed("".join(page)):
            main = next((m for last, m in ends if piece.at < last), False)
            if piece.words is None:
                tags[main][piece.kind] += 1
            else:
                seen[main][piece.kind] += len(piece.words)
    odds = lambda c, k: math.log((c[True][k] + 0.5) / (c[False][k] + 0.5))
    places = [p + link for p in ("plain", "beside", *PART_WORDS) for link in ("", " link")]
    return Weights(
        {k: odds(seen, k) if seen[True][k] + seen[False][k] else odds(seen, k.removesuffix(" link")) for k in places},
        {k: min(-0.05, max(-1.0, odds(tags, k) / 4 - 0.1)) for k in tags[True] | tags[False]},
    )


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the stretch with the highest sum; both 0 if none is above zero."""
    best, found, total, first = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        total += score
        if total <= 0:
            total, first = 0.0, k + 1
        elif total > best:
            best, found = total, (first, k + 1)
    return found


def _score(piece: Piece, weights: Weights) -> float:
    if piece.words is None:
        return weights.tags.get(piece.kind, weights.other_tag)
    # A run that is left out anyway costs little, so that a long advert doesn't cut an article in two.
    return max(MOST_COST, len(piece.words) * weights.words[piece.kind])


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of the main text, one a line; empty if no stretch of the page scores above zero."""
    found = placed(page or "")
    best_range = best_stretch([_score(piece, weights) for piece in found])
    blocks: dict[int, list[Piece]] = {}
    for piece in found[slice(*best_range)]:
        if piece.words is not None:
            blocks.setdefault(piece.block, []).append(piece)
    lines = []
    for block in blocks.values():
        if sum(len(p.words) * weights.words[p.kind] for p in block) <= 0:
            continue
        line, glue = "", False
        for p in block:
            if p.words:
                line += ("" if glue and p.glued[0] or not line else " ") + " ".join(p.words)
                glue = p.glued[1]
            else:
                glue = False
        lines.append(line)
    return "\n".join(lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = learn(PAGES)
    for batch in batches:
        texts = [main_text(page, weights) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns a row per input
    row: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points). Character
    references are decoded, white space inside a block becomes one space, and
    blocks are joined by line ends. A null or empty page, and one that is all
    menus and notices, has an empty text.
    """
    kind = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long")
