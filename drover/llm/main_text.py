"""Extract the main text of web pages: the article without everything around it.

Markup cuts a page into blocks of text. A first pass decides blocks by
themselves: what menus, forms, adverts and the like contain is out, and so is
text that is mostly links; long text with as many function words as prose has is
in, and so is what article elements hold, if they hold most of the text. A second
pass gives each block that doesn't tell by itself the label of its nearest decided
neighbour; if nothing on the page is sure to be text, all such blocks are kept.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose content is no text of the page.
HIDDEN = "noscript|template|iframe|svg|object|textarea|title"
SCRIPTS = "script|style"
# Elements that are never part of an article.
SURROUNDINGS = frozenset("nav footer aside form menu dialog".split())
# Elements that hold the main text.
ARTICLES = frozenset("article main".split())
# Elements inside a line of text; every other one starts and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id and role attributes that name what surrounds an article.
SURROUNDING_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "au avec dans des du elle en est et il la le les par pas pour que qui sur un une "
    "al como con de del el los las no para por se su".split()
)

LONG_WORDS = 12
PROSE_DENSITY = 0.2
LINK_DENSITY = 0.5

# Elements that end a button or a list of choices without an end tag of its own. A button may hold a plain div.
ENDING = "address|article|aside|blockquote|body|button|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|p|pre|section|select|table|t[dhr]|ul"
HELD = rf"(?:[^<]++|<(?!/?(?:{ENDING})\b))*+"
CONTROLS = "|".join(rf"<{tag}\b[^>]*+>(?:{HELD}(?:<div\b[^>]*+>{HELD}</div\s*+>{HELD})*+</{tag}\s*+>|{HELD})" for tag in ("button", "select"))

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{HIDDEN}|button|select)\b[^>]*+(?<=/)>|{CONTROLS}|<({HIDDEN}|{SCRIPTS})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][a-z0-9-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
LETTERS = re.compile(r"[^\W\d_]+")


def _named_as_surroundings(attributes: str) -> bool:
    return any(not SURROUNDING_NAMES.isdisjoint(re.split(r"[^a-z]+", v.lower())) for v in NAMES.findall(attributes))


class _Sections:
    """Elements of a page that are articles or named as surroundings, as a tree; number 0 is the page itself."""

    def __init__(self) -> None:
        self.parents, self.tags, self.named, self.chars = [0], [""], [False], [0]

    def add(self, parent: int, tag: str, named: bool) -> int:
        self.parents.append(parent)
        self.tags.append(tag if tag in ARTICLES else "")
        self.named.append(named)
        self.chars.append(0)
        return len(self.parents) - 1

    def excluded(self) -> list[bool]:
        """Whether each section lies in surroundings.

        A name such as "has-sidebar" or "comments-open" can also stand on what holds
        the story. So it excludes neither the section with the largest article nor one
        with most of the page's text, unless a single article stands beside that one.
        """
        inner = range(len(self.parents) - 1, 0, -1)
        chars = list(self.chars)
        for i in inner:
            chars[self.parents[i]] += chars[i]
        articles = {i for i in inner if self.tags[i] == "article" and chars[i]} or {i for i in inner if self.tags[i] and chars[i]}
        within = [int(i in articles) for i in range(len(chars))]
        for i in inner:
            within[self.parents[i]] += within[i]
        holds_story = {0}
        at = max(articles, key=lambda i: (chars[i], -i), default=0)
        while at:
            holds_story.add(at)
            at = self.parents[at]
        above, out = [0], [False]
        for i in range(1, len(chars)):
            parent = self.parents[i]
            above.append(above[parent] + (parent in articles))
            most = 2 * chars[i] > chars[0] and len(articles) - within[i] - above[i] != 1
            out.append(out[parent] or (self.named[i] and i not in holds_story and not most))
        return out


def text_blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """Blocks of a page in order: text, share of its characters in links, whether it surrounds or belongs to an article."""
    blocks: list[tuple[str, float, bool, bool, int]] = []
    parts: list[str] = []
    linked = 0
    links = 0
    sections = _Sections()
    # Open block elements, each with whether it, or one around it, surrounds or is an article, and its section.
    around: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            _, surrounds, article, section = around[-1]
            blocks.append((text, linked / len(text), surrounds, article, section))
            sections.chars[section] += 0 if surrounds else len(text)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text) if "&" in text else text
        parts.append(text)
        linked += len(text) if links else 0

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            links = 0 if token[2] else 1
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        end_block()
        links = 0
        if token[2]:
            if any(entry[0] == tag for entry in around):
                while around.pop()[0] != tag:
                    pass
        elif tag not in EMPTY and tag not in ("p", "html", "body"):
            _, surrounds, article, section = around[-1]
            named = _named_as_surroundings(token[4])
            if named or tag in ARTICLES:
                section = sections.add(section, tag, named)
            surrounds = surrounds or tag in SURROUNDINGS or (tag == "header" and not article)
            around.append((tag, surrounds, article or tag in ARTICLES, section))
    if at < len(page):
        add(page[at:])
    end_block()
    excluded = sections.excluded()
    return [(text, share, surrounds or excluded[section], article) for text, share, surrounds, article, section in blocks]


def main_text(page: str) -> str:
    """Main text of one page; its blocks joined by single spaces, empty if it has none."""
    blocks = text_blocks(page)
    # Words of each block, and how many of them are function words.
    counts = []
    for text, *_ in blocks:
        words = LETTERS.findall(text)
        counts.append((len(words), sum(w.lower() in FUNCTION_WORDS for w in words)))
    in_articles = beside = prose = other = 0
    for (_, linked, surrounds, article), (n, function) in zip(blocks, counts):
        if surrounds:
            continue
        in_articles += n if article else 0
        if n >= LONG_WORDS and linked <= LINK_DENSITY:
            beside += 0 if article else n
            prose, other = (prose + n, other) if function >= PROSE_DENSITY * n else (prose, other + n)
    # Articles with less text than stands beside them are teasers of other pages.
    telling = in_articles >= beside
    # Where most long text has few function words, the page is in another language.
    foreign = other > prose
    labels: list[bool | None] = []
    for (_, linked, surrounds, article), (n, function) in zip(blocks, counts):
        if surrounds:
            labels.append(False)
        elif article and telling:
            labels.append(True)
        elif linked > LINK_DENSITY:
            labels.append(False)
        else:
            labels.append(True if n >= LONG_WORDS and (foreign or function >= PROSE_DENSITY * n) else None)
    if True not in labels:
        return " ".join(b[0] for b, label in zip(blocks, labels) if label is None)
    before, after = [], []
    for order, found in ((range(len(labels)), before), (range(len(labels) - 1, -1, -1), after)):
        distance, label = len(labels), False
        for i in order:
            distance, label = (0, labels[i]) if labels[i] is not None else (distance + 1, label)
            found.append((distance, not label, label))
    return " ".join(b[0] for b, x, y in zip(blocks, before, reversed(after)) if min(x, y)[2])


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with its ``column`` of markup replaced by ``text``, the main text.

    A null or empty page, and one without main text, has an empty text. Pages
    that break off are read as far as they go. Every row stays, repeated ones too.
    """
    text: Column = _main_texts(F.coalesce(F.col(column), F.lit("")))
    return pages.drop("text").withColumn("text", text).drop(column)
