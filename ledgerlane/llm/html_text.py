"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags.  The first pass decides on
each block from its place in the page, its length, and the share of stop words
and of linked text; short blocks that tell too little stay open.  The second
pass gives an open block the label of its nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about all an and are as at be been but by can for from had has have he her his i if in into is it its more no not of on
    one or our she so some than that the their them there they this to was we were what when which who will with would you your
    aber als am auch auf aus bei bis das dass dem den der des die durch ein eine einen einer er es für hat ich im ist mit nach
    nicht noch nur oder sein sich sie sind so über um und uns unter vom von vor war wie wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou où par pas plus pour que
    qui sa se ses son sur un une vous y
    al como con cuando de del desde donde el ella en entre es esta este ha hay la las lo los más me muy no nos o para pero por
    porque que se sin sobre su sus también un una y ya""".split()
)
SKIPPED = "script|style|noscript|template|iframe|object|svg|canvas|head|textarea|select"
# A quoted value may hold tags.  One that does must end like a value; otherwise its quote was
# never closed, the next quote belongs to another tag, and the tag ends at its first ">".
VALUE = r"""=\s*+(?:"[^"<>]*+"|'[^'<>]*+'|"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>]))"""
# Possessive repeats never go back, so a tag takes linear time however long its values are.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b(?:[^>=]++|{VALUE}|=)*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>=]++|{VALUE}|=)*+)(>?)|<[!?/][^>]*>|[^<]+|<",
    re.I | re.S,
)
BLOCKS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead
    title tr ul""".split()
)
# Elements that end where the next of their kind begins; any block ends a paragraph.
UNNESTED = frozenset("dd dt li option p td th tr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BOILERPLATE = frozenset("aside button dialog footer form menu nav".split())
ROLES = re.compile(r"""["']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)""", re.I)
# Other quoted values are matched too, so that nothing inside them counts as an attribute.
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|"[^"]*"|'[^']*'""", re.I)
# Words that sites use to name the parts around an article.
PARTS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted recommended
    related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)
# Those of them that hold articles of their own.
LISTED = frozenset("comment comments disqus recommended related replies reply respond".split())
# On these elements such words tell what else the page has.
WHOLE = frozenset("html body main article".split())

SHORT_WORDS = 10
LONG_WORDS = 30
STOPS_LOW, STOPS_HIGH = 0.15, 0.30
MAX_LINKED = 0.4
# With a smaller share of stop words on the whole page, its language is not one of theirs.
STOPS_KNOWN = 0.05
# Characters that count as a word where a language has no spaces.
WORD_LENGTH = 6


@dataclass(slots=True)
class Element:
    name: str
    parent: Element | None = None
    around: bool = False
    parts: frozenset[str] = frozenset()
    region: str = "open"


def _marks(attributes: str) -> tuple[bool, frozenset[str]]:
    """Whether the role is one of a part around the article, and the words of ``PARTS`` in class and id."""
    if not attributes:
        return False, frozenset()
    found = ATTRIBUTE.findall(attributes)
    names = " ".join(value for key, value in found if key.lower() in ("class", "id")).lower()
    return any(key.lower() == "role" and ROLES.match(value) for key, value in found), PARTS.intersection(re.findall("[a-z]+", names))


def _lift(stack: list[Element], name: str, parts: frozenset[str], seen: bool) -> None:
    """Elements around an article or main element are its layout, whatever their names.

    Comments and links to other pages can be articles as well: ones named so or
    inside another article lift nothing, and later ones lift no list of them.
    """
    if name == "main" or (parts.isdisjoint(LISTED) and all(e.name != "article" for e in stack)):
        for e in stack:
            if name == "main" or not seen or e.parts.isdisjoint(LISTED):
                e.parts = frozenset()


def _set_regions(elements: list[Element]) -> None:
    """Regions from the outermost element inwards."""
    for e in elements:
        outer = e.parent.region
        if outer == "around" or e.around or e.parts or (e.name == "header" and outer != "article"):
            e.region = "around"
        else:
            e.region = "article" if e.name in ("article", "main") else outer


def blocks(page: str) -> Iterator[tuple[str, int, str]]:
    """``text, linked characters, region`` of every block that has text.

    The region is ``around`` for parts that are never the article,
    ``article`` inside an article element, and ``open`` elsewhere.
    """
    stack = [Element("")]
    elements: list[Element] = []
    found: list[tuple[str, int, Element]] = []
    pieces, linked, in_link, seen = [], 0, False, False

    def flush() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            found.append((text, linked, stack[-1]))
        pieces.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None or not (token[2] or token[5]):
            raw = token[0]
            if raw[0] != "<" or raw == "<" or name:
                text = html.unescape(raw)
                pieces.append(text)
                linked += len(text) * in_link
            continue
        name = name.lower()
        closing = token[2]
        if name == "a":
            in_link = not closing
        elif name == "br":
            pieces.append(" ")
        role, parts = (False, frozenset()) if closing or name in VOID else _marks(token[4])
        if name not in BLOCKS and not role and not parts:
            # Inline tags matter only where they open a named part or close one.
            if not closing or all(e.name != name for e in stack):
                continue
        flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
        elif name not in VOID:
            if stack[-1].name == name and name in UNNESTED or stack[-1].name == "p":
                stack.pop()
            if name in ("article", "main"):
                _lift(stack, name, parts, seen)
                seen = True
            stack.append(Element(name, stack[-1], role or name in BOILERPLATE, frozenset() if name in WHOLE else parts))
            elements.append(stack[-1])
    flush()
    _set_regions(elements)
    for text, linked, element in found:
        yield text, linked, element.region


def _stop_words(words: list[str]) -> int:
    return sum(w.strip(".,;:!?()\"'").lower() in STOP_WORDS for w in words)


def _first_pass(text: str, linked: int, region: str, known: bool) -> bool | None:
    """Whether a block belongs to the main text; None for short ones that could be either.

    Where the page's language is not ``known``, length and links decide alone.
    """
    if region == "around":
        return False
    if linked > MAX_LINKED * len(text):
        return None if region == "article" else False
    words = text.split()
    if region == "article" and len(words) >= SHORT_WORDS:
        return True
    if not known:
        return True if max(len(words), len(text) // WORD_LENGTH) >= 2 * SHORT_WORDS else None
    stops = _stop_words(words) / len(words)
    if len(words) < SHORT_WORDS:
        return None
    if stops >= STOPS_HIGH or (stops >= STOPS_LOW and len(words) >= LONG_WORDS):
        return True
    return None if stops >= STOPS_LOW else False


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line; empty if there are none."""
    found = list(blocks(page))
    if any(region == "article" for _, _, region in found):
        # An article element holds all of the main text, so only its own blocks are neighbours.
        found = [b for b in found if b[2] == "article"]
    words = [w for text, _, region in found if region != "around" for w in text.split()]
    known = _stop_words(words) >= STOPS_KNOWN * len(words)
    first = [_first_pass(*b, known) for b in found]
    nearest: list[list[tuple[int, bool]]] = [[] for _ in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        decided = None
        for i in order:
            if first[i] is not None:
                decided = i
            elif decided is not None:
                nearest[i].append((abs(i - decided), not first[decided]))
    # Without any decided block the page is a short one and all of it is kept.
    kept = [label if label is not None else not near or not min(near)[1] for label, near in zip(first, nearest)]
    return "\n".join(text for (text, _, _), keep in zip(found, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page; a null page has an empty text."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=[main_text(p or "") for p in frame["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string")
