"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags. The first pass looks at each
block alone: link density, length and the density of stop words tell running
text from menus and notices, and blocks inside elements that never hold the
article (navigation, footers, forms, adverts, comments) are out. Short blocks
between such signs, such as headings, stay undecided. In the second pass they
take the label of the nearest decided neighbours; where an ``article`` or
``main`` element begins and ends, it counts as a neighbour that belongs to the text.

A class, id or role such as ``has-sidebar`` only makes an element suspect: one that
holds the article or most of the page's running text is no furniture. Stop words
decide only on pages whose words show a language that the list knows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LINKS = 0.5  # share of a block's characters inside links
LONG = 140  # characters of a block that can stand alone
SHORT = 40
STOP_WORDS = 0.2  # share of words
KNOWN = 0.1  # share of stop words in the running text of a page in a listed language

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOPS = frozenset(
    """a about all also an and are as at be been but by can for from had has have he her his if in into is it its more
    not of on one or our she so some than that the their them there they this to up was we were what when which who
    will with would you your
    aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat
    ich ihr im ist kann mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wenn wie wir wird zu
    zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus
    pour qu que qui sa se ses son sur un une vous
    al como con del el ella entre era es esta este ha hay la las lo los más me mi muy no nos o para pero por porque que
    se sin sobre su sus también un una y ya
    che da di e gli i il nel non per più sono sua tra uma os do na em não mais ao dos het een van op te dat niet zijn
    voor met""".split()
)

#: Elements whose content is markup or never part of the text.
_HIDDEN = frozenset("script style template noscript iframe object svg canvas audio video select option textarea button annotation".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
_FURNITURE = frozenset("nav footer aside form menu dialog fieldset".split())
_MAIN = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that lie within a line of text; those of formulas are in it.
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output picture
    progress q rb rp rt rtc ruby s samp slot small source span strike strong sub sup time track tt u var wbr
    math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms
    mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split()
)
_ITEMS = frozenset(("li", "dd", "dt", "td"))
_CLOSED_BY_BLOCK = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))

#: Names in class, id and role that mark page furniture, as whole words of the name.
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|pagination|pager|toolbar|sidebar|side|"
    r"widget\w*|footer|foot|masthead|cookie\w*|consent|notice\w*|alert|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"search\w*|share|sharing|social|related|recommend\w*|comments?|commentlist|respond|replies|reply|disqus\w*|"
    r"complementary|contentinfo|copyright|legal|disclaimer|hidden|skip)(?=$|[\s_-])",
    re.I,
)
#: Names that an element has only for what it is, however much text it holds.
_NEVER_TEXT = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|cookie\w*|consent|comments?|commentlist|respond|replies|reply|disqus\w*|footer|contentinfo|"
    r"copyright|newsletter|popup|modal)(?=$|[\s_-])",
    re.I,
)
#: A comment or a tag. A quote counts only where a value begins; nothing is tried twice, so time follows length.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>", re.S
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_OFF = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


@dataclass
class Block:
    """Running text between two block-level tags."""

    text: str
    links: int
    furniture: bool
    main: int | None  # which article or main element it lies in
    item: bool = False  # an item of a list or a table
    suspects: tuple = ()  # elements around it with names of furniture, as nested pairs of the outer ones and a number


def _around(suspects: tuple) -> list[int]:
    found = []
    while suspects:
        suspects, number = suspects
        found.append(number)
    return found


def blocks(html: str) -> list[Block]:
    """The page's visible blocks in order, white space collapsed."""
    found, never = _parsed(html)
    if any(b.suspects for b in found):
        _judge_suspects(found, never)
    # In an article a sentence may be one long link; only neighbouring items full of links are a menu.
    linked = [b.links > MAX_LINKS * len(b.text) for b in found]
    menu = [b.item and x for b, x in zip(found, linked)]
    for i, b in enumerate(found):
        if b.main is not None and linked[i] and not (menu[i] and (any(menu[max(0, i - 1) : i]) or any(menu[i + 1 : i + 2]))):
            b.links = 0
    return found


def _judge_suspects(found: list[Block], never: set[int]) -> None:
    """Mark the blocks in suspect elements as furniture, except where an element holds the article or most text."""
    total, in_main = 0, Counter()
    held, held_main = Counter(), Counter()
    for b in found:
        around = _around(b.suspects)
        if b.furniture or len(b.text) < SHORT or b.links > MAX_LINKS * len(b.text) or not never.isdisjoint(around):
            continue
        total += len(b.text)
        held.update(dict.fromkeys(around, len(b.text)))
        if b.main is not None:
            in_main[b.main] += len(b.text)
            held_main.update({(n, b.main): len(b.text) for n in around})
    article = max(in_main, key=in_main.get, default=None)
    most = 2 * in_main[article] > sum(in_main.values())
    cleared = {n for n, size in held.items() if 2 * size > total or (most and held_main[n, article] == in_main[article])}
    for b in found:
        b.furniture |= any(n not in cleared for n in _around(b.suspects))


def _parsed(html: str) -> tuple[list[Block], set[int]]:
    """Blocks with their suspect elements, and which of those are never text."""
    never: set[int] = set()
    suspected = 0
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    open_tags: list[tuple[str, bool, int | None, tuple]] = []  # name, furniture from here on, main element, suspects
    hidden: str | None = None
    depth = links = mains = 0
    at, last = 0, html.rfind(">") + 1
    named: Counter = Counter()  # open tags by name

    def end_block() -> None:
        text = " ".join(unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = sum(len(" ".join(unescape(t).split())) for t, link in parts if link)
            _, furniture, main, suspects = open_tags[-1] if open_tags else ("", False, None, ())
            item = any(t[0] in _ITEMS for t in open_tags[-3:])
            found.append(Block(text, linked, furniture, main, item, suspects))
        parts.clear()

    while m := _TOKEN.search(html, at, last):
        if hidden is None and m.start() > at:
            parts.append((html[at : m.start()], links > 0))
        at = m.end() if m[2] or not m[0].startswith("<!--") or m[0].endswith("-->") else len(html)
        name = (m[2] or "").lower()
        if not name:
            continue
        if hidden == "option" and name != hidden and m[1] and named[name]:
            hidden = None  # an option needs no end tag of its own
        if hidden is not None:
            if m[1] or not (m[3].endswith("/") or hidden == "option"):
                depth += (name == hidden) * (-1 if m[1] else 1)
            hidden = hidden if depth else None
            continue
        if name not in _INLINE and name not in _HIDDEN:
            end_block()
        if name == "a":
            links = max(0, links + (-1 if m[1] else 1))
        if m[1]:
            if named[name]:
                closed = ""
                while closed != name:
                    closed = open_tags.pop()[0]
                    named[closed] -= 1
        elif name in _RAW or name in _HIDDEN:
            if name in _RAW:  # its content is no markup, whatever it looks like
                end = re.compile(f"</{name}\\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif not m[3].endswith("/"):
                hidden, depth = name, 1
        elif name not in _VOID and name not in _INLINE and not m[3].endswith("/"):
            if name in _CLOSED_BY_BLOCK and open_tags and open_tags[-1][0] == name:
                named[open_tags.pop()[0]] -= 1
            _, furniture, main, suspects = open_tags[-1] if open_tags else ("", False, None, ())
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(m[3]))
            furniture |= name in _FURNITURE or (name == "header" and main is None)
            furniture |= name not in ("html", "body", "main") and bool(_OFF.search(m[3]))
            if name not in ("html", "body", "main", "article") and _NAMES.search(names):
                suspected += 1
                suspects = (suspects, suspected)
                if _NEVER_TEXT.search(names):
                    never.add(suspected)
            if name in _MAIN and not furniture:
                mains += main is None
                main = mains if main is None else main
            open_tags.append((name, furniture, main, suspects))
            named[name] += 1
    if hidden is None:
        parts.append((html[at:], links > 0))
        end_block()
    return found, never


def _stop_words(text: str) -> tuple[int, int]:
    """Number of stop words, and of all words."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(w in STOPS for w in words), len(words)


def _is_text(block: Block) -> bool:
    return not block.furniture and block.links <= MAX_LINKS * len(block.text)


def _known_language(page: list[Block]) -> bool:
    """Whether the stop words are those of the page's language, by its running text."""
    running = [b.text for b in page if _is_text(b) and len(b.text.encode()) >= 2 * SHORT]
    stops = sum(_stop_words(t)[0] for t in running)
    # By characters, as some scripts put no spaces between words; a word of the listed languages has about six.
    return not running or 6 * stops >= KNOWN * sum(len(t.encode()) for t in running)


def _first_pass(block: Block, known: bool = True) -> bool | None:
    """Whether a block is text, or ``None`` where it can't tell by itself.

    Without a ``known`` language length decides, in bytes, as scripts with more
    bytes for a character mostly need fewer characters.
    """
    if not _is_text(block):
        return False
    if not known:
        return True if len(block.text.encode()) >= 2 * SHORT else None
    n, words = _stop_words(block.text)
    stops = n / max(1, words)
    if stops >= STOP_WORDS and len(block.text) >= SHORT:
        return True
    if block.main is None and len(block.text) >= LONG and stops < STOP_WORDS / 4:
        return False
    return None


def main_text(html: str | None) -> str:
    """Text blocks of a page joined by line breaks; empty for null and for pages without text."""
    page = blocks(html or "")
    known = _known_language(page)
    labels = [_first_pass(b, known) for b in page]
    before, after = _nearest(page, labels), _nearest(page[::-1], labels[::-1])[::-1]
    keep = []
    for block, label, *near in zip(page, labels, before, after):
        if label is None:
            nearest = min(d for d, _ in near)
            label = any(good for d, good in near if d == nearest)
        if label:
            keep.append(block.text)
    return "\n".join(keep)


def _nearest(page: list[Block], labels: list[bool | None]) -> list[tuple[int, bool]]:
    """Distance and label of the last decided block before each; where a main element begins is a good one."""
    found = []
    decided = (-len(page) - 1, False)  # place and label
    inside, main = decided, None  # the same within the main element, without furniture
    for i, (block, label) in enumerate(zip(page, labels)):
        if block.main != main:
            inside, main = (i - 1, True), block.main
        place, good = decided if main is None else inside
        found.append((i - place, good))
        if label is not None:
            decided = (i, label)
            inside = inside if block.furniture else decided
    return found


def page_text(html: Column) -> Column:
    """Main text of a column of whole pages."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(html)
