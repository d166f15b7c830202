"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at its block-level tags. The first pass decides the clear
ones: long blocks with many function words are text, and blocks made of links are
boilerplate. Where a page has next to no known function words, length and links alone
decide. The second pass lets each short or unclear block inherit the label of its
nearest decided neighbour, where neighbours in the same section of the page count as
nearer.

Elements that look like menus, footers, forms, comments and the like are set aside
beforehand. Tags and class names may mislead, so such an element is taken back if an
article in it has more text than all that is not set aside, or if the page has no text
without it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of several languages.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their there they
this to was we were which who will with would you
au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ont ou par pas plus pour que qui sa
se ses son sont sur un une vous
als am auf aus bei bis das dem den der die durch ein eine einem einen einer es für hat ich im ist man mit nach nicht
noch nur oder sich sie sind so und von vor war was wie wird zu zum zur über
al como con del el ella entre era este esta fue ha hay las lo los más no nos o para pero por se sin sobre su sus también
una y ya
ao com da do dos em essa foi isso mas na nas nos não os pela pelo quem seu sua são um uma
che da dal della delle di gli i ma nel nella non per più si sono tra è
aan bij dat een het hij ik met naar niet om ook op te uit van voor wordt zijn
""".split())
HIDDEN = frozenset("title script style noscript template svg iframe object select textarea button".split())
# Hidden elements whose content is no markup: without an end tag, they reach to the end of the page.
RAW = frozenset("title script style iframe textarea".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
SECTIONS = frozenset("article main section body div td".split())
BLOCKS = SECTIONS | BOILERPLATE | frozenset("""
address blockquote caption center dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li ol p pre table
tbody tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Parts of class names, ids and roles that mark what is not the page's own text, unless the name
# only says what the element has or lacks.
MARKS = re.compile(
    r"(?:^|\s)(?!(?:has|have|is|no|not|with|without)[_-])(?:[^\s_-]+[_-]+)*(?:ads?|advert\w*|banner|breadcrumbs?|comments?|"
    r"complementary|contentinfo|cookies?|consent|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|"
    r"pagination|popup|promo|promotion|related|respond|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?=$|[\s_-])", re.I)
# Those that never hold the page's article.
FIRM = re.compile("comment|disqus|replies|respond|cookie|consent|advert|(?<![a-z])ads?(?![a-z])", re.I)
# Elements taken back, one after the other, at most, before unclear text is taken as it is.
TAKEN_BACK = 8
LONG, MIN_STOP_DENSITY, MAX_LINK_DENSITY = 70, 0.2, 0.5
# Below this share of known function words in its longer blocks, a page is in another language.
FOREIGN = 0.05

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|"
                    r"<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
_SPACES = re.compile(r"\s+")


class _Part:
    """An element that is set aside, or an article, with what lies in it."""

    __slots__ = ("parent", "around", "firm", "aside", "out", "chars")

    def __init__(self, parent: _Part | None, around: _Part | None = None, firm: bool = False):
        """around: the innermost element set aside that an article lies in; firm: never taken back."""
        self.parent, self.around, self.firm, self.aside, self.out, self.chars = parent, around, firm, True, True, 0


class _Block:
    __slots__ = ("parts", "linked", "section", "article", "set_aside", "good")

    def __init__(self, section: int, article: _Part | None, set_aside: _Part | None):
        self.parts, self.linked, self.good = [], 0, None
        self.section, self.article, self.set_aside = section, article, set_aside


def _set_aside(name: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element looks like no text of the page's own; None if that is beyond doubt."""
    marks = []
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        key = key.lower()
        if key == "hidden" or key == "style" and _INVISIBLE.search("".join(values)):
            return None
        if key in ("class", "id", "role"):
            marks.append("".join(values))
    if name in ("nav", "footer"):
        return None
    mark = MARKS.search(" ".join(marks)) if marks and name not in ("html", "body", "main", "article") else None
    if mark and FIRM.search(mark[0]):
        return None
    return bool(mark) or name in BOILERPLATE or name == "header" and not in_article


def _blocks(html: str) -> tuple[list[tuple[str, _Block]], list[_Part], list[_Part]]:
    """The page's blocks that hold text, in order, with their decoded text; all elements set
    aside; and all articles."""
    # Open elements: name, number of the section, innermost article, innermost element set aside.
    open_tags: list[tuple[str, int, _Part | None, _Part | None]] = [("", 0, None, None)]
    opened, without_end = Counter(), set()
    found, aside, articles = [], [], []
    sections, links, at = 0, 0, 0
    block = _Block(0, None, None)

    def finish() -> None:
        text = _SPACES.sub(" ", unescape("".join(block.parts))).strip()
        if text:
            found.append((text, block))
            for part in (block.article, block.set_aside):
                if part:
                    part.chars += len(text)

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            block.linked += len(text) if links else 0

    while tag := _TOKEN.search(html, at):
        add(html[at:tag.start()])
        at, (closing, name, rest) = tag.end(), tag.groups()
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN and not closing:
            if name == "svg" and rest.rstrip().endswith("/"):
                continue
            end = None if name in without_end else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            if not end:
                without_end.add(name)
            at = end.end() if end else len(html) if name in RAW else at
            continue
        if name == "br":
            add(" ")
        elif name == "a":
            links = 0 if closing else 1
        elif name in BLOCKS:
            finish()
            if closing:
                while opened[name]:
                    last = open_tags.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            elif name not in VOID and not rest.rstrip().endswith("/"):
                # A new paragraph or list item ends the open one of its kind.
                if name in ("p", "li", "dd", "dt", "tr", "td", "th") and open_tags[-1][0] == name:
                    open_tags.pop()
                    opened[name] -= 1
                _, section, article, part = open_tags[-1]
                if name in SECTIONS:
                    sections += 1
                    section = sections
                doubtful = _set_aside(name, rest, article is not None)
                if doubtful is not False:
                    part = _Part(part, firm=doubtful is None)
                    aside.append(part)
                if name in ("article", "main"):
                    article = _Part(article, part)
                    articles.append(article)
                open_tags.append((name, section, article, part))
                opened[name] += 1
            block = _Block(*open_tags[-1][1:])
    add(html[at:])
    finish()
    for part in [*reversed(aside), *reversed(articles)]:
        if part.parent:
            part.parent.chars += part.chars
    return found, aside, articles


def _take_back(part: _Part | None) -> None:
    """No longer set aside an element and those around it, but for firm ones."""
    while part:
        part.aside, part = part.firm, part.parent


def _decide(found: list[tuple[str, _Block]], aside: list[_Part]) -> int:
    """The first pass over all blocks; how much text it finds."""
    for part in aside:
        # Outer elements come first, and what they hold goes with them.
        part.out = part.aside or bool(part.parent and part.parent.out)
    words = {}
    for k, (text, block) in enumerate(found):
        linked = block.linked > MAX_LINK_DENSITY * len(text)
        block.good = False if linked or block.set_aside and block.set_aside.out else None
        if block.good is None and len(text.encode()) >= LONG:
            split = text.lower().split()
            words[k] = sum(w in STOP_WORDS for w in split), len(split)
    foreign = sum(n for n, _ in words.values()) < FOREIGN * sum(n for _, n in words.values())
    for k, (stops, n) in words.items():
        text, block = found[k]
        if foreign or len(text) >= LONG and stops >= MIN_STOP_DENSITY * n:
            block.good = True
    return sum(len(text) for text, block in found if block.good)


def main_text(html: str) -> str:
    """The page's main text: its text blocks, joined by an empty line."""
    found, aside, articles = _blocks(html)
    size = lambda part: part.chars
    for attempt in range(TAKEN_BACK + 1):
        if text_size := _decide(found, aside):
            break
        # Of equally large ones, the innermost, which brings those around it along.
        largest = max((part for part in reversed(aside) if part.aside and not part.firm), key=size, default=None)
        unclear = [text for text, block in found if block.good is None and any(map(str.isalnum, text))]
        in_article = any(block.good is None and block.article for _, block in found)
        if not largest or in_article or attempt == TAKEN_BACK or largest.chars <= sum(map(len, unclear)):
            # Nothing is clearly text, so what is not clearly anything else is.
            return "\n\n".join(unclear)
        _take_back(largest)
    hidden = max((part for part in articles if part.around and part.around.out), key=size, default=None)
    if hidden and hidden.chars > text_size:
        _take_back(hidden.around)
        _decide(found, aside)
    decided = [block.good for _, block in found]
    # The nearest decided block before and after each one, in any section and in its own.
    before, after = _nearest(found, decided), [*reversed(_nearest(found[::-1], decided[::-1]))]
    kept = []
    for k, (text, block) in enumerate(found):
        good = decided[k]
        if good is None:
            near = [n for n in (before[k][1], after[k][1]) if n]
            if not near:
                # Alone in its section: an article's blocks are text; others follow their neighbours,
                # and the ends of the page count as boilerplate.
                near = [(0, True)] if block.article else [n or (len(found), False) for n in (before[k][0], after[k][0])]
            distance = min(d for d, _ in near)
            good = any(label for d, label in near if d == distance)
        if good:
            kept.append(text)
    return "\n\n".join(kept)


def _nearest(found: list[tuple[str, _Block]], decided: list[bool | None]) -> list[tuple]:
    """For each block the last decided one before it, as (distance, label): of all, and of its section."""
    last, own, out = None, {}, []
    for k, ((_, block), good) in enumerate(zip(found, decided)):
        mine = own.get(block.section)
        out.append(tuple((k - n[0], n[1]) if n else None for n in (last, mine)))
        if good is not None:
            last = own[block.section] = (k, good)
    return out


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """The main text of each page.

    Returns a row for each input row: the id and URL (under their own names), text
    and n_chars, its code points. Menus, page headers, footers, sidebars, notices,
    adverts, forms, scripts, styles, markup and reader comments are left out. Character
    references are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line.

    Null, empty and text-free pages have an empty text. Broken markup is read as far as
    it goes. Repeated rows and null ids or URLs are kept as they are. Other columns are
    ignored. An empty table gives an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["id", "url", "text", "n_chars"])

    return pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(
        html_column).alias("html")).mapInArrow(extract, "id long, url string, text string, n_chars long").toDF(
        id_column, url_column, "text", "n_chars")
