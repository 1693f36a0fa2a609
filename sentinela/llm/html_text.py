"""Main text of web pages, by composite text density.

Every element gets a density: characters for each tag below it, adjusted for how many of them are links.  The element
whose children have the greatest sum of densities holds the main text; the least density between it and the body is
the threshold that the parts beside it must reach to be taken too.  Elements that are never part of an article, by tag,
role or class name, are left out from the start, but not a form or a so named element that the whole article lies in.
Every step takes time in proportion to the page, however broken its markup is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from heapq import heappop, heappush
from html import unescape
from itertools import accumulate
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm.columns import with_fields

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)>""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Where markup begins that the end of the page cuts off.
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
DROPPED = frozenset("aside button datalist dialog footer head nav noscript object select svg template".split()) | RAW
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: What class names, ids and roles call the surroundings of an article.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup"
    " promo promoted promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in one name.  Any other word makes it the name of something else, such as a notice board.
PLACES = frozenset(
    "area articles bar block bottom box buttons column container content feed form global group holder icons inner item items"
    " left link links list main module outer page panel post posts right section side signup site slot stories thread top unit"
    " wrap wrapper zone".split()
)
READERS = frozenset("comment comments disqus".split())
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6"
    " header hr html li main menu ol p pre section summary table tr ul".split()
)
#: Start tags that end an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    start: int  # pieces of text before it
    end: int = 0
    dropped: bool = False
    aside: bool = False  # dropped unless it holds the article
    anchor: bool = False  # named like surroundings, but maybe only as the target of links
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    children: list[Element] = field(default_factory=list)

    def density_sum(self) -> float:
        return sum(c.density for c in self.children) or self.density


def _surroundings(name: str) -> set[str]:
    """What a single name calls surroundings of an article; empty if it names something else."""
    parts = {p.lower() for p in NAME_PARTS.findall(name)}
    return parts & SURROUNDINGS if parts <= SURROUNDINGS | PLACES else set()


def _judge(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element stands aside by its name, and whether that holds only if it is made of links.

    Parts of an article often have an id by which links reach them, so there an id alone proves little.
    """
    if tag == "form":
        return True, False
    if tag in ARTICLE or tag in HEADINGS or tag in ("html", "body") or "=" not in attributes:
        return False, False
    anchor = False
    for kind, *value in NAMED.findall(attributes):
        for name in "".join(value).split():
            if called := _surroundings(name):
                if kind.lower() != "id" or not in_article or called & READERS:
                    return True, False
                anchor = True
    return anchor, anchor


def _upwards(element: Element | None):
    while element:
        yield element
        element = element.parent


class _Page:
    """The elements of a page as its markup opens and closes them."""

    def __init__(self) -> None:
        root = Element("", None, 0)
        self.open, self.elements = [root], [root]
        self.pieces: list[str | None] = []
        # Where in ``open`` the elements of each tag are, and those that an implied end tag does not reach beyond.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.barriers = [0]

    def close_down_to(self, place: int) -> None:
        while len(self.open) > place:
            element = self.open.pop()
            element.end = len(self.pieces)
            self.places[element.tag].pop()
            if self.barriers[-1] == len(self.open):
                self.barriers.pop()
            if element.tag in BLOCKS:
                self.pieces.append(None)

    def text(self, raw: str) -> None:
        if self.open[-1].tag == "head" and raw.strip():
            self.close_down_to(len(self.open) - 1)
        here = self.open[-1]
        if raw and not here.dropped:
            raw = unescape(raw)
            self.pieces.append(raw)
            here.chars += len(raw.strip())

    def end_tag(self, tag: str) -> None:
        if self.places[tag]:
            self.close_down_to(self.places[tag][-1])

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD or tag == "body":
            self.end_tag("head")
        ended = ENDS.get(tag, ("p",) if tag in BLOCKS else ())
        place = max((self.places[t][-1] for t in ended if self.places[t]), default=0)
        if place and place >= self.barriers[-1]:
            self.close_down_to(place)
        here = self.open[-1]
        if tag in VOID:
            if not here.dropped:
                here.tags += 1
                self.pieces.append(None if tag == "hr" else " " if tag == "br" else "")
            return
        in_article = any(self.places[t] for t in ARTICLE)
        dropped = here.dropped or tag in DROPPED or tag == "header" and not in_article
        if tag in BLOCKS or tag in ("td", "th"):
            self.pieces.append(None if tag in BLOCKS else " ")
        aside, anchor = (False, False) if dropped else _judge(tag, attributes, in_article)
        element = Element(tag, here, len(self.pieces), dropped=dropped, aside=aside, anchor=anchor)
        self.places[tag].append(len(self.open))
        if tag in BLOCKS or dropped or aside:
            self.barriers.append(len(self.open))
        self.open.append(element)
        if not dropped:
            self.elements.append(element)


def _parse(html: str) -> tuple[list[Element], list[str | None]]:
    """All elements that are not dropped by tag, parents first, and the text in pieces; None stands for the edge of a
    block.  Each element counts only the text and the empty tags that stand directly in it."""
    page, at, last = _Page(), 0, html.rfind(">")
    while at <= last and (found := MARKUP.search(html, at)):
        page.text(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            page.end_tag(tag)
            continue
        page.start_tag(tag, attributes)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\b", re.I).search(html, at)
            at = end.start() if end else len(html)
    cut = CUT_OFF.search(html, at)
    page.text(html[at : cut.start() if cut else len(html)])
    page.close_down_to(1)
    page.elements[0].end = len(page.pieces)
    return page.elements, page.pieces


def _keep_article(elements: list[Element]) -> None:
    """Clear ``aside`` of the elements that hold the article: the only one tagged so, or nearly all text of the page."""
    if not any(x.aside for x in elements):
        return
    held, linked = {x: x.chars for x in elements}, {x: x.chars if x.tag == "a" else 0 for x in elements}
    for x in reversed(elements[1:]):
        held[x.parent] += held[x]
        linked[x.parent] += held[x] if x.tag == "a" else linked[x]
    # Every element belongs to the nearest one above it that stands aside, or to the page.
    own: defaultdict[Element, int] = defaultdict(int)
    owner, within, tagged = {}, defaultdict(list), set()
    for x in elements:
        if x.anchor and 2 * linked[x] <= held[x]:
            x.aside = False
        above = owner[x.parent] if x.parent else x
        if x.aside:
            within[above].append(x)
        owner[x] = x if x.aside else above
        own[owner[x]] += x.chars
        if x.tag in ARTICLE and held[x]:
            tagged.add(owner[x])
    page = elements[0]
    if page in tagged:
        return
    left = own[page]
    article = max((x for x in elements if x.tag in ARTICLE), key=held.get, default=None)
    if article and held[article] > left:
        for x in _upwards(article):
            x.aside = False
        return
    order = {x: k for k, x in enumerate(elements)}
    largest: list[tuple[int, int]] = []
    opened = page
    while True:
        for x in within[opened]:
            heappush(largest, (-held[x], order[x]))
        if not largest or -largest[0][0] <= 4 * left:
            return
        opened = elements[heappop(largest)[1]]
        opened.aside = False
        left += own[opened]
        if opened in tagged:
            return


def _measure(elements: list[Element], pieces: list[str | None]) -> list[Element]:
    """Drop what is set aside, with its text, and set the density of every other element; return these."""
    found = []
    for x in elements:
        x.dropped = x.aside or x.parent is not None and x.parent.dropped
        if not x.dropped:
            found.append(x)
            if x.parent:
                x.parent.children.append(x)
        elif x.aside and not x.parent.dropped:
            pieces[x.start : x.end] = [p and "" for p in pieces[x.start : x.end]]
    for x in reversed(found[1:]):
        link, above = x.tag == "a", x.parent
        above.chars += x.chars
        above.tags += x.tags + 1
        above.link_chars += x.chars if link else x.link_chars
        above.link_tags += x.link_tags + link
    root = found[0]
    share = root.link_chars / max(root.chars, 1)
    for x in found:
        x.density = _density(x, share)
    return found


def _density(x: Element, share: float) -> float:
    if not x.chars:
        return 0.0
    links, others = max(x.link_chars, 1), max(x.chars - x.link_chars, 1)
    base = log(x.chars / others * x.link_chars + share * x.chars + e)
    return x.chars / max(x.tags, 1) * log(x.chars / links * max(x.tags, 1) / max(x.link_tags, 1) + 1) / log(base + 1)


def _parts(element: Element, pieces: list[str | None], share: float) -> list[Element]:
    """The children of an element and, as elements without a tag, the text between them."""
    parts, at = [], element.start
    for child in [*element.children, None]:
        end = child.start if child else element.end
        if chars := sum(len(p.strip()) for p in pieces[at:end] if p):
            loose = Element("", element, at, end, chars=chars)
            loose.density = _density(loose, share)
            parts.append(loose)
        if child:
            parts.append(child)
            at = child.end
    return parts


def _is_heading(element: Element) -> bool:
    while len(element.children) == 1 and element.children[0].chars == element.chars:
        element = element.children[0]
    return element.tag in HEADINGS


def _beside(best: Element, threshold: float, pieces: list[str | None], share: float) -> list[Element]:
    """The parts beside the best element, or beside one that holds it, that are dense enough.

    Unless tags mark the article, the headings right before such parts and what stands between them belong to it too,
    short as they may be, but not lists of links.
    """
    taken = []
    for inner in _upwards(best):
        if not inner.parent:
            break
        parts = _parts(inner.parent, pieces, share)
        dense = [k for k, x in enumerate(parts) if x is inner or x.density >= threshold]
        if best.tag not in ARTICLE:
            first, last = dense[0], dense[-1]
            dense += [k for k in range(first, last) if 2 * parts[k].link_chars < parts[k].chars]
            while first and _is_heading(parts[first - 1]):
                first -= 1
                dense.append(first)
        taken += [parts[k] for k in dense if parts[k] is not inner]
    return taken


def _covered(elements: list[Element], n: int) -> list[int]:
    """How many of the elements each of ``n`` pieces of text lies in."""
    edges = [0] * (n + 1)
    for x in elements:
        edges[x.start] += 1
        edges[x.end] -= 1
    return list(accumulate(edges))


def _without_menus(blocks: list[tuple[str, int, bool]]) -> list[str]:
    """Leave out runs of blocks that hold nothing but links, if there are two links or more."""
    kept, run, links = [], [], 0
    for text, n_links, only_links in [*blocks, ("", 0, False)]:
        if only_links:
            run.append(text)
            links += n_links
        else:
            kept += [*(run if links < 2 else []), text]
            run, links = [], 0
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: character references decoded, white space inside a block made one space, blocks in page
    order with a line feed between them.  Null, empty and text-free pages give an empty text, and so do pages of links."""
    elements, pieces = _parse(html or "")
    _keep_article(elements)
    elements = _measure(elements, pieces)
    likely = [x for x in elements if x.tag in ARTICLE and x.chars or 2 * x.link_chars < x.chars]
    if not likely:
        return ""
    best = max(likely, key=Element.density_sum)
    path = list(_upwards(best))
    threshold = min(x.density for x in path)
    best = next((x for x in path if x.tag in ARTICLE), best)
    share = elements[0].link_chars / max(elements[0].chars, 1)

    # Whole articles elsewhere on the page that are as dense belong to it as well.
    taken, above = [best, *_beside(best, threshold, pieces, share)], set(path)
    taken += [x for x in elements if x.tag in ARTICLE and x.density >= threshold and x not in above]
    links = [x for x in elements if x.tag == "a"]
    starts = {x.start for x in links}
    blocks, block, n_links, only_links = [], [], 0, True
    for k, (piece, inside, linked) in enumerate(zip([*pieces, None], _covered(taken, len(pieces)), _covered(links, len(pieces)))):
        if piece is None:
            if text := " ".join("".join(block).split()):
                blocks.append((text, n_links, only_links))
            block, n_links, only_links = [], 0, True
        elif inside:
            block.append(piece)
            n_links += k in starts
            only_links &= bool(linked) or not piece.strip()
    return "\n".join([b[0] for b in blocks] if best.tag in ARTICLE else filter(None, _without_menus(blocks)))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``text``, the main text of each page, and ``n_chars``, its code points.

    Null pages and pages without an article have an empty text.  Rows are taken one by one, so repeated ones give equal
    results and an empty table an empty one, and long or broken pages take time in proportion to their length.  Columns that
    have the name of a result are replaced.
    """

    @arrow_udf(returnType="text string")
    def extracted(html: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array([main_text(h) for h in html.to_pylist()], pa.string())], ["text"])

    return with_fields(pages, extracted(F.col(html_col)), ["text"], drop=[html_col, "n_chars"]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
