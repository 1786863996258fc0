"""Main text of web pages by composite text density.

Menus and adverts are many tags around few characters, most of them links; an
article is long text with few tags.  Every element gets a density, its
characters per tag reduced by its share of links, and the element whose
children have the greatest sum of densities is in the article.  (Sun, Song and
Liao, "DOM based content extraction via text density", SIGIR 2011.)

Density grows with the length of a block, so it finds the article but does not
tell its short parts from the rest of the page.  The article is therefore all of
the enclosing ``article`` or ``main``, or else of the largest element around the
place that holds no menu or other part of the page's frame.  Headings and text
right beside it belong to it too, and so does any other part of the page that is
as dense as the least dense element on the way from the place up to the body.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from circlekit.llm.common import text_slices

#: Elements that have no content and no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul"
    .split()
)
#: An element of the first kind ends an open one of the others.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose text is not part of what a page says.
NEVER = frozenset("button datalist head iframe input script select style svg template textarea title".split())
#: Elements that are something other than the article, however long, unless an article or main element is in them.
OTHERS = frozenset("aside dialog footer header menu nav noscript object".split())
#: Elements that can stand in a head; any other one ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Tags and marks of the page's frame: an element that holds one of these is the page's layout, not the article.
FRAME = frozenset(
    "aside banner complementary contentinfo footer header masthead menu nav navbar navigation sidebar".split()
)
#: Blocks of text, as against blocks that lay out a page.
TEXTS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 header ol p pre table ul".split())
#: Words in an element's class, id or role that mark it as something other than the article.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe widget"
    .split()
)
#: Words that say where a marked element stands or what it is built of, as in ``sidebar-left`` or ``comment-list``.
LAYOUT = frozenset(
    "area article articles bar block blog bottom box button buttons column container content entry fixed form global "
    "group holder icon icons inner item items left link links list main mobile module outer page panel post posts "
    "primary region right row secondary section signup site slot sticky stories story text this top unit wrap wrapper "
    "zone".split()
)
#: What an id of a section can mark; other ids are mostly made from the section's heading.
SECTION_IDS = frozenset("comments disqus sidebar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


def is_mark(name: str) -> bool:
    """Whether a class, id or role says that its element is not the article.

    Every word must be a mark or about layout: ``share-buttons`` is a mark, and
    ``share-of-income`` is a topic.
    """
    words = {word.lower() for word in WORDS.findall(name)}
    return not MARKS.isdisjoint(words) and words <= MARKS | LAYOUT


class _Element:
    __slots__ = ("tag", "parent", "content", "dropped", "marked", "hidden", "frame", "prose", "plain", "parts", "chars", "link_chars", "tags",
                 "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool, marked: bool, frame: bool) -> None:
        self.tag, self.parent, self.dropped, self.marked, self.frame = tag, parent, dropped, marked, frame
        self.content: list[str | _Element] = []
        self.hidden = self.parts = False
        self.prose = self.plain = self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.sum = 0.0


class _Page(HTMLParser):
    """Builds the elements of a page, in page order, from markup that need not be valid."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = _Element("html", None, False, False, False)
        self.elements = [self.top]

    def _is_marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main") or tag in HEADINGS:
            return False
        if tag == "header" and not self._inside({"article", "main"}):
            return True
        if tag == "form" or tag in OTHERS - {"header"}:
            return True
        names = [name for key, value in attrs if key in ("class", "role") for name in (value or "").split()]
        ids = [value or "" for key, value in attrs if key == "id" and tag != "p"]
        return any(map(is_mark, names)) or any(
            name.lower() in SECTION_IDS if tag == "section" else is_mark(name) for name in ids)

    def _inside(self, tags: set[str]) -> bool:
        at = self.top
        while at is not None and at.tag not in tags:
            at = at.parent
        return at is not None

    def _end(self, tags: set[str], within: frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``within`` encloses the place first."""
        at = self.top
        while at.parent is not None:
            if at.tag in tags:
                self.top = at.parent
                return
            if at.tag in within:
                return
            at = at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.top.tag == "head" and tag not in HEAD:
            self._end({"head"}, frozenset())
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS)
        if tag in ENDS:
            self._end(ENDS[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        if tag in VOID:
            self.top.tags += 1
            self.top.content.append("\n" if tag == "hr" else " ")
            return
        values = [value or "" for name, value in attrs if name in ("class", "id", "role")]
        names = {word.lower() for value in values for word in WORDS.findall(value)}
        hidden = any(name == "hidden" for name, _ in attrs)
        marked = hidden or self._is_marked(tag, attrs)
        element = _Element(tag, self.top, self.top.dropped or tag in NEVER, marked, not FRAME.isdisjoint(names | {tag}))
        element.hidden = hidden
        self.top.content.append(element)
        self.elements.append(element)
        self.top = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if self.top.tag == "head" and data.strip():
            self._end({"head"}, frozenset())
        self.top.content.append(data)


def _with_ancestors(element: _Element | None) -> list[_Element]:
    found = []
    while element is not None:
        found.append(element)
        element = element.parent
    return found


def _drop_marked(elements: list[_Element]) -> None:
    """Drop what is marked as something other than the article, but nothing that the article is in.

    A mark such as ``sidebar-right`` can also stand on an element around an
    article, and a form or a hidden element can be around a whole page.  So a marked
    element stays, and only marked parts inside it are dropped, if it holds the longest
    article or main element.  Without an article element it also stays if it holds most
    of the page's text outside links.  One that its name marks must then be a layout,
    with other parts of the page inside, and not just a long sidebar.
    """
    page = elements[0]
    for e in reversed(elements):
        if not e.dropped and e.tag != "a":
            own = sum(len(c) - c.count(" ") for c in e.content if isinstance(c, str) and not c.isspace())
            e.prose, e.plain = e.prose + own, e.plain + own
            if (up := e.parent) is not None:
                up.prose += e.prose
                up.plain += 0 if e.marked else e.plain
                up.parts |= e.parts or e.marked
    # A comment or a teaser can be an article element too, but a marked or a short one.
    articles = [e for e in elements if e.tag == "article" and (not e.marked or 2 * e.prose > page.prose) and e.prose]
    mains = [e for e in elements if e.tag == "main" and e.prose]
    article, main = (max(found, key=lambda e: e.prose, default=None) for found in (articles, mains))
    around = {*_with_ancestors(article), *_with_ancestors(main)}
    marks_above = {e for e in _with_ancestors(article)[1:] if e.marked}
    for e in elements[1:]:
        if e.parent.dropped:
            e.dropped = True
        elif e.marked and e.tag != "article" and e not in around:
            holds_most = e.tag not in OTHERS and 2 * e.prose > page.prose
            if e.tag != "form" and not e.hidden:
                holds_most = holds_most and e.parts and 2 * e.plain > page.prose
            if holds_most and article is not None:
                above = _with_ancestors(e)
                holds_most = article in above or not marks_above.issubset(above)
            e.dropped = e.dropped or not holds_most


def _measure(elements: list[_Element]) -> None:
    """Fill in every element's density and the sum over its children."""
    for e in reversed(elements):
        if e.dropped:
            continue
        e.chars += sum(len(c) - c.count(" ") for c in e.content if isinstance(c, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if (up := e.parent) is not None:
            up.chars, up.link_chars = up.chars + e.chars, up.link_chars + e.link_chars
            up.tags, up.link_tags = up.tags + e.tags + 1, up.link_tags + e.link_tags
    page = elements[0]
    linked = page.link_chars / max(page.chars, 1)
    for e in elements:
        if e.dropped or not e.chars:
            continue
        tags, other = max(e.tags, 1), max(e.chars - e.link_chars, 1)
        base = math.log(e.chars / other * e.link_chars + linked * e.chars + math.e)
        links = e.chars / max(e.link_chars, 1) * tags / max(e.link_tags, 1)
        e.density = e.chars / tags * max(math.log(links), 0) / max(math.log(base), 1)
        if e.parent is not None and e.tag in BLOCKS:  # bold words and the like are part of their block
            e.parent.sum += e.density


def _blocks(element: _Element) -> list[str]:
    """Text of the blocks of an element, in page order, white space collapsed."""
    parts, todo = [], [element]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            parts.append(item)
        elif not item.dropped:
            edge = ["\0"] if item.tag in BLOCKS else []
            todo.extend([*edge, *reversed(item.content), *edge])
    return [text for block in "".join(parts).split("\0") if (text := " ".join(block.split()))]


def _is_prose(chars: int, link_chars: int) -> bool:
    return chars > 2 * link_chars


def _runs(element: _Element, inner: _Element) -> list[list[str | _Element]]:
    """What an element holds, in order: ``inner`` and each block by itself, what is between them together."""
    runs: list[list[str | _Element]] = [[]]
    for item in element.content:
        if isinstance(item, str) or (item.tag not in BLOCKS and item is not inner):
            runs[-1].append(item)
        else:
            runs += [[item], []]
    return [run for run in runs if run]


def _size(run: list[str | _Element]) -> tuple[int, int]:
    """Characters of a run, and those of them in links."""
    shown = [c for c in run if isinstance(c, _Element) and not c.dropped]
    text = sum(len(c) - c.count(" ") for c in run if isinstance(c, str) and c.strip())
    return text + sum(c.chars for c in shown), sum(c.link_chars for c in shown)


def _holds_frame(element: _Element) -> bool:
    """Whether an element holds parts of the page's frame, such as its menu, and so more than the article."""
    blocks = [c for c in element.content if isinstance(c, _Element) and c.tag in BLOCKS]
    return any(c.frame if c.dropped else c.chars and not _is_prose(c.chars, c.link_chars) for c in blocks)


def _container(best: _Element) -> _Element:
    """The element that holds the whole article of which ``best`` is the densest part."""
    above = _with_ancestors(best)
    for tag in ("article", "main"):
        if named := [e for e in above if e.tag == tag]:
            return named[-1]
    return next((e for e, up in zip(above, above[1:]) if _holds_frame(up)), above[-1])


def _keep_article(elements: list[_Element]) -> None:
    """Take everything out of the page that does not belong to the article."""
    best = max(elements, key=lambda e: e.sum)
    threshold = min(e.density for e in _with_ancestors(best))
    article = inner = _container(best)
    while (outer := inner.parent) is not None:
        kept: list[str | _Element] = []
        for run in _runs(outer, inner):
            first = run[0]
            block = isinstance(first, _Element) and first.tag in BLOCKS
            beside = outer is article.parent and _is_prose(*_size(run)) and (
                not block or first.tag in TEXTS or first.tag == article.tag == "section")
            if first is inner or beside or any(isinstance(c, _Element) and c.density >= threshold > 0 for c in run):
                kept += run
        outer.content, inner = kept, outer


def extract_main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for null, empty or textless pages."""
    page = _Page()
    page.feed((html or "").replace("\0", ""))
    page.close()
    _drop_marked(page.elements)
    _measure(page.elements)
    _keep_article(page.elements)
    return "\n".join(_blocks(page.elements[0]))


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id`` and ``text``, one row per input row; none for an empty table."""

    def extract(batches):
        for table in text_slices(batches, "html"):
            texts = [extract_main_text(html) for html in table["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [table["id"].combine_chunks(), pa.array(texts, pa.string())], schema=schema)

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("text", pa.string())])
    return rows.mapInArrow(extract, f"id {kind.simpleString()}, text string")
