"""Main text of web pages by scoring the element tree.

Paragraphs give points for their length and commas to the elements around them,
less to farther ones, and links take points away.  The element with the most
points holds the article, or a part of it: the article or main element around it, or
else the element that holds its sections and title, stays as a whole, but for blocks of
links.  Neighbours stay when they score well themselves.
Elements that are page furniture by their tag or role never take part.  Forms and elements named
like furniture in their class or id take no part either, unless one of them holds
most of the page's text, as a wrapper with the class "has-sidebar" does.  Readers'
comments never outweigh an article.

Defined results for unusual rows: a missing or empty page, and one without text
outside its furniture, gives an empty text.  Unclosed, misnested and cut-off
markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand in the line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
FURNITURE_TAGS = frozenset("aside button canvas datalist dialog fieldset footer head iframe input menu nav noscript "
                           "object option script select style svg template textarea title".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
                            "search toolbar".split())
# Words in a class or id that mark furniture, except around most of the page's text.
FURNITURE_NAMES = frozenset(
    "ad ads adbox adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "commentlist consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo promotion related replies reply respond share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies reply respond".split())
# Next to these words a "header" is that of an article.
ARTICLE_NAMES = frozenset("article block content entry page post section story title".split())
# A start tag of these ends an open paragraph.
_ENDS_P = frozenset("address article aside blockquote center details dir div dl fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_ENDS_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
              "th": ("td", "th"), "option": ("option",)}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A comment; a tag with its attributes, whose quoted values may hold ">"; or what is left of a broken tag.
# A quote opens a value only right after "=".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+|[^>=]++)*+)>"""
                     r"""|<[A-Za-z/!?][^>]*+(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+)))?""")
# Elements whose content is not markup.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}
NAMED, COMMENT = 1, 2
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLING_SHARE = 0.2
# A single block as long as this can be a whole article.
LONG_BLOCK = 500


class _Tree:
    """Elements as parallel lists, and the text blocks with the element that holds each."""

    def __init__(self):
        self.parent, self.tag, self.furniture = [-1], [""], [False]
        self.named = [0]  # the nearest element around, or the element itself, with a name of furniture
        self.comments = [False]
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self._text: list[str] = []
        self._linked = 0
        self._links = 0

    def read(self, html: str) -> None:
        at, end = 0, len(html)
        while at < end:
            markup = _MARKUP.search(html, at)
            stop = markup.start() if markup else end
            if stop > at:
                self.handle_data(html[at:stop])
            if not markup:
                break
            at = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self.handle_endtag(tag)
                continue
            self.handle_starttag(tag, attributes)
            if tag in _RAW:  # all of these are furniture, so the content goes
                close = _RAW[tag].search(html, at)
                at = close.start() if close else end
        self.flush()

    def flush(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                holder = next(n for n in reversed(self.open) if self.tag[n] not in INLINE)
                self.blocks.append((holder, text, self._linked))
            self._text, self._linked = [], 0

    def _close(self, depth: int) -> None:
        for node in self.open[depth:]:
            self._links -= self.tag[node] == "a"
        del self.open[depth:]

    def _close_open(self, tags: tuple[str, ...], barriers: frozenset[str] | set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[depth]]
            if tag in tags:
                self._close(depth)
                return
            if tag in barriers:
                return

    def handle_starttag(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.flush()
            if tag in _ENDS_P:
                self._close_open(("p",), {"table", "td", "th", "button", "object"})
            if tag in _ENDS_SAME:
                self._close_open(_ENDS_SAME[tag], {"ul", "ol", "dl", "table", "select"})
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        holder = self.open[-1]
        self.parent.append(holder)
        self.tag.append(tag)
        by_kind, by_name = self._is_furniture(tag, attributes)
        self.furniture.append(self.furniture[holder] or by_kind or by_name and tag in INLINE)
        self.named.append(len(self.tag) - 1 if by_name else self.named[holder])
        self.comments.append(self.comments[holder] or by_name == COMMENT)
        self.open.append(len(self.tag) - 1)
        self._links += tag == "a"

    def _is_furniture(self, tag: str, attributes: str) -> tuple[bool, int]:
        """Whether an element is furniture by its tag, role or state, and what its names say: 0, ``NAMED`` or ``COMMENT``."""
        if tag in FURNITURE_TAGS:
            return True, 0
        if tag == "header":  # the heading of an article belongs to it
            return not any(self.tag[n] in ("article", "main") for n in self.open), 0
        if tag == "form" and not attributes:
            return False, NAMED
        if not attributes or tag in INLINE and "hidden" not in attributes or tag in ("html", "body", "main"):
            return False, 0
        by_name = NAMED if tag == "form" else 0
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), unescape("".join(values))
            if name == "hidden" or name == "role" and value.lower() in FURNITURE_ROLES:
                return True, 0
            if name in ("class", "id"):
                found = set(map(str.lower, _NAME.findall(value)))
                found -= set() if found.isdisjoint(ARTICLE_NAMES) else {"header"}
                if not found.isdisjoint(FURNITURE_NAMES):
                    by_name = max(by_name, NAMED if found.isdisjoint(COMMENT_NAMES) else COMMENT)
        return False, by_name

    def drop_named(self) -> None:
        """Drop the blocks in elements named like furniture, but not in those around most of the text.

        Text counts for the nearest such element only.  Text in an article or main
        element counts twice.  An element named after comments is spared only if it holds a
        title, or if there is no paragraph elsewhere.
        """
        if not any(self.named[holder] for holder, _, _ in self.blocks):
            return
        inside = [False]
        for parent, tag in zip(self.parent[1:], self.tag[1:]):
            inside.append(inside[parent] or tag in ("article", "main"))
        points: dict[int, float] = {0: 0.0}
        blocks: dict[int, int] = {}
        titled = {self.named[holder] for holder, _, _ in self.blocks if self.tag[holder] == "h1"}
        written = any(self.tag[holder] == "p" and not self.comments[holder] for holder, _, _ in self.blocks)
        for holder, text, linked in self.blocks:
            name = self.named[holder]
            if self.comments[name] and written and name not in titled:
                continue
            free = 1 - min(linked, len(text)) / len(text)
            points[name] = points.get(name, 0) + _worth(text) * free * (1 + inside[holder])
            blocks[name] = blocks.get(name, 0) + (2 if inside[holder] or len(text) >= LONG_BLOCK else 1)
        # One short block alone is a notice, not an article.
        name = max((n for n in points if not n or blocks[n] > 1), key=lambda n: (points[n], -n))
        spared = {0}
        while name:
            spared.add(name)
            name = self.named[self.parent[name]]
        self.blocks = [block for block in self.blocks if self.named[block[0]] in spared]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] == tag:
                self._close(depth)
                return
            if tag in INLINE and self.tag[self.open[depth]] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.furniture[self.open[-1]]:
            data = unescape(data)
            self._text.append(data)
            if self._links:
                self._linked += len(data)


def _worth(text: str) -> float:
    return 1 + text.count(",") + len(text) / 100


def _scores(tree: _Tree) -> dict[int, float]:
    """Points of every element that lies around a paragraph, after the discount for links."""
    points: dict[int, float] = {}
    sizes: dict[int, list[int]] = {}
    for holder, text, linked in tree.blocks:
        worth = _worth(text)
        node, level = (tree.parent[holder] if tree.tag[holder] not in ("article", "main", "body") else holder), 1
        while node > 0:
            points[node] = points.get(node, 0) + worth / level
            size = sizes.setdefault(node, [0, 0])
            size[0] += len(text)
            size[1] += min(linked, len(text))
            node, level = tree.parent[node], level * 2
    return {node: value * (1 - sizes[node][1] / sizes[node][0]) for node, value in points.items()}


def _whole(tree: _Tree, best: int) -> int:
    """The outermost article element around ``best``, else the main element, else what holds its sections and title."""
    found, node = best, best
    while node > 0:
        if tree.tag[node] == "article" or tree.tag[node] == "main" and tree.tag[found] != "article":
            found = node
        node = tree.parent[node]
    return found if tree.tag[found] in ("article", "main") else _with_sections(tree, best)


def _with_sections(tree: _Tree, best: int) -> int:
    """The element around ``best`` that holds its sections; one further out only if it adds the title."""
    around: dict[int, list[tuple[int, str, int]]] = {}  # what each element around the best one adds
    path = [best]
    while tree.parent[path[-1]] > 0 and (tree.tag[tree.parent[path[-1]]] not in ("body", "html") or tree.tag[best] == "section"):
        path.append(tree.parent[path[-1]])
    for block in tree.blocks:
        node = block[0]
        while node > 0 and node not in path:
            node = tree.parent[node]
        around.setdefault(node, []).append(block)
    found, grown = best, False
    for node in path[1:]:
        added = around.get(node)
        if added:
            size = sum(len(text) for _, text, _ in added)
            titled = any(tree.tag[holder] == "h1" for holder, _, _ in added)
            if sum(linked for _, _, linked in added) * 2 > size or grown and not titled:
                break
            found, grown = node, True
    return found


def extract(html: str) -> str:
    """The main text: one line per block, in page order."""
    tree = _Tree()
    tree.read(html)
    tree.drop_named()
    scores = _scores(tree)
    if not scores:
        return "\n".join(text for _, text, _ in tree.blocks)
    best = max(scores, key=lambda node: (scores[node], -node))
    whole = _whole(tree, best)
    around = tree.parent[whole]
    # A header beside the article has its title; headers of the page are furniture and have no blocks.
    kept = {best, whole} | {node for node in range(1, len(tree.tag)) if tree.parent[node] == around and (
        scores.get(node, 0) >= SIBLING_SHARE * scores[best] or tree.tag[node] == "header")}
    lines = []
    for holder, text, linked in tree.blocks:
        node = holder
        while node > 0 and node not in kept and tree.parent[node] != around:
            node = tree.parent[node]
        beside = node == holder and tree.parent[holder] == around and tree.tag[holder] != "div"
        # Beside the best element, blocks of links lead elsewhere; a linked heading is still a heading.
        if node in kept and (node != whole or whole == best or tree.tag[holder] in HEADINGS) or (
                beside or node == whole) and linked * 2 < len(text):
            lines.append(text)
    return "\n".join(lines)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every page; ``n_chars`` counts code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                texts = [extract(html.as_py() or "") for html in batch.column(2)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(
                    list(map(len, texts)), pa.int64())], names=["id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).mapInArrow(
        run, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col)
