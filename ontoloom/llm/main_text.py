"""The main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
characters and tags that belong to links. The element whose children have the
largest sum of densities holds the article, or a section of it. The smallest
density on the path from the body to it tells article text from the rest, and
the choice widens to the elements around it as long as that adds mostly text
above this limit.

Parts that say what they are (menus, footers, adverts, comments and so on, by
element name, class, id or role) are left out beforehand, since on pages with
a very short article they can be denser than it.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup td th time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
DROPPED = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe input map math menu nav noscript object script "
    "select style svg template textarea title video".split()
)
#: Words of class names, ids and roles that mark other parts of a page.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo consent cookie cookies discussion disqus footer header masthead menu menubar modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted related replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Start tags that end an open paragraph or an open item of their own kind, and the element that holds such items.
ITEMS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header hgroup".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
# Comments, tags and other markup. Each ends at the page's end if nothing else ends it, so no place is read twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=>"']++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?""")
_SPACE = re.compile(r"\s+")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_other_part(names: str) -> bool:
    """True if one of the names says that it is no article text; `no-sidebar` or `with-menu` only describe a layout."""
    for name in names.split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if words and words[0] not in ("has", "no", "with", "without") and not OTHER_PARTS.isdisjoint(words):
            return True
    return False


class _Page:
    """Block elements of a page in page order, with the text blocks and the characters, tags and links of each.

    Node 0 is the body. Tags that are missing or crossed are mended as browsers do.
    """

    def __init__(self, html: str):
        self.names, self.parent = ["body"], [-1]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [1], [0], [0]
        self.open: list[tuple[str, int]] = []  # tag, and its node, or -1 for inline elements and -2 for parts left out
        self.n_open: Counter[str] = Counter()
        self.node, self.dropped, self.links, self.articles = 0, 0, 0, 0
        self.blocks: list[tuple[int, str]] = []
        self.line: list[str] = []
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        place = 0
        while markup := _MARKUP.search(html, place):
            if markup.start() > place:
                self._add_text(html[place : markup.start()])
            place = markup.end()
            if tag := markup["tag"]:
                tag = tag.lower()
                if markup["end"]:
                    self._end_tag(tag)
                    continue
                rest = markup["rest"]
                self._start_tag(tag, {n.lower(): unescape(a or b or c) for n, a, b, c in _ATTRIBUTE.findall(rest)} if rest else {})
                if tag in RAW:
                    end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, place)
                    place = end.start() if end else len(html)
        self._add_text(html[place:])

    def _end_block(self) -> None:
        if self.line:
            text = _SPACE.sub(" ", "".join(self.line)).strip()
            self.line = []
            if text:
                self.blocks.append((self.node, text))
                self.chars[self.node] += len(text)

    def _close_down_to(self, place: int) -> None:
        """Close all elements from the end of the open ones to `place`."""
        for tag, node in reversed(self.open[place:]):
            if node >= 0:
                self._end_block()
                self.node = self.parent[node]
            elif node == -2:
                self.dropped -= 1
            elif tag == "a":
                self.links -= 1
            self.articles -= tag == "article"
            self.n_open[tag] -= 1
        del self.open[place:]

    def _close_item(self, kinds: set[str], within: set[str]) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            tag = self.open[place][0]
            if tag in kinds:
                self._close_down_to(place)
                return
            if tag in within:
                return

    def _close_paragraph(self) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            tag, node = self.open[place]
            if tag == "p":
                self._close_down_to(place)
            if tag == "p" or node >= 0:
                return

    def _open(self, tag: str, node: int) -> None:
        self.open.append((tag, node))
        self.n_open[tag] += 1

    def _is_other_part(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if "hidden" in attributes or attributes.get("aria-hidden") == "true":
            return True
        if re.search(r"display\s*:\s*none", attributes.get("style", "")):
            return True
        names = " ".join(attributes[k] for k in ("class", "id", "role") if k in attributes)
        return tag not in ("h1", "header") and _names_other_part(names)

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "body"):
            if self.open and self.open[-1] == ("head", -2):  # the head's end tag is missing
                self._close_down_to(len(self.open) - 1)
            return
        if tag not in INLINE and self.n_open["p"]:
            self._close_paragraph()
        if tag in ITEMS and any(self.n_open[t] for t in ITEMS[tag][0]):
            self._close_item(*ITEMS[tag])
        elif tag == "a" and self.links:
            self._close_item({"a"}, set())
        if tag in ("br", "hr", "td", "th"):
            self.line.append(" ")
        if tag in VOID:
            self.tags[self.node] += not self.dropped
            return
        if self.dropped or attributes and self._is_other_part(tag, attributes) or tag in DROPPED or tag == "header" and not self.articles:
            if not self.dropped and tag not in INLINE:
                self._end_block()
            self.dropped += 1
            self._open(tag, -2)
        elif tag in INLINE:
            self.tags[self.node] += 1
            if tag == "a":
                self.links += 1
                self.link_tags[self.node] += 1
            self._open(tag, -1)
        else:
            self._end_block()
            self.names.append(tag)
            self.parent.append(self.node)
            for counts, start in ((self.chars, 0), (self.tags, 1), (self.link_chars, 0), (self.link_tags, 0)):
                counts.append(start)
            self.node = len(self.names) - 1
            self._open(tag, self.node)
        self.articles += tag == "article"

    def _end_tag(self, tag: str) -> None:
        if tag == "p" and not self.n_open[tag] or tag == "br":  # count as an empty paragraph and a line end
            self._end_block() if tag == "p" else self.line.append(" ")
        if not self.n_open[tag]:
            return
        for place in range(len(self.open) - 1, -1, -1):
            name, node = self.open[place]
            if name == tag:
                self._close_down_to(place)
                return
            if tag in INLINE and node >= 0:  # does not end the elements around it
                return

    def _add_text(self, data: str) -> None:
        if data and not self.dropped:
            data = unescape(data)
            self.line.append(data)
            if self.links:
                self.link_chars[self.node] += len(data.strip())


def densities(parent: np.ndarray, chars: np.ndarray, tags: np.ndarray, link_chars: np.ndarray, link_tags: np.ndarray) -> np.ndarray:
    """Composite text density of each element from the totals of its whole subtree; element 0 is the body."""
    linked, link_tags = np.minimum(np.maximum(link_chars, 1), np.maximum(chars, 1)), np.maximum(link_tags, 1)
    unlinked = np.maximum(chars - linked, 1)
    base = np.log(chars * linked / unlinked + chars * link_chars[0] / max(chars[0], 1) + np.e)
    weight = np.log(np.maximum(chars / linked * tags / link_tags, 1)) / np.log(np.maximum(base, 1 + 1e-9))
    return chars / tags * np.where(chars > 0, weight, 0)


def main_text(html: str) -> str:
    """The blocks of the article of a page, joined by blank lines; empty if there is no text."""
    page = _Page(html)
    parent, total = page.parent, [np.array(x, np.float64) for x in (page.chars, page.tags, page.link_chars, page.link_tags)]
    for node in range(len(parent) - 1, 0, -1):
        for counts in total:
            counts[parent[node]] += counts[node]
    chars, density = total[0], densities(np.array(parent), *total)
    sums = np.zeros(len(parent))
    np.add.at(sums, parent[1:], density[1:])
    chosen = int(sums.argmax())
    path = [chosen]
    while path[-1]:
        path.append(parent[path[-1]])
    limit = density[path].min()
    article = next((n for n in reversed(path) if page.names[n] == "article"), None)
    if article is not None:
        chosen, path = article, path[path.index(article):]
    is_text = (density >= limit) | np.array([n in HEADINGS for n in page.names])
    children: dict[int, list[int]] = {n: [] for n in path}
    for node in range(1, len(parent)):
        if parent[node] in children:
            children[parent[node]].append(node)
    for above in path[1:]:
        others = [n for n in children[above] if n != chosen]
        added = chars[above] - chars[chosen]
        if 2 * sum(chars[n] for n in others if is_text[n]) < added:
            break
        chosen = above
    inside = np.zeros(len(parent), bool)
    inside[chosen] = True
    for node in range(chosen + 1, len(parent)):
        inside[node] = inside[parent[node]]
    return "\n\n".join(text for node, text in page.blocks if inside[node])


def extract_main_text(html: Column | str) -> Column:
    """The main text of each whole page; a null page is an empty one."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return extract(html)
