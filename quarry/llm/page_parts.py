"""Read a web page into text blocks and the tree of containers that hold them.

One pass over the markup builds both.  Containers (``div``, ``section``, lists,
tables...) become nodes of the tree, labelled by tag and class; everything
between two block boundaries is one block of text.  Paragraphs, headings and
list items are not nodes, so a page's tree stays small however long its text is.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field, replace

_ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+"""
#: Comments, declarations, elements whose content is not markup, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(script|style|textarea|iframe|noframes|noembed|xmp)\b{_ATTRIBUTES}(?:>.*?(?:</\1[^>]*+>?|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

CONTAINERS = frozenset("html body div section article main ul ol dl table tbody blockquote figure details center "
                       "header footer nav aside form dialog menu fieldset".split())
#: Elements that end a block of text but hold no others.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre hr address figcaption summary legend thead tfoot".split())
#: Containers with nothing of the article's text in them, and elements inside a line that hold none of it.
UNWANTED = frozenset("head title nav footer aside form dialog menu template datalist".split())
UNWANTED_INLINE = frozenset("noscript svg canvas object select button audio video map".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the first kind ends an open element of the second.
ENDS_OPEN = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr", "td", "th"},
             "td": {"p", "td", "th"}, "th": {"p", "td", "th"}}

#: Words in a class, id or role that name what stands around an article.
AROUND = frozenset("""nav navbar navigation menu menus breadcrumb breadcrumbs masthead footer sidebar widget widgets
    ad ads adv advert adverts advertisement advertising banner promo promotion sponsored sponsor
    cookie cookies consent gdpr notice notices notification popup modal overlay newsletter subscribe signup login
    search share sharing social related recommended pagination pager skip
    comment comments disqus respond reply replies complementary contentinfo dialog alert""".split())
#: Words that begin the class of a page or wrapper that merely has such a part.
ABOUT_OTHERS = frozenset("has with without no is open".split())
#: Deeper containers count as part of the one at this depth, and a container's children
#: from this many on join an earlier one of their tag: neither loses text.
MOST_DEPTH, MOST_CHILDREN = 60, 60
WORD = re.compile(r"[a-z]+")


@dataclass
class Tree:
    """A tree of labelled nodes; node 0 is the root."""

    labels: list[str] = field(default_factory=lambda: ["page"])
    children: list[list[int]] = field(default_factory=lambda: [[]])

    def add(self, parent: int, label: str) -> int:
        self.labels.append(label)
        self.children.append([])
        self.children[parent].append(len(self.labels) - 1)
        return len(self.labels) - 1


@dataclass
class Block:
    """A run of text between block boundaries, its container's node, and how much of it is link text."""

    node: int
    text: str
    linked: int
    in_article: bool


@dataclass
class _Open:
    """An open element: its node, and whether it stands around the article or in one."""

    tag: str
    node: int
    depth: int
    around: bool
    in_article: bool


def _stands_around(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element belongs to what surrounds an article."""
    if tag in UNWANTED or (tag == "header" and not in_article):
        return True
    for found in ATTRIBUTE.finditer(attributes):
        for name in found[2].lower().strip("\"'").split():
            words = WORD.findall(name)
            if words and words[0] not in ABOUT_OTHERS and (AROUND.intersection(words) or (words[-1] == "header" and not in_article)):
                return True
    return False


class PageReader:
    """Reads one page; ``blocks`` and ``tree`` are what it found."""

    def __init__(self, markup: str | None):
        self.blocks: list[Block] = []
        self.tree = Tree()
        self._open = [_Open("", 0, 0, False, False)]
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        markup, at = markup or "", 0
        for found in MARKUP.finditer(markup):
            self._add(markup, at, found.start())
            at = found.end()
            if found[3]:
                (self._end if found[2] else self._start)(found[3].lower(), found[4])
        self._add(markup, at, len(markup))
        self._end_block()

    def _add(self, markup: str, start: int, end: int) -> None:
        if end > start and not self._open[-1].around:
            self._parts.append(markup[start:end])
            self._linked += (end - start) * self._in_link

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            self.blocks.append(Block(self._open[-1].node, text, self._linked, self._open[-1].in_article))
        self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = True
        elif tag == "br":
            self._parts.append(" ")
        elif tag in UNWANTED_INLINE:
            self._open.append(replace(self._open[-1], tag=tag, around=True))
        elif tag in CONTAINERS or tag in FLOW or tag in UNWANTED:
            self._end_block()
            if tag not in EMPTY:
                self._open_block(tag, attributes)

    def _open_block(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag in ENDS_OPEN.get(tag, ("p",)) or (self._open[-1].tag == "head" and tag not in UNWANTED):
            self._open.pop()
        parent = self._open[-1]
        page = tag in ("html", "body", "main")  # an unclosed menu or head ends where one of these starts
        inside = _Open(tag, parent.node, parent.depth + 1, not page and (parent.around or _stands_around(tag, attributes, parent.in_article)),
                       parent.in_article or tag in ("article", "main"))
        if tag in CONTAINERS and parent.depth < MOST_DEPTH:
            inside.node = self._node(parent.node, tag, attributes)
        self._open.append(inside)

    def _node(self, parent: int, tag: str, attributes: str) -> int:
        """A new node, or the last sibling if this element repeats its tag and class."""
        kind = next((m[2].strip("\"'") for m in ATTRIBUTE.finditer(attributes) if m[1].lower() == "class"), "")
        siblings = self.tree.children[parent]
        label = tag
        if len(siblings) >= MOST_CHILDREN:
            repeated = [k for k in siblings if self.tree.labels[k] == tag]
        else:
            label = f"{tag} {re.sub('[0-9]+', '', kind)}".strip()  # numbers in classes tell items apart, not kinds
            repeated = [k for k in siblings[-1:] if kind and self.tree.labels[k] == label]
        return repeated[0] if repeated else self.tree.add(parent, label)

    def _end(self, tag: str, _attributes: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in CONTAINERS or tag in FLOW or tag in UNWANTED or tag in UNWANTED_INLINE:
            if tag not in UNWANTED_INLINE:
                self._end_block()
            depth = next((k for k in range(len(self._open) - 1, 0, -1) if self._open[k].tag == tag), 0)
            if depth:
                del self._open[depth:]
