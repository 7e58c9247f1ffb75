"""The block structure of an HTML page and the text runs in it.

Inline markup dissolves into the text around it. What remains is a tree of blocks in which
a block that repeats (paragraphs, list items) is one node, so pages of one layout have equal
trees whatever the length of their texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCKS = frozenset("""html body address article aside blockquote center dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr hgroup legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul caption""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never part of what a reader came for, wherever they stand.
HIDDEN = frozenset("""head script style noscript template svg iframe object canvas audio video button select textarea
nav aside menu dialog footer""".split())
# An opening tag ends these open elements, up to the nearest one that may hold them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# Words in class, id or role that name page furniture.
FURNITURE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus masthead menu modal nav navbar navigation newsletter notice notices pagination
popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
# Elements nested deeper belong to the block at this depth.
DEEPEST = 100
# A block joins an equal one among so many before it, so that headings and paragraphs in turn repeat too.
LOOK_BACK = 4
PAGE, MAIN, ARTICLE = range(3)
_WORD = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Run:
    """Text between two block borders: its block, the region it stands in, and how much of it is links."""

    node: list
    text: str
    region: int
    linked: int


@dataclass(slots=True)
class _Open:
    tag: str
    node: list
    region: int
    hidden: int  # 1: by its name, which an article inside undoes; 2: for good


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = ["page", []]
        self.stack = [_Open("page", self.root, PAGE, 0)]
        self.runs: list[Run] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def _end_run(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                top = self.stack[-1]
                self.runs.append(Run(top.node, text, top.region, self.linked))
            self.parts, self.linked = [], 0

    def _pop_to(self, place: int) -> None:
        self._end_run()
        del self.stack[place:]

    def _end_implied(self, tag: str) -> None:
        ended, holders = ENDS.get(tag, ({"p"}, BLOCKS - {"p"}))
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place].tag in ended:
                self._pop_to(place)
                return
            if self.stack[place].tag in holders:
                return

    def _place(self, tag: str, words: set[str], role: str | None) -> tuple[int, int]:
        """The region a new element stands in and whether it is hidden."""
        above = self.stack[-1]
        region = ARTICLE if tag == "article" else MAIN if tag == "main" or role == "main" else PAGE
        hidden = 0
        if tag in HIDDEN:
            hidden = 2
        elif tag in ("html", "body"):
            pass  # their names speak of the whole layout
        elif tag == "form" or tag == "header" and above.region == PAGE or not words.isdisjoint(FURNITURE):
            hidden = 1
        if not region or hidden or above.hidden == 2:
            hidden = max(hidden, above.hidden)
        return max(region, above.region), hidden

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        block = tag in BLOCKS
        if block:
            self._end_run()
            self._end_implied(tag)
        if tag in VOID:
            return
        named = {key: value.lower() for key, value in attrs if value and key in ("class", "id", "role")}
        words = set(_WORD.findall(" ".join(named.values())))
        region, hidden = self._place(tag, words, named.get("role"))
        if not block:
            if not hidden or self.stack[-1].hidden:
                return
            self._end_run()
        above = self.stack[-1]
        node = above.node
        if not hidden and len(self.stack) <= DEEPEST:
            label = " ".join([tag, *sorted(words)])
            near = node[1][-LOOK_BACK:]
            node = next((n for n in reversed(near) if n[0] == label), None)
            if node is None:
                node = [label, []]
                above.node[1].append(node)
        self.stack.append(_Open(tag, node, region, hidden))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash of <div/> has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place].tag == tag:
                self._pop_to(place)
                return

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].hidden:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def read_page(html: str) -> tuple[list, list[Run]]:
    """The tree of blocks, as ``[label, children]``, and the visible text runs in page order."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_run()
    return reader.root, reader.runs


def main_runs(runs: list[Run]) -> list[Run]:
    """The runs of the page's main part.

    That is the narrowest region (articles, else the main element, else the page) that holds
    at least half the text of the region around it. Outside of articles and main elements,
    blocks that are mostly links are menus.
    """
    linked, chars = {}, {}
    for run in runs:
        key = id(run.node)
        linked[key] = linked.get(key, 0) + run.linked
        chars[key] = chars.get(key, 0) + len(run.text)
    runs = [r for r in runs if r.region or 2 * linked[id(r.node)] <= chars[id(r.node)]]
    for region in (MAIN, ARTICLE):
        inner = [r for r in runs if r.region >= region]
        if 2 * sum(len(r.text) for r in inner) >= sum(len(r.text) for r in runs):
            runs = inner
    return runs
