"""Extract a page's main text by composite text density.

Elements whose tag or name marks something beside the article are left out, unless they
hold it. Every other node gets a density: its characters per tag, lowered by the share of
its characters and tags inside links. The node whose children's densities add up to the
most is the core of the article; the least density on the path from it to the body is the
threshold. The article is the element that holds the core, the title and every block
beside them that reaches the threshold.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.batches import with_text_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text to read.
SKIPPED = frozenset("head script style noscript template select textarea iframe object svg canvas".split())
HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements beside an article, unless the page is laid out within them.
BESIDE = frozenset("nav footer aside form button menu dialog".split())
#: Elements that names do not rule out: names of headings come from their text.
UNNAMED = frozenset("body html main article p h1 h2 h3 h4 h5 h6".split())
#: Characters outside an element up to which the page is taken to be within it.
LITTLE = 200
#: Parts of a class, id or role that, when it has no others, mark something other than the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments discussion respond replies disqus share sharing social "
    "related recommended newsletter subscribe subscription signup login search complementary contentinfo".split())
#: Of these, words that may as well name a part of an article; they count only outside one.
TOPIC_WORDS = frozenset("alert complementary discussion menu navigation promotion recommended related respond search social".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that end at the start of another of their group, or with their parent.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table tbody thead tfoot tr article section div body main blockquote".split())


class Node:
    """An element: its parts in order (texts and nodes) and totals of characters and tags, in and out of links."""

    __slots__ = ("chars", "in_article", "link_chars", "link_tags", "parent", "parts", "tag", "tags", "titled", "unwanted")

    def __init__(self, tag: str, parent: Node | None, unwanted: bool = False):
        self.tag, self.parent, self.parts, self.unwanted, self.titled = tag, parent, [], unwanted, False
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.chars = self.tags = self.link_chars = self.link_tags = 0


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, with elements beside the article marked as unwanted."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("body", None)

    def _leave(self, tags: set[str], within: frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, if no element of ``within`` stands between."""
        node = self.node
        while node.parent and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent:
            self.node = node.parent

    def _unwanted(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED or tag in BESIDE:
            return True
        if tag in UNNAMED:
            return False
        within = self.node.in_article
        if tag == "header":
            if within:
                return False
            node = self.node
            while node and node.tag != "main":
                node = node.parent
            return node is None
        # The id of a section often comes from its heading.
        telling = ("class", "role") if tag == "section" else ("class", "id", "role")
        names = [set(n.replace("_", "-").split("-")) for n in " ".join(v for k, v in attrs if v and k in telling).lower().split()]
        return any(ASIDE_WORDS >= n and not (within and TOPIC_WORDS >= n) for n in names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._leave({"head"}, frozenset())
        if tag in VOID:
            if tag in ("br", "hr"):
                self.node.parts.append(" ")
            return
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._leave({"p"}, SCOPES)
        if tag in CLOSES:
            self._leave(CLOSES[tag], SCOPES - CLOSES[tag])
        child = Node(tag, self.node, self._unwanted(tag, attrs))
        self.node.parts.append(child)
        self.node = child

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a closing slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):
            self._leave({tag}, frozenset() if tag in SCOPES else SCOPES)

    def handle_data(self, data: str) -> None:
        self.node.parts.append(data)


def _order(root: Node) -> list[Node]:
    """All nodes, parents before children."""
    out = [root]
    for node in out:
        out += [p for p in node.parts if type(p) is Node]
    return out


def leave_out_unwanted(root: Node) -> None:
    """Take the unwanted elements out of the tree, except those that hold the article."""
    inside: dict[Node, list[Node]] = {root: []}  # unwanted elements right within the root or another such element
    text, total, marks = {root: 0}, {root: 0}, {root: set()}
    stack, order = [(root, root, False)], [root]
    while stack:
        node, home, link = stack.pop()
        for part in node.parts:
            if type(part) is str:
                text[home] += 0 if link else len(part.strip())
            elif part.tag in SKIPPED:
                continue
            elif part.unwanted:
                inside[home].append(part)
                order.append(part)
                inside[part], text[part], marks[part] = [], 0, set()
                stack.append((part, part, link))
            else:
                marks[home].add(part.tag)
                stack.append((part, home, link or part.tag == "a"))
    titled = {}
    for node in reversed(order):
        total[node] = text[node] + sum(total[n] for n in inside[node])
        titled[node] = not marks[node].isdisjoint(("h1", "main")) or any(titled[n] for n in inside[node])
    # The largest first: each that holds the article is kept, and those within it are looked at in turn.
    outside, known = text[root], not marks[root].isdisjoint(("article", "main"))
    waiting = [(-total[n], i, n) for i, n in enumerate(inside[root])]
    heapify(waiting)
    number = len(waiting)
    while waiting and not known:
        size, _, node = heappop(waiting)
        if -size <= outside or not (titled[node] or outside < LITTLE):
            break
        node.unwanted = False
        outside += text[node]
        known = not marks[node].isdisjoint(("article", "main"))
        for n in inside[node]:
            number += 1
            heappush(waiting, (-total[n], number, n))
    stack = [root]
    while stack:
        node = stack.pop()
        node.parts = [" " if type(p) is Node and p.unwanted else p for p in node.parts
                      if type(p) is str or not p.unwanted or p.tag not in INLINE | SKIPPED]
        stack += [p for p in node.parts if type(p) is Node]


def _is_link_list(node: Node) -> bool:
    """Whether an element is nothing but links, as a list of other articles; references have text beside their links."""
    return node.tag != "p" and node.link_tags > 2 and node.link_chars > 0.95 * node.chars


def densities(root: Node) -> dict[Node, float]:
    """The composite text density of every node."""
    nodes = _order(root)
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.titled = node.tag == "h1" or any(type(p) is Node and p.titled for p in node.parts)
        for part in node.parts:
            if type(part) is str:
                node.chars += len(part.strip())
            elif not _is_link_list(part):
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(1, root.chars)

    def density(n: Node) -> float:
        tags, link_chars, link_tags = max(1, n.tags), max(1, n.link_chars), max(1, n.link_tags)
        base = log(n.chars / max(1, n.chars - n.link_chars) * n.link_chars + share * n.chars + e)
        ratio = max(1.0, n.chars / link_chars * tags / link_tags)
        return n.chars / tags * log(ratio) / log(base + 1)

    return {n: density(n) for n in nodes}


def main_node(root: Node) -> Node:
    """The subtree with the article."""
    density = densities(root)
    total = lambda n: sum(density[p] for p in n.parts if type(p) is Node)
    core = max(density, key=total)
    if not total(core):
        return root
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(density[n] for n in path)
    chosen = core
    for inner, node in zip(path, path[1:], strict=False):
        if any(type(p) is Node and p is not inner and (p.titled or (density[p] >= threshold and not _is_link_list(p))) for p in node.parts):
            chosen = node
    return chosen


def _text(root: Node) -> str:
    out: list[str] = []
    stack: list[Node | str] = [root]
    while stack:
        part = stack.pop()
        if type(part) is str:
            out.append(part)
        elif part is not root and _is_link_list(part):
            continue
        elif part.tag in INLINE:
            stack += reversed(part.parts)
        else:
            stack += [" ", *reversed(part.parts), " "]
    return " ".join("".join(out).split())


def main_text(html: str) -> str:
    """The article's blocks in page order, white space and block borders as one space."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    leave_out_unwanted(builder.root)
    return _text(main_node(builder.root))


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``; empty for NULL or empty pages. An input column of that name is replaced."""
    return with_text_columns(pages, html_col, "main_text string", lambda: lambda pages: [pa.array([main_text(h) for h in pages], pa.string())])
