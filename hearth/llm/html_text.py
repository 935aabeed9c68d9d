"""Main text of web pages by composite text density.

A page is read into a tree. Each node's density is its characters per tag, adjusted
for links: text inside links counts against the node. The subtree whose children's
densities add up to the most holds the article; the smallest density on the path
from there up to the body is the least that a neighbour must have to belong to it too.
"""

from __future__ import annotations

import heapq
import html
import math
import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Elements that rarely hold the article, and whole names in a class, id or role that say the same.
_OUTSIDE = frozenset("head nav header footer aside form button select menu dialog".split())
_NOTICE_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscribe|popup|modal|"
    r"comments?|disqus|replies|respond|sidebar|side-bar|related|recommended|share|social|breadcrumbs?|pagination|pager|"
    r"menu|nav|navigation|navbar|header|footer|masthead|complementary|contentinfo|search)"
)
_NOTICE = re.compile(rf"(?<!\S){_NOTICE_WORD}(?:[_-]{_NOTICE_WORD})*(?!\S)", re.I)
# What a head may hold; anything else ends one left open.
_IN_HEAD = frozenset("title base link meta".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var br wbr img".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are parts of a text, never the whole of it.
_PARTS_OF_TEXT = _INLINE | _HEADINGS | {"p", "li"}
# Least share of the densest subtree's sum that a block beside it must reach.
_SHARE = 0.25
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
_ENDS_ITEM = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_SCOPE = frozenset("ul ol dl table article body section main div".split())


class _Node:
    __slots__ = ("tag", "parent", "parts", "chars", "links", "tags", "density", "total", "outside", "named", "ended")

    def __init__(self, tag: str, parent: "_Node | None"):
        self.tag, self.parent, self.parts = tag, parent, []
        self.chars = self.links = self.tags = 0
        self.density = self.total = 0.0
        self.outside = self.named = self.ended = False


def _close(at: _Node, tags: tuple[str, ...], scope: frozenset[str]) -> _Node:
    """The node to go on in after ending the nearest open element of ``tags`` within ``scope``."""
    node = at
    while node.parent is not None and node.tag not in tags:
        if node.tag in scope:
            return at
        node = node.parent
    return node.parent or at


def _tree(page: str) -> list[_Node]:
    """All nodes in page order, the root first."""
    root = at = _Node("body", None)
    nodes, place = [root], 0

    def text(upto: int) -> None:
        if upto > place:
            at.parts.append(html.unescape(page[place:upto]))

    for token in _TOKEN.finditer(page):
        text(token.start())
        place = token.end()
        tag = (token[3] or "").lower()
        if tag and not token[2] and at.tag == "head" and tag not in _IN_HEAD:
            at = at.parent
        if not tag or tag in ("html", "body"):
            continue
        if token[2]:
            inner, at = at, _close(at, (tag,), frozenset() if tag not in _INLINE else _SCOPE)
            while inner is not at:
                ended, inner = inner, inner.parent
                ended.ended = inner is at
            continue
        if tag in _VOID:
            at.tags += 1
            at.parts.append(" " if tag == "br" else None if tag == "hr" else "")
            continue
        if tag in _ENDS_PARAGRAPH:
            at = _close(at, ("p",), _SCOPE)
        elif tag in _ENDS_ITEM:
            at = _close(at, _ENDS_ITEM[tag], _SCOPE)
        named = tag not in ("article", "main") and any(_NOTICE.search(x.strip("\"'")) for x in _NAMES.findall(token[4]))
        if (named or tag in _OUTSIDE) and token[4].endswith("/"):
            at.parts.append(None)
            continue
        node = _Node(tag, at)
        node.named, node.outside = named, named or tag in _OUTSIDE
        at.parts.append(node)
        nodes.append(node)
        at = node
    text(len(page))
    return nodes


def _without_outside(nodes: list[_Node]) -> list[_Node]:
    """The nodes that may belong to the article; the others are taken out of the tree.

    An element marked as outside stays if no article or main element stands elsewhere
    and it holds one. So does a form, an element marked by name only
    or one never ended, if it holds most of the page's text besides links.
    """
    plain, articles = {}, {}
    for node in reversed(nodes):  # children come after their parents
        own = 0 if node.tag in ("a", "head") else sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        inner = [x for x in node.parts if isinstance(x, _Node)]
        plain[node] = 0 if node.tag in ("a", "head") else own + sum(plain[x] for x in inner)
        articles[node] = plain[node] if node.tag in ("article", "main") else sum(articles[x] for x in inner)
    kept, dropped, free, reached = set(), [], False, [nodes[0]]
    while reached:
        while reached:
            node = reached.pop()
            kept.add(node)
            free = free or node.tag in ("article", "main") and plain[node] > 0
            for x in node.parts:
                if isinstance(x, _Node) and x.outside:
                    heapq.heappush(dropped, (-articles[x], -plain[x], len(kept), id(x), x))
                elif isinstance(x, _Node):
                    reached.append(x)
        if dropped and not free:
            holder = dropped[0][-1]
            wraps = holder.tag == "form" or holder.named and holder.tag not in _OUTSIDE or not holder.ended
            if holder.tag not in ("head", "select", "button") and (articles[holder] or wraps and 2 * plain[holder] > plain[nodes[0]]):
                reached.append(heapq.heappop(dropped)[-1])
    nodes = [node for node in nodes if node in kept]
    for node in nodes:
        node.parts = [None if isinstance(x, _Node) and x not in kept else x for x in node.parts]
    return nodes


def _measure(nodes: list[_Node]) -> None:
    for node in reversed(nodes):  # children come after their parents
        node.chars += sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        if node.tag == "a":
            node.links = node.chars
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.links += node.links
            node.parent.tags += node.tags + 1
    body = nodes[0]
    share = body.links / max(body.chars, 1)
    for node in nodes:
        plain = node.chars - node.links
        base = math.log(node.chars * node.links / max(plain, 1) + share * node.chars + math.e)
        node.density = node.chars / max(node.tags, 1) * math.log(node.chars / max(node.links, 1) * max(node.tags, 1) + 1) / max(base, 1)
        if node.parent is not None:
            node.parent.total += node.density


def _blocks(node: _Node, out: list[str]) -> None:
    """Append the node's text to the last block, and start a new one around each block element."""
    stack = [(node, 0)]
    while stack:
        node, k = stack.pop()
        while k < len(node.parts):
            part, k = node.parts[k], k + 1
            if isinstance(part, str):
                out[-1] += part
            elif part is None:
                out.append("")
            else:
                stack.append((node, k))
                if part.tag not in _INLINE:
                    out.append("")
                node, k = part, 0
        if node.tag not in _INLINE:
            out.append("")


def _belongs(part: _Node | str | None, text: _Node, threshold: float) -> bool:
    """Whether what stands beside the densest subtree is part of its text: headings, plain text, and what is about as dense."""
    if not isinstance(part, _Node):
        return bool(part and part.strip())
    if part.tag in _HEADINGS:
        return part.chars > part.links
    return part.chars > 0 and part.density >= threshold and (part.tag in _INLINE or max(part.total, part.density) >= _SHARE * max(text.total, text.density))


def main_text(page: str | None) -> str:
    """The article's text: one line per block, white space in a block as single blanks, empty if there is none."""
    nodes = _without_outside(_tree(page or ""))
    _measure(nodes)
    best = max((n for n in nodes if n.tag not in _PARTS_OF_TEXT), key=lambda n: n.total)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    top = next((n for n in reversed(path) if n.tag in ("article", "main")), None)
    if top is None:
        top = best
        while top.parent is not None and any(_belongs(x, top, threshold) for x in top.parent.parts if x is not top):
            top = top.parent
            top.parts = [x if not isinstance(x, _Node) or x in path or _belongs(x, best, threshold) else None for x in top.parts]
    if not top.total and not top.parts:
        return ""
    out = [""]
    _blocks(top, out)
    return "\n".join(line for block in out if (line := " ".join(block.split())))


def extract_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in a column ``to``; other columns stay as they are.

    A null or empty page, and one without any text, gives an empty string. Broken markup is
    read as browsers do: elements left open end with what holds them.
    """

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in column], dtype=object)

    return pages.withColumn(to, text(html_col))
