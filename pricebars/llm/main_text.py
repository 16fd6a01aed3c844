"""Main text of web pages by composite text density.

A page becomes a tree of blocks. Every node gets its characters per tag, lowered when
much of its text stands in links. The main text is the subtree whose children's
densities add up highest, searched only below nodes at least as dense as the sparsest
node on the path from the body to the densest place. One section or list can outdo the
article around it, so the subtree is widened to the article and to equally dense neighbours.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S
)
_NAMED = re.compile(r"(?:\bclass|\bid|\brole)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp"
    " small span strike strong sub sup time tt u var wbr label".split()
)
#: Elements that never hold main text.
ASIDE = RAW | set(
    "head nav footer aside form button select option input svg math canvas object audio video template dialog menu".split()
)
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner breadcrumb"
    " breadcrumbs comment comments disqus respond reply cookie cookies consent gdpr notice alert popup modal overlay"
    " newsletter subscribe subscription signup login menu nav navbar navigation footer masthead sidebar side"
    " widget widgets related recommended share sharing social toolbar search pagination pager copyright"
    " complementary contentinfo skip".split()
)
#: Those of them that mark what is never a page's content, however long it is.
NEVER_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored comment comments disqus respond reply"
    " cookie cookies consent gdpr notice alert popup overlay".split()
)
#: Words that may stand beside those in one name, as in site-footer; has-sidebar names no sidebar.
_BESIDE = set(
    "site page main top bottom left right primary secondary global list box bar block area section container wrapper"
    " wrap inner links link items item buttons button form text".split()
)
#: A start tag on the left ends an open element of the right, as far as the nearest of the stops.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
_ENDS_P = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header"
    " hgroup hr main menu nav ol p pre section table ul".split()
)


class Node:
    """An element: its own place in the tree, and sums over its whole subtree."""

    __slots__ = ("tag", "parent", "parts", "chars", "link_chars", "tags", "link_tags", "density", "total", "aside", "named")

    def __init__(self, tag: str, parent: Node | None, aside: bool, named: bool = False):
        self.tag, self.parent, self.aside, self.named = tag, parent, aside or named, named
        self.parts: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


def _is_aside(tag: str, attributes: str, inside: Node) -> bool:
    if tag in ASIDE or (tag == "header" and inside.tag not in ("article", "section", "main")):
        return True
    if not attributes or tag in ("body", "html", "article", "main"):
        return False
    return bool(_HIDDEN.search(attributes))


def _has_aside_name(tag: str, attributes: str, names: set[str]) -> bool:
    if not attributes or tag in ("body", "html", "main"):
        return False
    for match in _NAMED.finditer(attributes):
        for name in match[1].lower().strip("\"'").split():
            parts = set(re.findall(r"[a-z]+", name))
            if parts & names and parts <= ASIDE_NAMES | _BESIDE:
                return True
    return False


def _keep_wrappers(root: Node) -> None:
    """Clear the mark of elements that a name sets aside, but that hold the page's content.

    These have all its articles or, where it has none, most of its text outside links.
    """
    nodes = [root]
    for node in nodes:
        nodes += [x for x in node.parts if isinstance(x, Node) and (x.named or not x.aside)]
    if not any(node.named for node in nodes):
        return
    held: dict[int, tuple[int, int]] = {}
    for node in reversed(nodes):
        articles, plain = int(node.tag in ("article", "main")), 0
        for part in node.parts:
            if isinstance(part, str):
                plain += len("".join(part.split()))
            elif id(part) in held:
                articles, plain = articles + held[id(part)][0], plain + held[id(part)][1]
        held[id(node)] = articles, 0 if node.tag == "a" else plain
    articles, plain = held[id(root)]
    for node in nodes:
        if node.named and (held[id(node)][0] == articles if articles else 2 * held[id(node)][1] > plain):
            node.aside = False


def parse(html: str) -> Node:
    """Build the tree of a page, closing elements where authors leave them open."""
    root = Node("html", None, False)
    at, node = 0, root
    while match := _TOKEN.search(html, at):
        if match.start() > at:
            node.parts.append(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if match[1]:
            open_node = node
            while open_node.parent and open_node.tag != tag:
                open_node = open_node.parent
            if open_node.parent:
                node = open_node.parent
            continue
        closed, stops = _CLOSES.get(tag, ({"p"}, {"table", "button"}) if tag in _ENDS_P else (None, None))
        if closed:
            above = node
            while above.parent and above.tag not in stops:
                if above.tag in closed:
                    node = above.parent
                    if tag not in ("tr",):
                        break
                above = above.parent
        aside = _is_aside(tag, match[3], node) or _has_aside_name(tag, match[3], NEVER_NAMES)
        child = Node(tag, node, aside, not aside and tag != "article" and _has_aside_name(tag, match[3], ASIDE_NAMES))
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not match[3].endswith("/"):
            node = child
    node.parts.append(html[at:])
    _keep_wrappers(root)
    return root


def _in_order(root: Node) -> list[Node]:
    """All kept nodes, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes += [x for x in node.parts if isinstance(x, Node) and not x.aside]
    return nodes


def measure(root: Node) -> list[Node]:
    """Fill in counts and densities; return the kept nodes, parents first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len("".join(part.split()))
            elif not part.aside:
                node.chars += part.chars
                node.link_chars += part.link_chars
                node.tags += part.tags + 1
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / root.chars if root.chars else 0.0
    for node in nodes:
        plain = max(node.chars - node.link_chars, 1)
        # The base grows with the link share, which flattens the logarithm.
        base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
        links = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = node.chars / max(node.tags, 1) * math.log(max(links, 1) + 1) / max(math.log(base + 1), 1e-9)
    for node in nodes:
        if node.parent:
            node.parent.total += node.density
    return nodes


def select(nodes: list[Node]) -> Node:
    """The node of the highest density sum whose path from the body is dense enough."""
    densest = max(nodes, key=lambda n: n.total)
    least, node = densest.density, densest
    while node.parent:
        node = node.parent
        least = min(least, node.density)
    allowed = {id(nodes[0])}
    for node in nodes[1:]:
        if id(node.parent) in allowed and node.density >= least:
            allowed.add(id(node))
    return max((n for n in nodes if id(n) in allowed), key=lambda n: n.total)


def widen(chosen: Node) -> Node:
    """The article around a node, or else its highest ancestor with other text about as dense."""
    above, node = [], chosen
    while node:
        above.append(node)
        node = node.parent
    for tag in ("article", "main"):
        if around := [n for n in above if n.tag == tag]:
            return around[-1]
    widest = chosen
    for inner, node in zip(above, above[1:]):
        for part in node.parts:
            if isinstance(part, Node) and part is not inner and not part.aside and part.tag not in INLINE:
                if 2 * part.density >= chosen.density and 2 * part.link_chars <= part.chars:
                    widest = node
    return widest


def blocks(node: Node) -> list[str]:
    """The texts of a subtree's blocks in page order, white space made single and trimmed."""
    found, line = [], []

    def close() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            found.append(text)
        line.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        part = stack.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.aside:
            if part.tag not in INLINE:
                close()
                stack.append(None)
            stack.extend(reversed(part.parts))
    close()
    return found


def main_text(html: str | None) -> str:
    """The main text of a page; empty for a null or empty page and for one without text."""
    if not html:
        return ""
    nodes = measure(parse(html))
    chosen = select(nodes)
    # A paragraph or heading never stands for its whole article.
    while chosen.parent and (chosen.tag in INLINE or chosen.tag in ("p", "h1", "h2", "h3", "h4", "li", "blockquote")):
        chosen = chosen.parent
    return " ".join(blocks(widen(chosen)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Rows are handled one by one, so repeated rows and null ids pass through unchanged.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=[main_text(x) for x in frame["html"]])

    kind = pages.schema["page_id"].dataType.simpleString()
    texts = pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
