"""The main text of a web page by composite text density."""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, functions as F

# Elements whose content is not text of the page.
RAW = "script|style|noscript|template|iframe|svg|textarea|title"
# Elements that never hold the main text.
ASIDE = frozenset("nav footer aside menu dialog select button".split())
# Elements that stand beside the main text, but on some pages around it.
AROUND = frozenset(["header", "form"])
# A class or id with one of these words hints at an element beside the main text.
ASIDE_WORDS = frozenset("""
ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice
alert popup modal newsletter subscribe signup nav navbar navigation menu breadcrumb breadcrumbs header masthead
footer sidebar aside widget related recommended share sharing social comment comments reply replies respond disqus
login search pagination pager copyright legal
""".split())
COMMENT_WORDS = frozenset("comment comments reply replies respond disqus".split())
# Words that are joined to those above: commentlist, relatedposts, userComments.
OWNERS = "user reader post page site article top more".split()
HOLDERS = """
list box area wrap wrapper section form block bar post posts article articles story stories link links item items
container content thread panel
""".split()
JOINED = re.compile(f"(?:{'|'.join(OWNERS)})?({'|'.join(sorted(ASIDE_WORDS))})(?:{'|'.join(HOLDERS)})?")
# What a section of an article may be about, so its id does not set it aside.
TOPIC_WORDS = frozenset("""
alert banner consent cookie cookies copyright header legal login menu navigation notice search social
""".split())
# A class with one of these words tells what an element has or is about, not what it is.
ABOUT_WORDS = frozenset("has with no without category tag topic".split())
# A heading is never beside the text by its class, and its id or a paragraph's is a place to link to.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ANCHORS = HEADINGS | {"p"}
# Share of the page's text from which a hinted element is not beside the text.  Comments can be longer than their article.
MOST, MOST_COMMENTS = 0.5, 0.9
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
# Elements that a page says are its main text.
MAIN = frozenset(["article", "main"])
# If the core is such an element, others beside it count as so many times as dense: they may be short parts of one text.
PART_WEIGHT = 8
# Elements that are part of a line of text; all others start a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong
sub sup time tt u var wbr img
""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends where one of the second begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
             "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + RAW + r")\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*+)>|<[!?][^>]*+>", re.I | re.S)
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


class Node:
    """An element with the counts of its whole subtree."""

    __slots__ = ("tag", "parent", "children", "aside", "hint", "chars", "link_chars", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, aside: bool, hint: float = 0.0):
        self.tag, self.parent, self.aside, self.hint = tag, parent, aside, hint
        self.children: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


@functools.lru_cache(maxsize=10_000)
def _words(name: str) -> frozenset[str]:
    """The words of a class or id in lower case; of joined words, the one that hints at an element beside the text."""
    words = (w.lower() for w in WORD.findall(name))
    return frozenset(m[1] if (m := JOINED.fullmatch(w)) else w for w in words)


def _hint(tag: str, attributes: str) -> float:
    """The share of the page's text up to which an element counts as beside it; 0 without a hint."""
    found = MOST if tag in AROUND else 0.0
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if (name == "hidden" or name == "role" and value.lower() in ASIDE_ROLES
                or name == "style" and UNSEEN.search(value.lower())):
            found = max(found, MOST)
        elif name == "class" and tag not in HEADINGS or name == "id" and tag not in ANCHORS:
            for words in map(_words, value.split()):
                if name == "id" and tag == "section" and not words - set(HOLDERS) <= ASIDE_WORDS - TOPIC_WORDS:
                    continue
                if words & ASIDE_WORDS and not words & ABOUT_WORDS:
                    found = max(found, MOST_COMMENTS if words & COMMENT_WORDS else MOST)
    return found


def _follow_hints(root: Node) -> None:
    """Set hinted elements aside, but none that holds the article or most of the page's text."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack += [c for c in node.children if isinstance(c, Node) and not c.aside]
    if not any(n.hint for n in nodes):
        return
    # characters outside links, in all and without what is hinted at
    held, free = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for node in reversed(nodes):
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        held[node], free[node] = (0, 0) if node.tag == "a" else (held[node] + own, 0 if node.hint else free[node] + own)
        if node.parent:
            held[node.parent] += held[node]
            free[node.parent] += free[node]
    article = max((n for n in nodes if n.tag in MAIN), key=held.get, default=None)
    if article and held[article] > free[root]:
        while article:
            article.hint, article = 0.0, article.parent
    for node in nodes:
        # one line of text is no wrapper, unless the page has nothing else
        wraps = not free[root] or any(isinstance(c, Node) and c.tag not in INLINE for c in node.children)
        node.aside = node.hint > 0 and not (wraps and held[node] > node.hint * held[root])


def parse(html: str) -> Node:
    """The page's tree; unclosed and stray tags are mended as browsers mostly do."""
    root = node = Node("body", None, False)
    at = 0
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            node.children.append(unescape(html[at:mark.start()]))
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if tag == "head":
            tag = "nav"  # what is left of it after its scripts and title is not text
        if mark[2]:
            end = node
            while end and end.tag != tag:
                end = end.parent
            node = end.parent if end and end.parent else node
            continue
        if tag not in INLINE:
            above = node
            while above.tag in INLINE and above.parent:
                above = above.parent
            if above.tag == "p" or tag in CLOSED_BY.get(above.tag, ()):
                node = above.parent
        new = Node(tag, node, node.aside or tag in ASIDE, _hint(tag, mark[4]))
        node.children.append(new)
        if tag not in EMPTY and not mark[4].endswith("/"):
            node = new
    if at < len(html):
        node.children.append(unescape(html[at:]))
    _follow_hints(root)
    return root


def _measure(root: Node) -> list[Node]:
    """Count each subtree's text and tags, with those in links apart; returns nodes, parents first."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack += [c for c in node.children if isinstance(c, Node) and not c.aside]
    for node in reversed(nodes):
        node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags + 1
            up.link_tags += node.link_tags
    page = root.link_chars / max(root.chars, 1)
    for node in nodes:
        chars, tags, links = node.chars, max(node.tags, 1), max(node.link_chars, 1)
        if chars:
            base = math.log(chars / max(chars - node.link_chars, 1) * node.link_chars + page * chars + math.e)
            unlinked = math.log(max(chars / links * tags / max(node.link_tags, 1), 1.0))
            node.density = chars / tags * unlinked / math.log(max(base, 2.0))
        if node.parent:
            node.parent.total += node.density
    return nodes


def _text(node: Node, thin: set[int] | frozenset[int] = frozenset()) -> str:
    """Text of a subtree without ``thin`` elements: white space in a block is one space, and so is a block's end."""
    parts, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif not item.aside and id(item) not in thin:
            if item.tag not in INLINE:
                parts.append(" ")
                stack.append(" ")
            stack += reversed(item.children)
    return " ".join("".join(parts).split())


def main_text(html: str | None) -> str:
    """The text of the page's article, without what stands around it; empty if there is none.

    An element's density is its characters for each tag, lowered by the share
    of text in links.  The element whose children have the largest sum of
    densities is the core of the main text; an element that the page marks as
    its article has its own density added to the largest sum inside it.  The
    smallest density on the path from the body to the core is the threshold
    that elements beside this path must reach to belong to the text.  The
    page's headline belongs to it wherever it stands before the core.
    """
    root = parse(html or "")
    path = [_core(_measure(root))]
    marked = path[0].tag in MAIN
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold, on_path = min(n.density for n in path), set(path)
    beside = [c for n in path[1:] for c in n.children if isinstance(c, Node) and c not in on_path]
    thin = {id(c) for c in beside if c.density * (PART_WEIGHT if marked and _holds_part(c) else 1) < threshold}
    node = _headline(path)
    while node and node not in on_path:
        if node.parent in on_path:
            thin.discard(id(node))
        else:
            thin |= {id(c) for c in node.parent.children if isinstance(c, Node) and c is not node}
        node = node.parent
    return _text(root, thin)


def _headline(path: list[Node]) -> Node | None:
    """The last heading of the first level before the core, if the core has none; a linked one names the site."""
    if any(n.tag == "h1" for n in _inside(path[0])):
        return None
    for node, parent in zip(path, path[1:]):
        before = parent.children[:parent.children.index(node)]
        found = [n for c in before if isinstance(c, Node) and not c.aside for n in _inside(c)
                 if n.tag == "h1" and n.chars > n.link_chars]
        if found:
            return found[-1]
    return None


def _core(nodes: list[Node]) -> Node:
    """The element with the largest sum of densities; ``nodes`` has parents first."""
    largest, parted, sums = {n: n.total for n in nodes}, set(), {}
    for node in reversed(nodes):
        # a main element with articles inside is weighed like any other
        weighed = node.tag == "article" or node.tag == "main" and node not in parted
        sums[node] = (largest[node] + node.density if weighed else node.total, weighed and node.chars > 0)
        if node.parent:
            largest[node.parent] = max(largest[node.parent], largest[node])
            if node.tag == "article" and node.chars or node in parted:
                parted.add(node.parent)
    return max(nodes, key=sums.get)


def _inside(node: Node) -> Iterator[Node]:
    """The element and those in it, in their order, without what is beside the text."""
    stack = [node]
    while stack:
        item = stack.pop()
        yield item
        stack += [c for c in reversed(item.children) if isinstance(c, Node) and not c.aside]


def _holds_part(node: Node) -> bool:
    """Whether the element is or holds one that the page marks as its text."""
    return any(n.tag in MAIN for n in _inside(node))


def main_text_column(html: str) -> Column:
    """The main text of a column of web pages; nulls and pages without text give an empty string."""
    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return of(html)
