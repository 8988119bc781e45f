"""Main text of web pages by composite text density.

A page becomes a tree without its menus, adverts, comments, forms and scripts.
Every node gets its characters per tag, adjusted for links; the subtree whose
children's densities have the largest sum is the core of the article.  The
least density on the way from there to the body is the threshold: text outside
the core that reaches it, or is written as headings and paragraphs, belongs to
the article too, and so does all that lies in the element around both.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from ratewise.llm.text import slices

# Elements whose content is never part of an article.
SKIPPED = frozenset(
    "aside button canvas datalist dialog embed fieldset footer form head header iframe input map menu nav noscript object script"
    " select style svg template textarea title".split()
)
# Elements whose content is plain text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr img".split()
)
# An open element of the second kind ends where one of the first begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in a class, id or role that mark page furniture, also as part of a name such as cookie-banner.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus"
    " footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies"
    " respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
# A header is furniture by itself or as the site's; others, such as entry-header, head the text.
HEADER_OF = frozenset("site page global top main web blog app".split())
# A name with one of these words tells how an element is laid out, such as has-sidebar or comments-open.
LAYOUT = frozenset("has with without no hide show open closed enabled disabled free".split())
# Elements that hold written text, however short.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# Elements nested deeper than this become siblings, as in browsers.
MAX_DEPTH = 512

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)", re.S)
_VALUE = re.compile(r"[^>=]*+(?:=\s*+([\"']?)|>|\Z)")
_MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


class Node:
    __slots__ = ("tag", "children", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, skipped: bool = False):
        self.tag, self.skipped = tag, skipped
        self.children: list[Node | str] = []


def _names_furniture(name: str) -> bool:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if not LAYOUT.isdisjoint(words):
        return False
    return not FURNITURE.isdisjoint(words) or words == ["header"] or ("header" in words and not HEADER_OF.isdisjoint(words))


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in SKIPPED:
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    marks = " ".join("".join(found) for found in _MARKS.findall(attributes))
    return any(map(_names_furniture, marks.split())) or bool(_HIDDEN.search(attributes))


class _Tags:
    """Finds where tags end; a quote counts only around a value, and only if it is closed."""

    def __init__(self, page: str):
        self.page, self.unclosed = page, set()

    def end(self, at: int) -> int:
        while True:
            found = _VALUE.match(self.page, at)
            at, quote = found.end(), found[1]
            if quote is None:
                return at
            if quote and quote not in self.unclosed:
                closing = self.page.find(quote, at)
                if closing < 0:
                    self.unclosed.add(quote)
                else:
                    at = closing + 1


def parse(page: str) -> Node:
    """The page's tree.  Unclosed and misplaced tags are closed as browsers do for paragraphs, lists and tables."""
    root, tags = Node("html"), _Tags(page)
    stack, at = [root], 0
    opened = Counter()

    def close(names: set[str], within: Callable[[str], bool]) -> None:
        """End the innermost open element of ``names`` that only elements for which ``within`` holds are open in."""
        if not any(opened[name] for name in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in names:
                opened.subtract(x.tag for x in stack[depth:])
                del stack[depth:]
                return
            if not within(stack[depth].tag):
                return

    while found := _TOKEN.search(page, at):
        if found.start() > at:
            stack[-1].children.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, at = found[2].lower(), tags.end(found.end())
        if found[1]:
            close({tag}, lambda name, inline=tag in INLINE: not inline or name in INLINE)
            continue
        if tag not in INLINE and tag not in VOID:
            close(ENDED_BY.get(tag, {"p"}), lambda name: name in INLINE or name == "p")
        attributes = page[found.end() : at].removesuffix(">")
        node = Node(tag, _is_furniture(tag, attributes))
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/") and len(stack) < MAX_DEPTH:
            stack.append(node)
            opened[tag] += 1
    if at < len(page):
        stack[-1].children.append(page[at:])
    _keep_frames(root)
    return root


def _inner(node: Node) -> list[Node]:
    return [x for x in node.children if isinstance(x, Node)]


def _keep_frames(root: Node) -> None:
    """Take back the skipping of elements that frame the page instead of adding to it.

    These are a form around most of the page's text, and, if the page marks
    its article only within elements with a furniture name, those elements.
    Where nothing else is left, an element is not furniture for its name alone.
    """
    nodes, parent = [root], {}
    for node in nodes:
        if node.tag not in SKIPPED or node.tag == "form":
            parent.update((id(x), node) for x in _inner(node))
            nodes.extend(_inner(node))
    chars: dict[int, int] = {}
    for node in reversed(nodes):
        own = 0 if node.tag in SKIPPED and node.tag != "form" else sum(len(x.strip()) for x in node.children if isinstance(x, str))
        chars[id(node)] = own + sum(chars.get(id(x), 0) for x in _inner(node))
    for node in nodes:
        if node.tag == "form" and 2 * chars[id(node)] > chars[id(root)]:
            node.skipped = False
    marked = [node for node in nodes if node.tag in ("article", "main")]
    around = []
    for node in marked:
        path = []
        while node is not root:
            node = parent[id(node)]
            path.append(node)
        around.append(path)
    if marked and all(any(x.skipped for x in path) for path in around):
        for node in around[0]:
            node.skipped = node.skipped and node.tag in SKIPPED
    while not _has_text(root):
        named = next((x for x in _outermost_skipped(root) if x.tag not in SKIPPED and chars[id(x)]), None)
        if named is None:
            return
        named.skipped = False


def _has_text(root: Node) -> bool:
    return any(isinstance(x, str) and x.strip() for node in _in_order(root) for x in node.children)


def _outermost_skipped(root: Node) -> Iterator[Node]:
    return (x for node in _in_order(root) for x in _inner(node) if x.skipped)


def _in_order(root: Node) -> list[Node]:
    """All nodes that count, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(x for x in node.children if isinstance(x, Node) and not x.skipped)
    return nodes


def _measure(nodes: list[Node]) -> None:
    """Set every node's sum of its children's composite text densities."""
    for node in reversed(nodes):
        node.chars = sum(len(x.strip()) for x in node.children if isinstance(x, str))
        inner = [x for x in node.children if isinstance(x, Node) and not x.skipped]
        node.chars += sum(x.chars for x in inner)
        node.tags = len(inner) + sum(x.tags for x in inner)
        is_link = node.tag == "a"
        node.link_chars = node.chars if is_link else sum(x.link_chars for x in inner)
        node.link_tags = 1 + node.tags if is_link else sum(x.link_tags for x in inner)
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    density = {}
    for node in nodes:
        chars, links, plain = node.chars, node.link_chars, max(node.chars - node.link_chars, 1)
        base = 1 + math.log(chars / plain * links + share * chars + math.e)  # one more, so that it is over 1 without links
        ratio = chars / max(links, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        density[id(node)] = chars / max(node.tags, 1) * math.log(max(ratio, 1.0), base)
    for node in nodes:
        node.density = density[id(node)]
        node.density_sum = sum(density[id(x)] for x in node.children if isinstance(x, Node) and not x.skipped)


def _belongs(node: Node, threshold: float) -> bool:
    """Whether a part of the page beside the article's core is text of the article."""
    if node.skipped or node.chars <= 2 * node.link_chars:
        return False
    return node.density >= threshold or any(x.tag in PROSE and x.chars > 2 * x.link_chars for x in _in_order(node))


def content_node(root: Node) -> Node:
    """The element that holds the article.

    From the subtree with the largest density sum the way leads up to the
    body.  An article or main element on it is taken whole.  Otherwise the
    smallest element on it is taken beside which nothing belongs to the
    article; so headings, short sections and text between elements stay.
    """
    nodes = _in_order(root)
    _measure(nodes)
    parent = {id(x): node for node in nodes for x in _inner(node)}
    path = [max(nodes, key=lambda node: (node.density_sum, node.chars))]
    while path[-1].tag != "body" and id(path[-1]) in parent:
        path.append(parent[id(path[-1])])
    for node in reversed(path):
        if node.tag in ("article", "main"):
            return node
    threshold, holder = min(node.density for node in path), path[0]
    for inner, node in pairwise(path):
        if any(x.strip() if isinstance(x, str) else x is not inner and _belongs(x, threshold) for x in node.children):
            holder = node
    return holder


def _write(node: Node, out: list[str]) -> None:
    """Text of a subtree in page order; block edges become a blank."""
    todo: list[Node | str] = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            out.append(item)
        elif not item.skipped:
            edge = [] if item.tag in INLINE else [" "]
            todo.extend([*edge, *reversed(item.children), *edge])


def main_text(page: str | None) -> str:
    """The article's text: references decoded, white space collapsed, blocks joined by one blank."""
    if not page:
        return ""
    out: list[str] = []
    _write(content_node(parse(page)), out)
    return " ".join(html.unescape("".join(out)).split())


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, its main text and the text's length; null or empty pages have an empty text."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
