"""Reading result and review blocks out of stored web pages.

A small tree builder on the standard library's ``html.parser``: it copes with
void and unclosed tags, decodes entities, keeps script text out of the element
tree, and renders ``<br>`` as a line break.  Spark runs it once per stored
page inside ``mapInPandas`` (``ratewise.operators.crawl``); the page walk
itself, the choice of attempts and every join stay in the DataFrame plan.
"""

from __future__ import annotations

from html.parser import HTMLParser

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(("script", "style"))


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def iter(self):
        """This element and its descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(
                c for c in reversed(node.children) if isinstance(c, Element)
            )

    def descendants(self):
        it = self.iter()
        next(it)
        return it

    def text(self) -> str:
        """Text of the element and its descendants; ``<br>`` is a newline."""
        parts: list[str] = []
        stack: list = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag == "br":
                parts.append("\n")
            elif node.tag not in _RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in _VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        # Close the nearest open element of this tag, and any left open inside
        # it; an end tag with no open element is ignored.
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first(elements, tag: str, attr: str | None = None, value: str | None = None):
    for el in elements:
        if el.tag == tag and (attr is None or el.attrs.get(attr) == value):
            return el
    return None


def _first_inner_span(scope: Element, tag: str, attr: str, value: str):
    """First ``span`` inside the first ``tag[attr=value]`` that has one."""
    for el in scope.descendants():
        if el.tag == tag and el.attrs.get(attr) == value:
            span = _first(el.descendants(), "span")
            if span is not None:
                return span
    return None


def listing_blocks(html: str | None):
    """Result blocks of a listing page.

    Returns the number of ``div`` elements with a ``data-asin`` attribute
    (empty ids included, as they make the attempt usable) and, for each one
    with a non-empty id in document order, ``(asin, price_text)``.  The price
    is the first ``span`` inside the first ``span`` whose class is exactly
    ``a-price``, with every ``$`` removed; NULL when there is none.
    """
    if not html:
        return 0, []
    root = parse(html)
    n_blocks = 0
    products = []
    for el in root.iter():
        if el.tag != "div" or "data-asin" not in el.attrs:
            continue
        n_blocks += 1
        asin = el.attrs["data-asin"]
        if asin == "":
            continue
        price = _first_inner_span(el, "span", "class", "a-price")
        price_text = None if price is None else price.text().replace("$", "").strip()
        products.append((asin, price_text))
    return n_blocks, products


def review_blocks(html: str | None):
    """Review blocks of a review page, each with its candidate texts.

    Returns the number of ``div[data-hook=review]`` elements and, per block in
    document order, ``(title_a, title_span, rating_i, rating_cmps,
    body_spans)`` where ``body_spans`` lists ``(has_class, text)`` of every
    span inside ``span[data-hook=review-body]``.  Absent elements are None.
    """
    if not html:
        return 0, []
    root = parse(html)
    blocks = []
    for el in root.iter():
        if el.tag != "div" or el.attrs.get("data-hook") != "review":
            continue
        inner = list(el.descendants())
        title_a = _first(inner, "a", "data-hook", "review-title")
        title_span = _first_inner_span(el, "span", "data-hook", "review-title")
        rating_i = _first_inner_span(el, "i", "data-hook", "review-star-rating")
        rating_cmps = _first_inner_span(el, "i", "data-hook", "cmps-review-star-rating")
        seen = set()
        spans = []
        for body in inner:
            if body.tag == "span" and body.attrs.get("data-hook") == "review-body":
                for span in body.descendants():
                    if span.tag == "span" and id(span) not in seen:
                        seen.add(id(span))
                        spans.append((span, "class" in span.attrs))
        order = {id(e): i for i, e in enumerate(inner)}
        spans.sort(key=lambda s: order[id(s[0])])
        blocks.append(
            (
                None if title_a is None else title_a.text(),
                None if title_span is None else title_span.text(),
                None if rating_i is None else rating_i.text(),
                None if rating_cmps is None else rating_cmps.text(),
                [(has_class, span.text()) for span, has_class in spans],
            )
        )
    return len(blocks), blocks
