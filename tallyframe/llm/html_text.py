"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr img".split())
# Elements whose text no reader sees as part of the page.
_UNSEEN = frozenset("head script style noscript template svg math canvas iframe object audio video select "
                    "textarea".split())
# Elements that never hold the text of an article.
_SKIPPED = _UNSEEN | frozenset("nav footer aside button input dialog menu".split())
_SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar "
                           "alert".split())
# All that a head can hold; anything else begins the body.
_IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
# Words in class names and ids that mark menus, notices, adverts and comments, unless the
# element turns out to hold the article.
_SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|"
    r"footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|"
    r"related|replies|respond|share|sharing|sidebar|signup|skip|social|sponsor(?:ed)?|subscribe|toolbar|widget)"
    r"(?=$|[\s_-])", re.I)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond)(?=$|[\s_-])", re.I)
# An element with so many links and hardly any other text is a menu.
_MENU_LINKS = 3
# Elements that end an open paragraph.
_ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figcaption figure footer "
                            "form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
# An element of these kinds ends an open one of the same group, up to the container named last.
_ENDS_SIBLING = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
                 "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")),
                 "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",))}


class _Node:
    __slots__ = ("tag", "parent", "parts", "skipped", "names", "doubtful", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, skipped: bool, names: str = "", form: bool = False):
        self.tag, self.parent, self.names = tag, parent, names
        # Forms and elements with a telling name may also be wrapped around the article.
        self.doubtful = not skipped and (form or tag not in ("article", "main") and bool(_SKIPPED_NAMES.search(names)))
        self.skipped = skipped or self.doubtful
        self.parts: list[str | _Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0

    def children(self) -> list[_Node]:
        return [p for p in self.parts if isinstance(p, _Node) and not p.skipped]


class _Tree(HTMLParser):
    """Builds the page's elements, closing those that HTML lets authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = _Node("body", None, False)

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open.tag == "head" and tag not in _IN_HEAD and tag not in ("html", "head"):
            self._end(("head",), ())
        if tag in ("html", "body"):
            return
        if tag in _ENDS_PARAGRAPH:
            self._end(("p",), ("table", "td", "th", "button", "article", "section", "div", "li"))
        elif tag in _ENDS_SIBLING:
            self._end(*_ENDS_SIBLING[tag])
        names = " ".join(value for name, value in attrs if value and name in ("class", "id"))
        form = tag == "form" or any(name == "role" and value and value.lower() == "form" for name, value in attrs)
        node = _Node(tag, self.open, _is_skipped(tag, attrs, self.open), names, form)
        self.open.parts.append(node)
        if tag not in _VOID:
            self.open = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._end((tag,), () if tag not in _INLINE else tuple(_ENDS_PARAGRAPH))

    def handle_data(self, data):
        if self.open.tag == "head" and not data.isspace():
            self._end(("head",), ())
        self.open.parts.append(data)

    def _end(self, tags, limits):
        """Close the innermost open element of ``tags``, unless one of ``limits`` is between."""
        node = self.open
        while node.parent is not None and node.tag not in limits:
            if node.tag in tags:
                self.open = node.parent
                return
            node = node.parent


def _is_skipped(tag: str, attrs: list[tuple[str, str | None]], parent: _Node) -> bool:
    if tag in _SKIPPED:
        return True
    if tag == "header":  # a page's header; that of an article holds its title
        while parent is not None and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if value and (name == "role" and value.lower() in _SKIPPED_ROLES
                      or name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
    return False


def main_text(html: str) -> str:
    """The article of a page without its menus, notices, adverts, forms and comments.

    Every element gets a density: its characters per tag, lowered where much of
    the text is links. The element whose children's densities sum to the most is
    the core of the text. The lowest density on the path from the core up to the body is
    the threshold, and what stands beside the path belongs to the text if it is at
    least that dense. ``article`` and ``main`` elements are hints only: short parts of the one
    that holds the core stay without being dense, and what stands outside it must be, or
    hold, another such element. Lists that are mostly links go wherever they stand.
    """
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _keep_wrappers(tree.root)
    order = [tree.root]
    for node in order:
        order.extend(node.children())
    _count(order)
    _rate(order, tree.root)
    core = max(order, key=lambda n: n.total)  # the outermost of equals
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    marked = [i for i, n in enumerate(path) if n.tag in ("article", "main")]
    holder = marked[-1] if marked else -1
    for place, (node, above) in enumerate(zip(path, path[1:])):
        for beside in above.children():
            if beside is node or place < holder or beside.tag in _INLINE and holder < 0:
                continue
            beside.skipped = (beside.density if holder < 0 else _densest_article(beside)) < threshold
        if place >= holder >= 0:  # text that stands around the article without an element of its own
            above.parts = [p for p in above.parts if isinstance(p, _Node)]
    for node in order:
        if node.tag not in _INLINE and node.link_tags >= _MENU_LINKS and 5 * node.link_chars > 4 * node.chars:
            node.skipped = True
    return " ".join(_blocks(tree.root))


def _densest_article(top: _Node) -> float:
    """Density of the densest ``article`` or ``main`` element in an element, itself included."""
    found, todo = -1.0, [top]
    while todo:
        node = todo.pop()
        if node.tag in ("article", "main"):
            found = max(found, node.density)
        todo += node.children()
    return found


def _keep_wrappers(root: _Node) -> None:
    """Take back the skipping of doubtful elements that hold the article.

    These are the ones around the longest ``article`` or ``main`` element, and those with
    more than half of the page's text. Comments can be longer than their article, so
    beside such an element their length says nothing.
    """
    order = [root]
    for node in order:
        order.extend(p for p in node.parts if isinstance(p, _Node) and p.tag not in _UNSEEN)
    if not any(n.doubtful for n in order):
        return
    for node in reversed(order):
        node.chars += sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str) and not p.isspace())
        if node.parent is not None:
            node.parent.chars += node.chars
    hidden = set()  # below an element that is skipped for certain
    for node in order:
        if node.parent in hidden or node.skipped and not node.doubtful:
            hidden.add(node)
    articles = [n for n in order if n.tag in ("article", "main") and n.chars and n not in hidden
                and not _COMMENTS.search(n.names)]
    around = max(articles, key=lambda n: n.chars, default=None)
    while around is not None:
        if around.doubtful:
            around.skipped = False
        around = around.parent
    for node in order:
        if node.doubtful and 2 * node.chars > root.chars and not (articles and _COMMENTS.search(node.names)):
            node.skipped = False


def _count(order: list[_Node]) -> None:
    """Characters and tags of each element, all and inside links."""
    for node in reversed(order):
        children = node.children()
        own = sum(len(p) - p.count(" ") for p in node.parts if isinstance(p, str) and not p.isspace())
        node.chars = own + sum(c.chars for c in children)
        node.tags = sum(c.tags + 1 for c in children)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)


def _rate(order: list[_Node], body: _Node) -> None:
    """Composite text density of each element, and the sum over its children."""
    in_links = body.link_chars / max(1, body.chars)
    for node in reversed(order):
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            links, link_tags, tags = max(1, node.link_chars), max(1, node.link_tags), max(1, node.tags)
            ratio = node.chars / links * tags / link_tags
            base = 1 + math.log(node.chars / plain * node.link_chars + in_links * node.chars + math.e)
            node.density = node.chars / tags * max(0.0, math.log(ratio, base))
        own = any(isinstance(p, str) and not p.isspace() for p in node.parts)
        node.total = sum(c.density for c in node.children()) + (node.density if own else 0.0)


def _blocks(top: _Node) -> list[str]:
    """Texts of the blocks below an element in page order, white space made single."""
    blocks, text, todo = [], [], [top]

    def finish() -> None:
        if words := "".join(text).split():
            blocks.append(" ".join(words))
        text.clear()

    while todo:
        part = todo.pop()
        if part is None:
            finish()
        elif isinstance(part, str):
            text.append(part)
        elif not part.skipped or part is top:
            if part.tag in _INLINE:
                todo.extend(reversed(part.parts))
            else:
                finish()
                todo.append(None)
                todo.extend(reversed(part.parts))
    finish()
    return blocks


def extracted(html: Column) -> Column:
    """Main text of each page in a column of whole html texts; empty for null or if there is none."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py() or "") for p in pages], pa.string()), "string")(html)
