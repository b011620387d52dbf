"""Main text of web pages by composite text density.

Every node of a page's tree gets its characters per tag, lowered by the share of
characters and tags that belong to links. The node whose children have the
largest sum of densities holds the article. Its ancestors below the body take
its place while they are at least as dense as the body, so that an article in
several sections stays whole. Where its parts lie directly in the body, all of
them and what stands between them are taken.

Parts that are marked as something else (menus, adverts, forms, comments and so
on) are cut from the tree before, as are lists that consist of links.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.llm.common import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = frozenset("head title script style noscript template nav footer aside form button select textarea input "
                       "iframe object embed svg canvas audio video dialog menu".split())
# Elements that a new element of the same group ends, and the elements beyond which they stay open.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
            "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, {"html"})}
# Class names, ids and roles of parts that aren't the article, alone or with the name of a kind of box after them.
OTHER_PART = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"cookies?|consent|gdpr|notice|pop-?up|modal|newsletter|subscribe|share|sharing|social|related|recommended|"
    r"comments?|disqus|respond|reply|replies|search|login|complementary|contentinfo)"
    r"(?:[-_](?:areas?|articles?|banner|bars?|blocks?|bottom|box|buttons?|container|content|count|footer|form|header|icons?|inner|"
    r"items?|left|links?|lists?|main|menu|message|modal|nav|notice|outer|overlay|panel|popup|posts?|right|section|slot|stories|text|"
    r"title|top|unit|widget|wrap|wrapper|\d+))*(?=\s|$)", re.I)
# Class names of elements that hold an article with its header.
POST = re.compile(r"(?:^|\s)(?:h?entry|post|story|article)(?:[-_](?:body|container|content|full|text|wrapper|\d+))?(?=\s|$)", re.I)
PAGE_HEADER = re.compile(r"(?:^|\s)(?:header|masthead|site-header|page-header|banner)(?=\s|$)", re.I)


# Elements that hold text of an article, and those that may hold anything.
TEXT = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
CONTAINERS = frozenset("div section header center table ul ol dl li".split())

# A comment up to its end; one that never ends takes the rest of the page.
COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.S)


class Node:
    __slots__ = ("chars", "children", "density", "dropped", "link_chars", "link_tags", "parent", "post", "tag", "tags", "total")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.post = parent is not None and parent.post  # within an article
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class Tree(HTMLParser):
    """Builds the node list in page order; tolerates unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("#root", None)
        self.nodes = [self.root]

    def _end(self, names: set[str], beyond: set[str]) -> None:
        """Close the outermost open element of ``names`` that lies within the nearest of ``beyond``."""
        at, found = self.open, None
        while at.parent is not None and at.tag not in beyond:
            found = at if at.tag in names else found
            at = at.parent
        if found is not None:
            self.open = found.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SIBLINGS:
            self._end(*SIBLINGS[tag])
        if tag not in INLINE:
            self._end({"p"}, {"table", "button", "object"})
        marks = {k: v or "" for k, v in attrs}
        names = " ".join(marks.get(k, "") for k in ("class", "id", "role"))
        dropped = tag in NEVER_TEXT or "hidden" in marks
        if tag not in ("html", "body", "main", "article"):
            # The id of a heading is a link target made of its words.
            dropped |= tag not in TEXT and bool(OTHER_PART.search(names))
            if (tag == "header" or PAGE_HEADER.search(names)) and not self.open.post:
                dropped = True
        node = Node(tag, self.open, dropped)
        node.post |= tag in ("article", "main") or bool(POST.search(marks.get("class", "")))
        self.open.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        at = self.open
        while at.parent is not None and at.tag != tag:
            if tag in INLINE and at.tag not in INLINE:
                return  # a stray inline end doesn't close the block around it
            at = at.parent
        if at.parent is not None:
            self.open = at.parent

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where the comment at ``i`` ends; called outside scripts, styles and attribute values only."""
        if self.open.tag in ("title", "textarea"):  # these hold plain text
            return i + 4
        return COMMENT.match(self.rawdata, i).end()

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def _log_base(x: float, base: float) -> float:
    return math.log(max(x, 1.0)) / math.log(max(base, 1.0001))


def _measure(nodes: list[Node], root: Node) -> None:
    """Characters, tags and densities, children before parents."""
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                size = len("".join(child.split()))
                node.chars += size
            elif not child.dropped:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
        if node.tag in ("ul", "ol", "div", "table", "section") and node.link_tags >= 3 \
                and node.link_chars > 0.8 * node.chars:
            node.dropped = True  # a menu
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        chars, tags = node.chars, max(node.tags, 1)
        links, plain = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
        base = math.log(chars / plain * node.link_chars + share * chars + math.e)
        node.density = chars / tags * _log_base(chars / links * tags / max(node.link_tags, 1), max(base, 1.0001) + 1)
    for node in nodes:
        node.total = sum(len("".join(c.split())) if isinstance(c, str) else 0.0 if c.dropped else c.density
                         for c in node.children)


def _blocks(top: Node) -> list[str]:
    """Texts of the blocks below a node in page order, white space made single."""
    blocks, held = [], []

    def close() -> None:
        if text := " ".join("".join(held).split()):
            blocks.append(text)
        held.clear()

    stack: list[Node | str | None] = [top]
    while stack:
        at = stack.pop()
        if at is None:
            close()
        elif isinstance(at, str):
            held.append(at)
        elif at.tag == "br":
            held.append(" ")
        elif not at.dropped:
            if at.tag not in INLINE:
                close()
                stack.append(None)
            stack.extend(reversed(at.children))
    close()
    return blocks


def _has_text(top: Node) -> bool:
    """Whether a node is or holds a heading or paragraph with characters."""
    stack = [top]
    while stack:
        at = stack.pop()
        if not at.dropped:
            if at.tag in TEXT and at.chars:
                return True
            stack.extend(c for c in at.children if not isinstance(c, str))
    return False


def _in_body(body: Node, best: Node) -> Node:
    """The body without what stands before the first and after the last part of the article.

    Parts are ``best``, bare text and elements that aren't mostly links; containers
    count if they are as dense as the body or hold headings or paragraphs.
    """
    def is_part(child: Node | str) -> bool:
        if isinstance(child, str):
            return bool(child.strip())
        if child is best:
            return True
        if child.dropped or not child.chars or 2 * child.link_chars > child.chars:
            return False
        return child.tag not in CONTAINERS or child.density >= body.density or _has_text(child)

    parts = [i for i, child in enumerate(body.children) if is_part(child)]
    whole = Node(body.tag, None)
    whole.children = body.children[parts[0]:parts[-1] + 1]
    return whole


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by an empty line; empty if there is none."""
    tree = Tree()
    tree.feed(html)
    tree.close()
    body = next((n for n in tree.nodes if n.tag == "body"), tree.root)
    _measure(tree.nodes, body)
    kept, best = {id(body)}, body
    for node in tree.nodes:  # parents come first
        if node.parent is not None and id(node.parent) in kept and not node.dropped:
            kept.add(id(node))
            if node.tag not in INLINE and node.total > best.total:
                best = node
    while best is not body and best.parent is not body and best.parent.density >= body.density:
        best = best.parent
    return "\n\n".join(_blocks(_in_body(body, best) if best.parent is body else best))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main ``text`` of its ``html``; a null page gives an empty text.

    A column ``text`` that ``pages`` has already is replaced.
    """
    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "") for h in html], pa.string())

    return pages.withColumn("text", extract(F.col("html")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page, with its length in characters."""
    pages = extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
