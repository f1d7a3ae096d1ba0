"""Main text of web pages by tree scoring.

The page is read into a tree that mends open tags as browsers do.  Each
paragraph passes points to the containers around it: one for being there, one
for each comma, and up to three for its length, all of them to its parent,
half to the next container and less further up.  A container's points are
discounted by its link density, the share of its text that is link text.  The
best container is kept with its siblings that are not mostly links; if it is
in an article or main element, that is kept instead.  Menus, forms, adverts
and the like are cut out before, by element or by the words of their class
and id, unless the main text is in them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aerolake.llm.text import add_columns
from aerolake.sources.tables import read_table

#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav",
         "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that never hold main text.
APART = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "fieldset"}
#: Elements that say they hold main text: they take points in full from any depth.
MAIN = {"article", "main"}
#: Elements that end the open element on the left when they begin.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: An open element of these kinds is not ended from inside by the rule above.
SCOPE = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "blockquote"}

#: Words of class, id and role that mark what is not main text.
_APART = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertorial|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|"
    r"overlay|newsletter|subscribe|subscription|signup|login|paywall|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|side-bar|"
    r"widgets?|related|recommended|recirc|popular|trending|share|sharing|social|comments?|comment-list|disqus|replies|reply|respond|reactions|"
    r"masthead|site-header|page-header|header|footer|complementary|contentinfo|search|toolbar|tags|hidden|skip-link)(?=$|[\s_-])", re.IGNORECASE)
#: Of these, words that mark answers of readers, which can be articles themselves.
_ANSWERS = re.compile(r"(?:^|[\s_-])(?:comments?|comment-list|disqus|replies|reply|respond|reactions)(?=$|[\s_-])", re.IGNORECASE)
_START = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
#: Characters of a tag in which quotes are heeded; in a longer one, the first ">" ends it.
LONGEST_TAG = 8192
#: Containers up to this far above a paragraph take points from it.
REACH = 64
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_ENDS_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name in RAW}


class Node:
    __slots__ = ("name", "parent", "children", "apart", "names", "points", "chars", "link_chars", "commas", "depth", "block", "scope", "in_main")

    def __init__(self, name: str, parent: Node | None, apart: bool = False):
        self.name, self.parent, self.apart = name, parent, apart
        self.names = ""
        self.children: list[Node | str] = []
        self.points, self.chars, self.link_chars, self.commas = 0.0, 0, 0, 0
        # The depth of this element, and of the nearest one around it, itself included, that is a block or ends the search for open elements.
        self.depth = parent.depth + 1 if parent else 0
        self.block = self.depth if name in BLOCK or not parent else parent.block
        self.scope = self.depth if name in SCOPE or not parent else parent.scope
        self.in_main = name in MAIN or parent is not None and parent.in_main


def _marked(name: str, attributes: str) -> tuple[bool, str]:
    """Whether an element says that it isn't main text, and its names if only they say so."""
    if name in APART:
        return True, ""
    if not attributes or name in ("html", "body"):
        return False, ""
    names = []
    for kind, *values in _NAMES.findall(attributes):
        value = "".join(values)
        if kind.lower() == "hidden" or kind.lower() == "aria-hidden" and value.lower() == "true":
            return True, ""
        if kind.lower() in ("class", "id", "role") and _APART.search(value):
            names.append(value)
    return bool(names), " ".join(names)


def _keep_main(root: Node) -> None:
    """Take back the marks that elements have by their names only, where the
    main text is in them: an article or main, or most of the paragraph text.
    Inside an article only the latter counts, as articles there are answers
    or links to others."""
    nodes, stack = [], [(root, False, None, 0, False)]
    clear = 0
    while stack:
        node, in_p, article, mains, marked = stack.pop()
        nodes.append((node, in_p := node.name == "p" or in_p and node.name not in BLOCK, article, mains))
        marked = marked or bool(_ANSWERS.search(node.names))
        if node.name in MAIN and not marked:
            mains, clear = mains + 1, clear + 1
        below = node if node.name == "article" else article
        stack.extend((c, in_p, below, mains, marked) for c in node.children if isinstance(c, Node) and (c.names or not c.apart))
    if not any(node.names for node, *_ in nodes):
        return
    read: dict[Node, int] = {}
    holds: set[Node] = set()
    for node, in_p, *_ in reversed(nodes):
        read[node] = read.get(node, 0) + (sum(len(c.strip()) for c in node.children if isinstance(c, str)) if in_p else 0)
        if node.name in MAIN:
            holds.add(node)
        if node.parent is not None:
            read[node.parent] = read.get(node.parent, 0) + read[node]
            if node in holds:
                holds.add(node.parent)
    for node, _, article, mains in nodes:
        if node.names:
            elsewhere = clear > mains
            most = 2 * read[node] > read[article or root]
            if article is not None:
                node.apart = not most
            elif node in holds:
                node.apart = elsewhere and bool(_ANSWERS.search(node.names))
            else:
                node.apart = elsewhere or not most


def _next_tag(page: str, at: int) -> tuple[int, int, re.Match | None]:
    """Start and end of the next tag or comment, and its parts if it is a tag;
    the end of the page if there is none."""
    found = _START.search(page, at)
    if not found:
        return len(page), len(page), None
    start = found.start()
    if found[0] == "<!--":
        end = page.find("-->", start + 4)
        return start, end + 3 if end >= 0 else len(page), None
    if found[0] in ("<!", "<?"):
        return start, page.find(">", start) + 1, None
    tag = _TAG.match(page, start, start + LONGEST_TAG) or _LOOSE_TAG.match(page, start)
    return start, tag.end() if tag else len(page), tag


def parse(page: str) -> Node:
    """The tree of a page.  Open tags end where browsers end them; end tags
    that match nothing are ignored.  Takes time in proportion to the page."""
    root = node = Node("html", None)
    # Open elements by name, the innermost last.
    opened: dict[str, list[Node]] = defaultdict(list)
    at, seen_body, last = 0, False, page.rfind(">") + 1

    def leave(upto: Node) -> Node:
        """Close all elements from the current one to ``upto``."""
        inner = node
        while inner is not upto.parent:
            opened[inner.name].pop()
            inner = inner.parent
        return inner

    while at < len(page):
        # Behind the last ">" there is no whole tag, but there may be an open comment.
        start, end, tag = _next_tag(page, at) if at < last else (len(page), len(page), None)
        if start >= last:
            start, end, tag = page.find("<!--", at), len(page), None
            start = start if start >= 0 else len(page)
        if start > at:
            node.children.append(html.unescape(page[at:start]))
        at = end
        if not tag:
            continue
        closing, name, attributes = tag.groups()
        name = name.lower()
        if closing:
            # Inline elements are not closed from inside another block.
            if opened[name] and (name in BLOCK or opened[name][-1].depth > node.block):
                node = leave(opened[name][-1])
            continue
        if name in RAW:
            ends = _ENDS_RAW[name].search(page, at, last)
            at = ends.end() if ends else len(page)
            continue
        if name in VOID:
            node.children.append(" " if name not in BLOCK else Node(name, node))
            continue
        if name in BLOCK:
            ended = [opened[kind][place] for kind in ("p", *ENDS.get(name, ()))
                     if (place := bisect_right(opened[kind], node.scope, key=lambda n: n.depth)) < len(opened[kind])]
            if ended:
                node = leave(min(ended, key=lambda n: n.depth))
        if name == "html" or name == "body" and seen_body:
            continue
        seen_body = seen_body or name == "body" and node is root
        apart, names = _marked(name, attributes)
        child = Node(name, node, apart)
        if name == "header" and not node.in_main:
            child.apart = True
        else:
            child.names = names
        node.children.append(child)
        opened[name].append(child)
        node = child
    _keep_main(root)
    return root


def _walk(root: Node) -> Iterator[Node]:
    """Nodes that are not marked as apart, each before those inside it."""
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.apart)


def _blocks(root: Node) -> list[str]:
    """Texts of the blocks below ``root`` in page order, white space made single."""
    blocks: list[str] = []
    run: list[str] = []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    stack: list[Node | str | None] = [root]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            run.append(item)
        elif not item.apart:
            if item.name in BLOCK:
                end()
                stack.append(None)
            stack.extend(reversed(item.children))
    end()
    return blocks


def _score(root: Node) -> list[Node]:
    """Give all nodes their text lengths and points; returns them in page order."""
    nodes = list(_walk(root))
    for node in reversed(nodes):
        own = [c for c in node.children if isinstance(c, str)]
        node.chars += sum(len(t.strip()) for t in own)
        node.commas += sum(t.count(",") for t in own)
        if node.name == "a":
            node.link_chars = node.chars
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.commas += node.commas
            node.parent.link_chars += node.link_chars
    given: dict[Node, float] = defaultdict(float)
    read: set[Node] = set()
    for node in nodes:
        paragraph = node.name in ("p", "pre")
        if node.parent in read:
            read.add(node)
        loose = node.name in BLOCK and any(isinstance(c, str) and c.strip() for c in node.children)
        if not node.chars or not paragraph and node.name not in ("td", "blockquote") and not loose:
            continue
        if not paragraph:
            text = " ".join(c for c in node.children if isinstance(c, str))
            length, commas = len(text), text.count(",")
        elif node in read:
            # Inside another paragraph, texts are not read once more.
            length, commas = node.chars, node.commas
        else:
            length, commas = len(" ".join(_blocks(node))), node.commas
            read.add(node)
        points = (1 + commas + min(length / 100, 3)) * (1 - node.link_chars / node.chars)
        above, depth = node.parent if node.name == "p" or not loose else node, 0
        if above is not None:
            given[above] += points
        while above is not None and depth < REACH:
            if above.name not in MAIN:
                above.points += points if depth == 0 else points / 2 if depth == 1 else points / (3 * depth)
            above, depth = above.parent, depth + 1
    for node in reversed(nodes):
        if node.name in MAIN:
            node.points = given[node]
        if node.parent is not None:
            given[node.parent] += given[node]
    return nodes


def _density(node: Node) -> float:
    return node.link_chars / node.chars if node.chars else 0.0


def main_text(page: str) -> str:
    """Blocks of the main text of a page, one a line; empty if it has none."""
    root = parse(page)
    nodes = [n for n in _score(root) if n.name in BLOCK]
    best = max(nodes, key=lambda n: n.points * (1 - _density(n)), default=root)
    if not best.points or best.parent is None:
        return "\n".join(_blocks(root))
    above: Node | None = best
    while above is not None:
        if above.name in MAIN:
            return "\n".join(_blocks(above))
        above = above.parent
    kept = Node("div", None)
    kept.children = [c for c in best.parent.children if c is best or isinstance(c, str) or _density(c) <= 0.5]
    return "\n".join(_blocks(kept))


MAIN_TEXT = StructType([StructField("text", StringType(), False), StructField("n_chars", LongType(), False)])


def extract_pages(pages: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``pages`` (column html, any others) with the main ``text`` and its
    length ``n_chars`` in characters, one row for each row.

    A null or empty page, or one without text, has an empty text.  Columns
    named text or n_chars are replaced; ``drop`` names columns to leave out.
    """

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        texts = [main_text(page or "") for page in part.column("html").to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, MAIN_TEXT, make, drop, column="html")


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), drop=("html",))
