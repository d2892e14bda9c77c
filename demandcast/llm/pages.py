"""Main text of web pages by composite text density.

Every node of a page's element tree gets a density: its characters per tag, scaled
down as links take up more of them. The subtree whose children have the largest sum
of densities holds the article. The least density on the path from it up to the body
is the threshold that other parts must reach to count as content.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.common import read_table

#: As browsers read it, a quote in a tag has a meaning only right after an equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>|<[/a-zA-Z][^>]*\Z",
                   re.S)
ATTRIBUTES = re.compile(r"(?:\b(?:class|id|role)\s*=\s*)(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements that never hold article text.
OUTSIDE = RAW | frozenset("head nav header footer aside button select dialog menu".split())
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Whole names in class, id or role that mark what mostly surrounds an article. ``has-sidebar`` or ``comments-open`` don't.
ROLES = re.compile(r"(?<!\S)(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|cookie|social)[_-])?"
                   r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav\w*|"
                   r"newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|"
                   r"toolbar|widget)(?:[_-](?:area|banner|bar|box|buttons|form|links|list|menu|notice|posts|section))?(?!\S)",
                   re.I)
#: How much the text within such an element counts where it is too long to be left out.
DOUBT = 0.25
#: Start tags that end an open element of the same kind.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
BLOCK_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                                 "main nav ol p pre section table ul".split())


class Node:
    """An element with its counts: characters, tags, and the same within links."""

    __slots__ = ("name", "parent", "parts", "skip", "marked", "trust", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Node | None, skip: bool = False, marked: bool = False):
        self.name, self.parent, self.skip, self.marked = name, parent, skip, marked
        self.trust = min(parent.trust if parent else 1.0, DOUBT if marked and name != "form" else 1.0)
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def parse(page: str) -> Node:
    """The element tree of a page, with the usual repairs for missing end tags."""
    root = here = Node("body", None)
    at, raw = 0, None
    for match in TOKEN.finditer(page):
        if match.start() < at:
            continue
        if match.start() > at:
            here.parts.append(page[at:match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if match[1]:
            node = here
            while node.parent and node.name != name:
                node = node.parent
            if node.parent:
                here = node.parent
            continue
        if name in RAW:
            raw = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = raw.end() if raw else len(page)
            continue
        if name in CLOSED_BY_NEXT or name in BLOCK_ENDS_PARAGRAPH:
            node = here
            while node.parent and (node.name in INLINE or node.name == "p" and name in BLOCK_ENDS_PARAGRAPH
                                   or node.name == name and name in CLOSED_BY_NEXT):
                if node.name not in INLINE:
                    here = node.parent
                node = node.parent
        roles = " ".join(v.strip("\"'") for v in ATTRIBUTES.findall(match[3])) if "=" in match[3] else ""
        child = Node(name, here, name in OUTSIDE, name == "form" or bool(roles and ROLES.search(roles)))
        here.parts.append(child)
        if name not in VOID and not match[3].rstrip().endswith("/"):
            here = child
    if at < len(page):
        here.parts.append(page[at:])
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes, parents before children."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack.extend(part for part in reversed(node.parts) if isinstance(part, Node))
    return found


def _marked_below(node: Node) -> list[Node]:
    """The nearest marked elements within a node."""
    found, stack = [], [node]
    while stack:
        for part in stack.pop().parts:
            if isinstance(part, Node) and not part.skip:
                (found if part.marked else stack).append(part)
    return found


def skip_surroundings(root: Node) -> None:
    """Skip marked elements and forms that hold less unlinked text than there is outside of all such elements.

    One that holds more may be a container of the article itself; what is marked within it is judged in turn.
    Where a page has an article or main element, only what surrounds it or stands in it can be such a container.
    """
    marked = _marked_below(root)
    if not marked:
        return
    nodes = _in_order(root)
    told: set[int] = set()  # article and main elements with all that surrounds them and stands in them
    for node in nodes:
        if node.name in ("article", "main"):
            above: Node | None = node
            while above and id(above) not in told:
                told.add(id(above))
                above = above.parent
    within: set[int] = set()
    for node in nodes:
        if node.name in ("article", "main") or id(node.parent) in within:
            within.add(id(node))
    told |= within
    for node in reversed(nodes):
        node.chars = 0 if node.skip or node.name == "a" else sum(
            part.chars if isinstance(part, Node) else len("".join(part.split())) for part in node.parts)
    rest = root.chars - sum(node.chars for node in marked)
    while marked:
        for node in marked:
            node.skip = not node.chars or node.chars < rest or bool(told) and id(node) not in told
        kept = [node for node in marked if not node.skip]
        marked = [inner for node in kept for inner in _marked_below(node)]
        rest += sum(node.chars for node in kept) - sum(node.chars for node in marked)


def weigh(root: Node) -> list[Node]:
    """Set every node's density and the sum over its children, and return the nodes."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        own = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        children = [part for part in node.parts if isinstance(part, Node) and not part.skip]
        node.chars = own + sum(c.chars for c in children)
        node.tags = sum(c.tags + 1 for c in children)
        node.link_chars = node.chars if node.name == "a" else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags + (c.name == "a") for c in children)
    body = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        if node.chars and not node.skip:
            plain, linked = max(1, node.chars - node.link_chars), max(1, node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + body * node.chars + math.e)
            ratio = node.chars / linked * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.trust * node.chars / max(1, node.tags) * max(0.0, math.log(max(1.0, ratio)) / base)
        node.total = sum(c.density for c in node.parts if isinstance(c, Node))
    return nodes


def main_text(page: str) -> str:
    """The article of a page: one line for each block of text."""
    root = parse(page)
    skip_surroundings(root)
    nodes = weigh(root)
    hidden: set[int] = set()
    for node in nodes:
        if node.skip or node.parent is not None and id(node.parent) in hidden:
            hidden.add(id(node))
    seen = [node for node in nodes if id(node) not in hidden and node.chars]
    if not seen:
        return ""
    best = max(seen, key=lambda n: n.total or n.density / 2)
    threshold, node = best.density, best
    while node:  # the body bounds what counts as text at all
        threshold, node = min(threshold, node.density), node.parent
    while best.parent and best.name in INLINE | {"p", "li", "td", "tr"}:
        best = best.parent
    blocks: list[str] = []
    line: list[str] = []

    def end() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append(text)
        line.clear()

    chosen = {id(best)}
    node = best
    while node.parent:  # siblings of the article on the path to the body count if they are dense enough
        for part in node.parent.parts:
            if (isinstance(part, Node) and part.trust >= best.trust and part.density >= max(threshold, 1.0)
                    and part.link_chars * 3 < part.chars):
                chosen.add(id(part))
        node = node.parent
    stack: list[tuple[Node | str | None, bool]] = [(root, False)]
    while stack:
        part, inside = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            if inside:
                line.append(part)
        elif part.skip:
            end()
        else:
            inside = inside or id(part) in chosen
            if part.name not in INLINE:
                end()
                stack.append((None, inside))
            stack.extend((p, inside) for p in reversed(part.parts))
    end()
    return "\n".join(blocks)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    A null or empty page, or one without an article, has an empty text. Repeated rows
    give repeated rows. Other columns are not read.
    """
    columns = pages.select("page_id", "url", "html")
    types = [f.dataType.simpleString() for f in columns.schema]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    return columns.mapInArrow(extract, f"page_id {types[0]}, url {types[1]}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
