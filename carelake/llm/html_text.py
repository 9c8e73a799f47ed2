"""Main text of web pages by composite text density.

Every node of a page gets the number of characters for each tag below it, lowered
where much of the text is links. The node whose children have the largest sum of
densities marks the article.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.common import schema_with, table

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements that end an open element of the same group.
CLOSES = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}
CLOSES |= dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), ("h1", "h2", "h3", "h4", "h5", "h6", "p"))
CONTAINERS = frozenset("ul ol dl table select div article section body form main aside nav header footer".split())
HEAD = frozenset("base link meta".split())
ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
# Words in a class, id or role that mark what isn't the article.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies discussion disqus "
                        "footer form header login menu modal nav navbar navigation newsletter notice notices pagination popup promo "
                        "promoted related replies reply respond responses share sharing sidebar social sponsor sponsored subscribe "
                        "toolbar widget".split())
# Those of them that never hold the article, however much text is in them.
OTHERS_NAMES = frozenset("ad ads advert adverts advertisement comment comments disqus discussion notice notices promo promoted replies reply "
                         "respond responses share sharing social sponsor sponsored".split())
READER_NAMES = frozenset("comment comments disqus replies reply respond responses".split())
# Words that make a class name tell how a page is laid out or set up, as in has-sidebar or comments-open.
STATE_WORDS = frozenset("closed disabled enabled fixed free has hidden no off on open with without".split())
# A form or a named layout element may be wrapped round the whole page. It stays if all that is outside
# such elements has less than this share of the densest subtree's density sum.
LEAST_OUTSIDE = 0.1
# A block is prose if it is at least this share as long as the page's longest one, and a list of links from this share of links on.
PROSE_SHARE = 0.25
LINK_SHARE = 0.8


@dataclass(eq=False)
class Node:
    name: str
    parent: Node | None = None
    attrs: str = ""
    parts: list = field(default_factory=list)  # texts and nodes in page order
    own: int = 0  # characters outside the nodes below
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    linked: bool = False
    density: float = 0.0
    total: float = 0.0  # densities of the parts


def parse(page: str) -> Node:
    """Tree of a whole page; end tags that may be left out are implied."""
    root = node = Node("html")
    at = 0
    for m in TAG.finditer(page):
        if m.start() > at:
            node.parts.append(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if m["end"]:
            open_ = node
            while open_ and open_.name != name:
                open_ = open_.parent
            if open_ and open_.parent:
                node = open_.parent
            continue
        if node.name == "head" and name not in HEAD:
            node = node.parent
        if name in EMPTY:
            node.parts.append(" " if name == "br" else Node(name, node))
            node.tags += name == "br"
            continue
        if name not in INLINE or name == "a":
            ends = ("a",) if name == "a" else CLOSES.get(name, ("p",))
            open_ = node
            while open_.parent and open_.name not in ends and open_.name not in CONTAINERS:
                open_ = open_.parent
            if open_.parent and open_.name in ends:
                node = open_.parent
        child = Node(name, node, m["attrs"])
        node.parts.append(child)
        node = child
    node.parts.append(page[at:])
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes, each before its children."""
    order, rest = [], [root]
    while rest:
        order.append(node := rest.pop())
        rest += [p for p in reversed(node.parts) if isinstance(p, Node)]
    return order


def _density(chars: int, tags: int, link_chars: int, link_tags: int, scale: float) -> float:
    if not chars:
        return 0.0
    t, lc, lt = max(tags, 1), max(link_chars, 1), max(link_tags, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + scale * chars + math.e)
    return chars / t * max(0.0, math.log(max(chars / lc * t / lt, 1.0)) / math.log(max(base, 1.0 + 1e-9) + 1))


def measure(order: list[Node], apart: set[Node]) -> None:
    """Set the composite density of every node, parents first, and the sum over its parts.

    Text right below a node counts as a part too, so that an article without
    paragraph tags is found. What is inside a link has no density. Nodes in
    ``apart`` are measured like pages of their own.
    """
    root = order[0]
    for node in order:
        own = tags = 0
        for part in node.parts:
            if isinstance(part, str):
                own += len(part.strip())
                tags += part == " "
        node.own = node.chars = own
        node.tags = tags
        node.linked = bool(node.parent and node.parent.linked) or (node.name == "a" and "href" in node.attrs.lower())
        node.link_chars, node.link_tags = (own, int(node.name == "a")) if node.linked else (0, 0)
    for node in reversed(order):
        if up := node.parent:
            if node not in apart:
                up.chars += node.chars
                up.tags += node.tags + 1
                up.link_chars += node.link_chars
                up.link_tags += node.link_tags
            elif node.name not in INLINE:
                up.tags += 1
    scale = root.link_chars / max(root.chars, 1)
    for node in order:
        node.density = node.total = 0.0
        if node.chars and not node.linked:
            node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, scale)
            node.total = _density(node.own, 0, 0, 0, scale)
            if node.parent and node not in apart:
                node.parent.total += node.density


def _names(node: Node) -> set[str]:
    """The words in the class, id and role of an element, without names that tell a state."""
    if "=" not in node.attrs:
        return set()
    names = (set(re.findall("[a-z]+", name)) for a, b, c in NAMED.findall(node.attrs) for name in (a or b or c).lower().split())
    return {word for words in names if STATE_WORDS.isdisjoint(words) for word in words}


def _is_aside(node: Node, in_article: bool) -> bool:
    """Whether the name, class, id or role of an element says that it's beside the article; an article's own header isn't."""
    if node.name in ASIDE or (node.name == "header" and not in_article):
        return True
    if node.name in ("body", "html", "main", "h1"):
        return False
    names = _names(node)
    if node.name == "article":
        return not READER_NAMES.isdisjoint(names)
    return not ASIDE_NAMES.isdisjoint(names - {"header"} if in_article else names)


def _way_up(node: Node | None) -> list[Node]:
    """A node and all that it is in, from the inside out."""
    way = []
    while node:
        way.append(node)
        node = node.parent
    return way


def _heading(order: list[Node], best: Node, asides: set[Node]) -> Node | None:
    """The main heading of the densest subtree: inside it, else the last one before it.

    A heading that is a link or in a side element other than a header is another one's.
    """
    before, past = None, False
    inside, hidden = {best}, set()
    for node in order:
        past |= node is best
        if node.parent in inside:
            inside.add(node)
        if node.parent in hidden or (node in asides and "header" not in f"{node.name} {node.attrs}".lower()):
            hidden.add(node)
        if node.name == "h1" and node.density:
            if node in inside:
                return node
            if not past and node not in hidden:
                before = node
    return before


def drop_asides(root: Node) -> list[Node]:
    """Remove the side elements that hold neither the article nor its heading; returns the nodes left, measured.

    The article is the densest subtree outside all side elements. If there is next
    to nothing outside (a form round the whole page), it is looked for inside them:
    in as few as it takes, and rather where a main heading is. Elements like nav and
    footer, comments, adverts, notices and share boxes never have it, and what is
    outside an article element with text doesn't either.
    """
    order = _in_order(root)
    in_article: dict[Node | None, bool] = {None: False}
    asides: set[Node] = set()
    zone = {root: root}  # innermost side element round each node
    depth = {root: 0}
    never = set()  # side elements that can't have the article
    for node in order:
        inside = in_article[node] = in_article[node.parent] or node.name in ("article", "main")
        if node is not root:
            zone[node] = zone[node.parent]
            if _is_aside(node, inside):
                asides.add(node)
                depth[node] = depth[zone[node]] + 1
                if (zone[node] in never or node.name in ASIDE - {"form"} or node.name in ("header", "article")
                        or not OTHERS_NAMES.isdisjoint(_names(node))):
                    never.add(node)
                zone[node] = node
    measure(order, asides)
    best: dict[Node, Node] = {}
    headed = set()
    for node in order:
        area = zone[node]
        if area not in best or node.total > best[area].total:
            best[area] = node
        if node.name in ("h1", "article", "main") and node.density:
            headed.add(area)
    if any(n.name == "article" and n.density and zone[n] is root for n in order):
        never.update(z for z in asides if not in_article[z])
    best = {z: n for z, n in best.items() if z not in never}
    enough = LEAST_OUTSIDE * max(n.total for n in best.values())
    area = min((z for z, n in best.items() if n.total >= enough), key=lambda z: (depth[z], z not in headed, -best[z].total))
    kept = asides.intersection(_way_up(best[area]) + _way_up(_heading(order, best[area], asides)))
    asides -= kept
    for node in {n.parent for n in asides}:
        # an empty element keeps the blocks beside it apart
        node.parts = [p if isinstance(p, str) or p not in asides else "" if p.name in INLINE else Node(p.name, node) for p in node.parts]
    order = _in_order(root)
    if kept:
        measure(order, set())
    return order


def _home(heading: Node, order: list[Node]) -> Node:
    """The smallest element round a heading that has prose too and is more than one section."""
    long = PROSE_SHARE * max(n.own for n in order if not n.linked)
    prose = {n for n in order if n.own >= long and not n.linked and n is not heading}
    for node in prose.copy():
        prose.update(_way_up(node))
    return next((n for n in _way_up(heading)[1:] if n in prose and n.name != "section"), order[0])


def _without_link_lists(node: Node) -> None:
    rest = [node]
    while rest:
        node = rest.pop()
        below = [p for p in node.parts if isinstance(p, Node)]
        lists = {p for p in below if p.name in CONTAINERS and p.link_tags > 1 and p.link_chars >= LINK_SHARE * p.chars}
        node.parts = [p for p in node.parts if p not in lists] if lists else node.parts
        rest += [p for p in below if p not in lists]


def article(order: list[Node]) -> list[Node]:
    """The subtrees with the article, in page order.

    An article element round the densest subtree is taken whole. Otherwise all
    sections of the main element are, or of the smallest one with both the main
    heading and prose, but for lists of links. If only the body is left, the
    thinnest node on the way from the densest subtree up to it gives the least
    density, and each node there that reaches it adds its own densest subtree. The
    main heading belongs to the article wherever it stands.
    """
    root = order[0]
    at = {node: i for i, node in enumerate(order)}
    densest: dict[Node, Node] = {}
    for node in reversed(order):
        if node.name not in INLINE:
            below = [densest[p] for p in node.parts if isinstance(p, Node) and p in densest]
            densest[node] = max([node, *below], key=lambda n: n.total)
    best = densest[root]
    way = _way_up(best)
    marked = {n for n in way if n.name == "article"}
    heading = _heading(order, best, set())
    home = next((n for n in way if n.name == "main"), None) or (_home(heading, order) if heading else root)
    if marked:
        marked = {next(n for n in way if n in marked)}
    elif home.name not in ("body", "html"):
        _without_link_lists(home)
        marked = {home}
    else:
        top = next((n for n in way if n.name in ("main", "body")), root)
        least = min(n.density for n in way[:max(way.index(top), 1)])
        if best is top:
            # paragraphs right below the body: only the containers among them have to be dense
            top.parts = [p for p in top.parts if isinstance(p, str) or p.name not in CONTAINERS or p.density >= least]
            marked = {top}
        else:
            rest = [top]
            while rest:
                node = rest.pop()
                if node in marked:
                    continue
                if node is not top and node.density >= least:
                    marked.add(densest[node])
                if node not in marked:
                    rest += [p for p in node.parts if isinstance(p, Node) and p in densest]
    if heading and marked.isdisjoint(_way_up(heading)):
        marked.add(heading)
    return sorted(marked, key=at.__getitem__)


def blocks(node: Node) -> list[str]:
    """Texts of the blocks below a node in page order, white space as single blanks."""
    out, run = [], []

    def end() -> None:
        if text := " ".join(html.unescape("".join(run)).split()):
            out.append(text)
        run.clear()

    rest: list = [node]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            run.append(part)
        elif part is None:
            end()
        else:
            if part.name not in INLINE:
                end()
                rest.append(None)
            rest += reversed(part.parts)
    end()
    return out


def main_text(page: str) -> str:
    return "\n\n".join(text for node in article(drop_asides(parse(page))) for text in blocks(node))


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Append ``text`` (the article's blocks with an empty line between them) and ``n_chars`` to each row, without the html.

    A null or empty page has an empty text. Columns of those two names are replaced.
    """
    kept = [c for c in pages.columns if c not in (source, "text", "n_chars")]

    def run(batches):
        for batch in batches:
            texts = [main_text(p.as_py() or "") for p in batch.column(source)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], [*kept, "text", "n_chars"])

    return pages.mapInArrow(run, schema_with(pages.select(*kept), "text string, n_chars bigint"))


def main_text_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
