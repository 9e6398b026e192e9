"""Main text of web pages by tree scoring.

Every text block gives points to its parent and half as many to its
grandparent: one, one more per comma, and up to three for length.  A
container's points are discounted by the share of its text inside links.  The
best container is kept, with the whole article or main element around it, and
so is all text beside it that is not mostly links.  Beside an article or main
element only more of their kind and a heading that the article lacks are kept.
"""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that never hold article text, whatever their score.
DROPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea input label legend svg canvas "
    "iframe object embed audio video map dialog menu".split()
)
#: Elements whose text is set apart from what stands before and after them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element in a row of its like ends the one before it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in class, id or role that mark what surrounds an article.
SURROUNDINGS = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|"
    r"search|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)"
)
#: Words that only tell the place or form of what they stand with.
FORMS = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|form|global|icons?|inner|items?|left|links?|list|main|outer|"
    r"page|panel|posts?|primary|right|secondary|section|site|slot|top|unit|wrap|wrapper|[0-9]+)"
)
MENTIONED = re.compile(rf"(?:^|[\s_-]){SURROUNDINGS}(?:$|[\s_-])", re.I)
#: A name made of such words only; "has-sidebar" and "related-work" speak of something else.
NAMED = re.compile(rf"(?:^|\s)(?:{FORMS}[_-]+)*{SURROUNDINGS}(?:[_-]+(?:{SURROUNDINGS}|{FORMS}))*(?:$|\s)", re.I)
SPACES = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "items", "dropped", "marks", "outside", "points", "length", "linked")

    def __init__(self, tag: str, parent: "Node | None", dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.items: list[Node | str] = []
        self.marks = ""
        #: A form or an element hidden from readers' aids: no part of an article, though it may hold a whole page.
        self.outside = False
        self.points, self.length, self.linked = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


class PageTree(HTMLParser):
    """Builds the tree of a page, closing what the page leaves open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes: list[Node] = [self.root]
        self.feed(html.replace("<![", "<! ["))  # a marked section is a comment in a web page
        if html.rfind("<!") > html.rfind(">"):
            self.feed(">")  # and one left open ends with the page
        self.close()

    def _close(self, tags: set[str], within: frozenset[str]) -> None:
        """End the nearest open element among ``tags`` unless one of ``within`` is nearer."""
        node = self.at
        while node.parent is not None and node.tag not in within:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._close(ENDS[tag], frozenset({"ul", "ol", "dl", "table"}))
        if tag in EMPTY:
            self.at.items.append("\n" if tag == "br" else " ")
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        dropped = tag in DROPPED or any(k == "hidden" for k, _ in attrs)
        if tag == "header":
            dropped = dropped or not self._inside({"article", "main"})
        self.at.items.append(node := Node(tag, self.at, dropped or self.at.dropped))
        if tag not in ("html", "body", "article", "main") and MENTIONED.search(named):
            node.marks = named
        node.outside = tag == "form" or ("aria-hidden", "true") in attrs
        self.nodes.append(node)
        self.at = node

    def _inside(self, tags: set[str]) -> bool:
        node: Node | None = self.at
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.items.append(data)


def _measure(nodes: list[Node]) -> None:
    """Set how much text each element holds, and how much of it inside links."""
    for node in nodes:
        node.length = node.linked = 0
    for node in reversed(nodes):  # children come after their parents
        node.length += sum(len(x.strip()) for x in node.items if isinstance(x, str))
        if node.tag == "a":
            node.linked = node.length
        if node.parent is not None and not node.dropped:
            node.parent.length += node.length
            node.parent.linked += node.linked


def _mostly_links(node: Node) -> bool:
    return 2 * node.linked >= node.length


def _drop_surroundings(nodes: list[Node]) -> None:
    """Drop elements by their names, but none around the article or most of the page's paragraph text.

    An element whose name only mentions surroundings goes if it is mostly links.  Where paragraphs
    hold less than half of a page's text, all its text outside links counts.
    """
    around: set[int] = set()
    articles = [x for x in nodes if x.tag in ("article", "main") and x.length and not x.dropped]
    if articles:
        node: Node | None = max(articles, key=lambda x: x.length)
        while node is not None:
            around.add(id(node))
            node = node.parent
    else:
        written = {id(x): x.length - x.linked if x.tag in ("p", "pre") and not x.dropped else 0 for x in nodes}
        if 2 * sum(written.values()) < nodes[0].length - nodes[0].linked:
            written = {id(x): sum(len(i.strip()) for i in x.items if isinstance(i, str)) if x.tag != "a" else 0 for x in nodes}
        for x in reversed(nodes):
            if x.parent is not None:
                written[id(x.parent)] += written[id(x)]
        around = {i for i, n in written.items() if 2 * n > written[id(nodes[0])]}
    for x in nodes:
        named = x.marks and (NAMED.search(x.marks) or _mostly_links(x))
        surrounds = id(x) not in around and (x.outside or bool(named))
        x.dropped = x.dropped or surrounds or x.parent is not None and x.parent.dropped


def _blocks(top: list[Node]) -> list[tuple[Node, str]]:
    """The text blocks below ``top`` in page order, each with the element that sets it apart."""
    out: list[tuple[Node, str]] = []
    text: list[str] = []
    owner = top[0]

    def end() -> None:
        if whole := SPACES.sub(" ", "".join(text)).strip():
            out.append((owner, whole))
        text.clear()

    for first in top:
        open_nodes = [(first, iter(first.items), owner)]
        end()
        owner = first
        while open_nodes:
            node, items, before = open_nodes[-1]
            for item in items:
                if isinstance(item, str):
                    text.append(item)
                elif not item.dropped:
                    open_nodes.append((item, iter(item.items), owner))
                    if item.tag in BLOCKS:
                        end()
                        owner = item
                    break
            else:
                open_nodes.pop()
                if node.tag in BLOCKS:
                    end()
                    owner = before
    end()
    return out


def main_text(html: str | None) -> str:
    """The article of one page, a line per block; empty for null, empty and textless pages."""
    if not html:
        return ""
    tree = PageTree(html)
    _measure(tree.nodes)
    if any(x.marks or x.outside for x in tree.nodes):
        _drop_surroundings(tree.nodes)
        _measure(tree.nodes)
    scored: dict[int, Node] = {}
    for block, text in _blocks([tree.root]):
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        share, node = 1.0, block.parent or block
        for _ in range(2):
            if node is None:
                break
            node.points += points * share
            scored[id(node)] = node
            share, node = share / 2, node.parent
    if not scored:
        return ""
    best = node = _longest_article(tree.nodes) or max(scored.values(), key=Node.score)
    while node is not None:
        if node.tag in ("article", "main"):
            best = node
        node = node.parent
    if best.parent is None:
        return "\n".join(text for _, text in _blocks([best]))
    if best.tag in ("article", "main"):
        _keep_articles_beside(best)
    else:
        _drop_links_beside(best)
    return "\n".join(text for _, text in _blocks([best.parent]))


def _longest_article(nodes: list[Node]) -> Node | None:
    """The longest article or main element of a page that has more than half of its text in such elements."""
    articles: list[Node] = []
    inside: set[int] = set()
    for x in nodes:  # parents come before their children
        if x.parent is not None and id(x.parent) in inside:
            inside.add(id(x))
        elif x.tag in ("article", "main") and not x.dropped:
            inside.add(id(x))
            articles.append(x)
    return max(articles, key=lambda x: x.length) if 2 * sum(x.length for x in articles) > nodes[0].length else None


def _keep_articles_beside(best: Node) -> None:
    """Of what stands beside an article, keep other articles, and the page's heading if the article has none."""
    inner, titled = [best], False
    while inner and not titled:
        node = inner.pop()
        titled = node.tag == "h1" and not node.dropped
        inner.extend(x for x in node.items if isinstance(x, Node))
    kept = {"article", "main"} if titled else {"article", "main", "h1"}
    best.parent.items = [x for x in best.parent.items if isinstance(x, Node) and x.tag in kept]


def _drop_links_beside(best: Node) -> None:
    """Of what stands beside ``best``, drop blocks and lines that are mostly links."""
    line: list[Node | str] = []
    kept: list[Node | str] = []

    def end() -> None:
        length = sum(len(x.strip()) if isinstance(x, str) else x.length for x in line if isinstance(x, str) or not x.dropped)
        linked = sum(x.linked for x in line if isinstance(x, Node) and not x.dropped)
        if 2 * linked < length:
            kept.extend(line)
        line.clear()

    for item in best.parent.items:
        if isinstance(item, Node) and (item is best or item.tag in BLOCKS):
            end()
            if item is best or not _mostly_links(item):
                kept.append(item)
        else:
            line.append(item)
    end()
    best.parent.items = kept


def extract_main_text(html: Column) -> Column:
    """The main text of each page as a STRING column; empty where there is none."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py()) for x in batch], pa.string())

    return texts(html)
