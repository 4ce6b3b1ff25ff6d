"""Main text of web pages by scoring the tree of elements.

Each paragraph earns points for its length and its commas and passes them to
its ancestors, less with every step up.  A container's points are discounted
by its link density, the share of its text that stands in links.  The best
container is kept, and with it those siblings that score well enough or read
like running text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never running text.
SKIPPED = frozenset("""script style noscript template head title nav header footer aside button select
    textarea iframe object svg canvas audio video dialog menu""".split())
# Elements that start a new block of text.
BLOCKS = frozenset("""address article blockquote body br caption center dd details div dl dt fieldset figcaption
    figure form h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Start tags that end an open paragraph, and those that end an open element of their own kind.
CLOSE_P = BLOCKS - {"br", "html", "body", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
CLOSE_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
              "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PARAGRAPHS = frozenset("p pre td blockquote li dd div section article main body h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that mark what surrounds an article.
BOILERPLATE = re.compile(r"""(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|
    foot(er)?|header|masthead|menu|modal|nav(bar|igation)?|newsletter|notices?|pagination|popup|promo(ted|tion)?|
    related|replies|share|sharing|side-?bar|social|sponsor(ed)?|subscribe|toolbar|widget)(?![a-z])""", re.X | re.I)
# Of these, the ones whose texts can be longer than the article, or articles themselves.
OTHER_TEXTS = re.compile(r"(?<![a-z])(comments?|comment-?list|disqus|related|replies)(?![a-z])", re.I)
# Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(?P<close>/?)(?P<name>[a-z][^\s/>]*)
    (?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>)""", re.X | re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
# Elements whose content holds no tags.
RAW = frozenset("script style textarea title iframe noembed noframes".split())


class Element:
    __slots__ = ("name", "parent", "children", "score", "dropped", "marks")

    def __init__(self, name: str, parent: Element | None, dropped: bool = False, marks: str = ""):
        self.name, self.parent, self.dropped, self.marks = name, parent, dropped, marks
        self.children: list[Element | str] = []
        self.score = 0.0


def parse(page: str) -> Element:
    """The element tree of a page, however badly its tags nest."""
    root = at = Element("html", None)
    opened: Counter[str] = Counter()
    end = 0
    while tag := TAG.search(page, end):
        if tag.start() > end:
            at.children.append(unescape(page[end:tag.start()]))
        end = tag.end()
        name = tag["name"]
        if not name:
            continue
        name = name.lower()
        if tag["close"]:
            at = leave(at, opened, {name})
            continue
        if name not in IN_HEAD:
            at = leave(at, opened, {"head"}, ("noscript", "template"))
        if name in CLOSE_P:
            at = leave(at, opened, {"p"}, ("table", "td", "th", "button", "object"))
        if name in CLOSE_SAME:
            at = leave(at, opened, CLOSE_SAME[name], ("ul", "ol", "dl", "table", "select"))
        if name in ("html", "body") and at is root:
            continue
        hidden, marks = surrounds(name, tag["attributes"])
        new = Element(name, at, name in SKIPPED or hidden, marks)
        at.children.append(new)
        if name in RAW:
            closed = re.compile(f"</{name}[^>]*>", re.I).search(page, end)
            end = closed.end() if closed else len(page)
        elif name not in VOID:
            at = new
            opened[name] += 1
    at.children.append(unescape(page[end:]))
    drop_surroundings(root)
    return root


def surrounds(name: str, attributes: str) -> tuple[bool, str]:
    """Whether an element's attributes hide it, and those of its classes, id
    and role that mark what is no part of an article."""
    # A form can be a search box, or hold the whole page.
    marks = ["form"] if name == "form" else []
    if attributes and name not in ("article", "main"):
        for m in ATTRIBUTE.finditer(attributes):
            key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
            if key == "hidden" or key == "aria-hidden" and value == "true":
                return True, ""
            if key in ("class", "id", "role") and BOILERPLATE.search(value):
                marks.append(value)
    return False, " ".join(marks)


def drop_surroundings(root: Element) -> None:
    """Drops the elements whose marks tell that they surround the article, but
    not the containers that hold it and are only named after their layout.

    A container holds the page's only articles, or most of its text outside
    links.  Comments and related articles can do so too; they stay only if
    there is hardly any other text.
    """
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.dropped:
            order.append(node)
            todo += [c for c in reversed(node.children) if isinstance(c, Element)]
    if not any(n.marks for n in order):
        return
    # Text and articles below each element: all, and those outside marked elements below it.
    held: dict[int, tuple[int, int, int, int]] = {}
    for node in reversed(order):
        text = 0 if node.name == "a" else sum(len(c.strip()) for c in node.children if isinstance(c, str))
        articles = int(node.name in ("article", "main"))
        sums = [text, articles, text, articles]
        for c in node.children:
            if isinstance(c, Element) and id(c) in held:
                below = held[id(c)]
                sums[0] += below[0]
                sums[1] += below[1]
                if not c.marks:
                    sums[2] += below[2]
                    sums[3] += below[3]
        held[id(node)] = tuple(sums)
    total, _, text, articles = held[id(root)]
    todo = [root]
    while todo:
        node = todo.pop()
        if node.marks:
            own = held[id(node)]
            if OTHER_TEXTS.search(node.marks):
                holds = text <= 80 and 2 * own[0] > total
            else:
                holds = not articles and (own[1] > 0 or 2 * own[0] > total)
            if not holds:
                node.dropped = True
                continue
            text, articles = text + own[2], articles + own[3]
        todo += [c for c in reversed(node.children) if isinstance(c, Element) and id(c) in held]


def leave(at: Element, opened: Counter[str], names: set[str], within: tuple[str, ...] = ()) -> Element:
    """Where the page goes on after closing the nearest open element of these
    names, unless one of ``within`` is nearer.  ``opened`` counts the open
    elements by name, so that nothing is searched for in vain."""
    if not any(opened[name] for name in names):
        return at
    node, left = at, []
    while node.name not in names:
        if node.name in within:
            return at
        left.append(node.name)
        node = node.parent
    opened.subtract([*left, node.name])
    return node.parent


def blocks(node: Element) -> list[str]:
    """The texts of the blocks below ``node``, white space made even."""
    found, run = [], []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            found.append(text)
        run.clear()

    todo: list[Element | str | None] = [node]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            run.append(item)
        elif not item.dropped:
            if item.name in BLOCKS:
                end()
                todo.append(None)
            todo += reversed(item.children)
    end()
    return found


def score(root: Element) -> tuple[list[Element], dict[int, tuple[int, int]]]:
    """Gives every container its points; returns those that have any, in page
    order, and the lengths of all text and of linked text by element."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.dropped:
            order.append(node)
            todo += [c for c in reversed(node.children) if isinstance(c, Element)]
    sizes: dict[int, tuple[int, int]] = {}
    for node in reversed(order):
        own = "".join(c for c in node.children if isinstance(c, str))
        below = [sizes[id(c)] for c in node.children if isinstance(c, Element) and id(c) in sizes]
        size = len(own.strip()) + sum(b[0] for b in below)
        sizes[id(node)] = (size, size if node.name == "a" else sum(b[1] for b in below))
        # A paragraph's own text, with that of inline elements inside it.
        if node.name in PARAGRAPHS and node.parent:
            inline = [c for c in node.children if isinstance(c, Element) and c.name not in BLOCKS and not c.dropped]
            text = own + "".join(d for c in inline for d in c.children if isinstance(d, str))
            if text.strip():
                points, step, up = 1 + text.count(",") + min(len(text) / 100, 3), 1, node.parent
                while up and step <= 4:
                    up.score += points / step
                    up, step = up.parent, step + 1
    for node in order:
        size, linked = sizes[id(node)]
        node.score *= 1 - linked / size if size else 0
    return [n for n in order if n.score > 0], sizes


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by one space."""
    root = parse(html)
    scored, sizes = score(root)
    if not scored:
        return " ".join(blocks(root))
    best = max(scored, key=lambda n: n.score)
    # An article is kept whole, not only its densest part.
    up = best
    while up:
        if up.name in ("article", "main"):
            best = up
            break
        up = up.parent
    if not best.parent:
        return " ".join(blocks(best))
    kept = []
    for node in best.parent.children:
        if isinstance(node, str):
            continue
        size, linked = sizes.get(id(node), (0, 0))
        plain = size and linked / size < 0.25
        if node is best or not node.dropped and plain and (
                node.score >= max(10, 0.2 * best.score) or node.name == "p" and size > 80 or re.fullmatch("h[1-6]", node.name)):
            kept += blocks(node)
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id,
    url, html)``.  Null or empty html, and pages without running text, give
    an empty text; repeated rows are each extracted; other columns are
    ignored."""

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"],
                                "text": [main_text(h) if h else "" for h in rows["html"]]})

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInPandas(texts, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
