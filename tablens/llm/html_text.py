"""The main text of web pages, by site style trees.

The pages of a host are merged into one tree: a node is a path of block elements with their classes, and it counts on how many
pages it stands, with which contents and which child elements.  Pages with the same blocks count once.  Menus and notices repeat, articles don't: a node's
importance is the larger of the entropies of its contents and of its presentations, from 0 (always the same) to 1
(different on every page, or on one page only).  Branches of low importance are removed from each page, as are elements that their
names mark as page furniture.  An article in such a branch or element stays, and so do the elements html and body.

If a page marks its article, the text outside it isn't main text.  Otherwise lists of links at the page's start and end aren't, and
branches that hold nearly all of its text stay: then pages of the site are near copies, and what they share is no menu.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablens.workspace import materialize

#: Branches of less importance go, unless less than this share of the page's text would be left.
IMPORTANCE, LEAST_LEFT = 0.5, 0.1
#: Blocks in a row that are nothing but links make a menu.
MENU_LINKS = 3
#: Parts that a site's pages are dealt into when they meet its tree.
PARTS = 16

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"'<]|\"[^\"<]*\"|'[^'<]*')*+)>|[^<]+|<", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

RAW = frozenset("script style template noscript textarea title iframe svg object select".split())
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big canvas cite code data del dfn em embed font i img input ins kbd label map mark meter output picture progress q "
    "rb rp rt ruby s samp slot small source span strike strong sub sup time track tt u var video wbr".split()
)
EMPTY = frozenset("area base br col hr link meta param".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A new element of these closes an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
MAIN = frozenset(("article", "main"))
FURNITURE = frozenset("head nav footer aside form button menu dialog".split())
#: Things that make an element page furniture if its class, id or role ends with one, as main-nav does.
THINGS = frozenset(
    "ad ads advert advertisement advertisements banner breadcrumb breadcrumbs comment commentlist comments cookie cookies disqus footer menu nav navbar "
    "navigation newsletter notice popup sidebar widget widgets".split()
)
#: Words that do so only alone or with others of these lists, since market-share isn't furniture.
TOPICS = frozenset("consent login modal promo related search share sharing signup social sponsor sponsored subscribe".split())
#: Words for parts of a page, which may follow: comment-list, ad-slot, share-buttons.
SHAPES = frozenset(
    "area articles bar block body bottom box button buttons container content form group head header holder icons inner item items left link links list outer "
    "panel posts right row section slot thread title top unit wrap wrapper".split()
)
#: Words that turn a name into a state of the page: no-sidebar.
STATES = frozenset("has hide is no non not show with without".split())

#: Elements that hold the main text, whatever their names.
HOLDERS = MAIN | {"html", "body"}
#: Whether the text of an element is left out: no, all but the articles in it, or all.
KEPT, OUTSIDE_ARTICLES, DROPPED = range(3)


class Element(NamedTuple):
    """An open block element; ``node`` is its place in the site's tree, a hash of its path."""

    tag: str
    node: int
    above: Element | None
    dropped: int
    repeated: bool
    main: bool


class Block(NamedTuple):
    """A text with the element that holds it; ``linked`` if all of it is links."""

    element: Element
    text: str
    linked: bool


#: What stands above the outermost elements.
PAGE = Element("", 0, None, KEPT, False, False)


def is_furniture(name: str) -> bool:
    """Whether a class, id or role names page furniture."""
    words = [w.lower() for w in WORD.findall(name)]
    if not words or not STATES.isdisjoint(words):
        return False
    return words[-1] in THINGS or words[0] in THINGS | TOPICS and all(w in THINGS or w in TOPICS or w in SHAPES for w in words)


def blocks(page: str, low: frozenset[int] = frozenset()) -> Iterator[Block]:
    """The text blocks of a page in order, without page furniture.

    Elements in the branches ``low`` are marked as repeated.  Unclosed and stray tags are tolerated.
    """
    stack = [PAGE]
    # Open elements by tag, so that a stray closing tag needs no search.
    many: Counter[str] = Counter()
    text: list[str] = []
    in_link = unlinked = False
    at = 0

    def flush() -> Iterator[Block]:
        nonlocal in_link, unlinked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined and not stack[-1].dropped:
            yield Block(stack[-1], joined, not unlinked)
        text.clear()
        in_link = unlinked = False

    def close() -> str:
        tag = stack.pop().tag
        many[tag] -= 1
        return tag

    while token := TOKEN.match(page, at):
        at = token.end()
        tag = token[2]
        if tag is None:
            if token[0][:2] not in ("<!", "<?"):
                text.append(token[0])
                unlinked |= not (in_link or token[0].isspace())
            continue
        tag = tag.lower()
        if tag in RAW and not token[1]:
            closing = re.compile(f"</{tag}\\b[^>]*>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not token[1]
            continue
        yield from flush()
        if tag in EMPTY:
            continue
        if token[1]:
            while many[tag] and close() != tag:
                pass
            continue
        if stack[-1].tag == "p" or tag in SIBLINGS and stack[-1].tag == tag:
            close()
        names = " ".join(x.strip("\"'") for x in NAMES.findall(token[3])).split() if token[3] else []
        name = ".".join([tag, *sorted({w.lower() for n in names for w in WORD.findall(n)})])
        above = stack[-1]
        dropped, main = above.dropped, above.main or tag in MAIN
        node = xxhash.xxh3_64_intdigest(name, above.node) >> 1
        if tag in FURNITURE or tag == "header" and not main:
            dropped = DROPPED
        elif dropped == OUTSIDE_ARTICLES and tag in MAIN:
            dropped = KEPT
        elif tag not in HOLDERS and any(map(is_furniture, names)):
            dropped = max(dropped, OUTSIDE_ARTICLES)
        stack.append(Element(tag, node, above, dropped, node in low or above.repeated and tag not in MAIN, main))
        many[tag] += 1
    yield from flush()


def main_text(page: str, low: frozenset[int] = frozenset()) -> str:
    """The main text of a page: its blocks in order, one on each line."""
    found = list(blocks(page, low))
    article = [b for b in found if b.element.main]
    if not article:
        own = [b for b in found if not b.element.repeated]
        if sum(len(b.text) for b in own) >= LEAST_LEFT * sum(len(b.text) for b in found):
            found = own
        found = without_menus(found)
    return "\n".join(b.text for b in article or found)


def without_menus(found: list[Block]) -> list[Block]:
    """``found`` without lists of links at its start and end; a page of nothing but links keeps them."""
    own = [i for i, b in enumerate(found) if not b.linked or b.element.tag in HEADINGS]
    if not own:
        return found
    start = own[0] if own[0] >= MENU_LINKS else 0
    end = own[-1] + 1 if len(found) - own[-1] > MENU_LINKS else len(found)
    return found[start:end]


def branches(page: str) -> Iterator[tuple[int, int, int]]:
    """The page's part in its site's tree: each node that may be removed, a hash of its texts and one of its child elements."""
    tree: dict[int, Element] = {}
    contents: dict[int, int] = {}
    styles: dict[int, int] = {}
    many: dict[int, int] = {}
    for element, text, _ in blocks(page):
        new, above = [], element
        while above is not None and above.node not in tree:
            new.append(above)
            above = above.above
        for above in reversed(new):
            tree[above.node] = above
            contents[above.node] = styles[above.node] = many[above.node] = 0
        contents[element.node] += xxhash.xxh3_64_intdigest(text)
        styles[element.node] += 1
        many[element.node] += 1
    # Children come after their parents, so each node is complete when its turn comes.
    for node, element in reversed(tree.items()):
        if element.above is not None:
            above = element.above.node
            contents[above] += contents[node]
            styles[above] += many[node] * node
            many[above] += many[node]
            if not element.main and element.tag not in HOLDERS:
                yield node, contents[node] % 2**63, styles[node] % 2**63


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """``host`` and ``low``, the nodes of its tree's unimportant branches, from ``host`` and ``html``."""

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [list(branches(page.as_py() or "")) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, nodes)], ["host", "nodes"])

    nodes = pa.list_(pa.struct({"node": pa.int64(), "content": pa.int64(), "style": pa.int64()}))
    trees = pages.select("host", "html").mapInArrow(walk, "host string, nodes array<struct<node:long, content:long, style:long>>")
    # Copies of a page say nothing about what the site repeats.
    found = trees.distinct().select("host", F.explode("nodes").alias("found")).select("host", "found.*")
    seen = found.select("host", "node", F.explode(F.array(F.struct(F.lit(0).alias("kind"), F.col("content").alias("value")), F.struct(F.lit(1).alias("kind"), F.col("style").alias("value")))).alias("seen"))
    counts = seen.groupBy("host", "node", "seen").agg(F.count(F.lit(1)).alias("many"))
    many = F.sum("many")
    entropy = 1 - F.sum(F.col("many") * F.log("many")) / (many * F.log(F.greatest(many, F.lit(2))))
    return (
        counts.groupBy("host", "node", F.col("seen.kind").alias("kind"))
        .agg(entropy.alias("entropy"))
        .groupBy("host", "node")
        .agg(F.max("entropy").alias("importance"))
        .where(F.col("importance") < IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_set("node").alias("low"))
    )


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` (its code points) for every page.

    A null or empty page, and one without main text, has the empty text.  Pages without a URL form one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url], r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[page].alias("html"), host.alias("host"))
    low = materialize(unimportant_branches(rows), "pages")

    def extract(htmls: pa.Array, lows: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", frozenset(x.as_py() or ())) for h, x in zip(htmls, lows, strict=True)], pa.string())

    extract.__annotations__ = {"htmls": pa.Array, "lows": pa.Array, "return": pa.Array}
    # A large site's pages are spread over several tasks if Spark has to shuffle them.
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key", "url"), F.lit(PARTS)))
    trees = low.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    found = dealt.join(trees, ["host", "part"], "left").select("key", "url", F.arrow_udf(extract, "string")("html", "low").alias("text"))
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
