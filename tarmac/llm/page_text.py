"""Main text of web pages by wrapper induction.

Pages of one host and layout are dealt into small blocks, and in each block the first page's tree is aligned with all
others by simple tree matching. A place that holds the same text on both pages votes for that text as template, a place
that differs or is missing votes against it. The votes of all blocks are summed per host: constant places are its wrapper
and leave every page's text, varying slots are content. Two versions of one article also agree in most places. They are
told apart by an equal main heading, or by what differs between them, which is then alike as well, and do not vote.

Slots that vary without being content (menus, adverts, comments) are known by their elements and names.
"""

from __future__ import annotations

import html
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.stored import stored

# Pages aligned with one page; hosts with more pages have more blocks.
BLOCK = 16

# A text is template if at least this many pages agree on it, and three times as many as do not.
AGREEING = 3

# Elements nested deeper than this are read as siblings; their end tags close only themselves.
DEPTH = 120

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|textarea)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open element of these kinds.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
    **dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), ("p",)),
}
_HOLDS = frozenset("ul ol dl table body article div section main aside nav footer header form td th blockquote".split())
_NOT_TEXT = frozenset("head title nav footer aside form button select menu dialog noscript iframe object svg canvas video audio template".split())
# Names of elements beside the article, and words that may follow them in a name ("comment-list").
_BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer "
    "disqus footer menu nav navbar navigation newsletter notice notices popup promo promotion related replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar".split()
)
_FOLLOWING = frozenset("area bar block box buttons container form inner items links list posts section slot thread unit widget wrap wrapper".split())
_ABOVE = frozenset("banner header masthead".split())


class Node:
    """An element: its tag and class, why it is kept out of the text ("" if it is not), children and texts in page order."""

    __slots__ = ("tag", "name", "aside", "items")

    def __init__(self, tag: str, name: str = "", aside: str = ""):
        self.tag, self.name, self.aside, self.items = tag, name, aside, []


def _stands_beside(name: str, in_article: bool) -> bool:
    """Whether a whole name, not only a part of it, says that an element is no part of the article."""
    first, *others = re.split(r"[_-]+", name)
    return first in _BESIDE and all(o in _BESIDE or o in _FOLLOWING for o in others) or name in _ABOVE and not in_article


def parse(page: str) -> Node:
    """The element tree of a page. Unclosed and stray tags are read as browsers mostly do."""
    root = Node("html")
    # The open elements. Those beyond ``DEPTH`` hold nothing: the last one within it gets their items.
    line = [root]
    opened = Counter()

    def close(at: int) -> None:
        opened.subtract(n.tag for n in line[at:])
        del line[at:]

    for match in _TOKEN.finditer(page):
        end, tag, rest, text = match.group(2, 3, 4, 5)
        if text:
            line[min(len(line), DEPTH) - 1].items.append(html.unescape(text) if "&" in text else text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in ("html", "body"):
            continue
        if end:
            for at in range(len(line) - 1, 0, -1) if opened[tag] else ():
                if line[at].tag == tag:
                    close(at)
                    break
                if line[at].tag in _HOLDS and tag in _INLINE:
                    break
            continue
        ended = _ENDS.get(tag, ())
        for at in range(len(line) - 1, 0, -1) if ended else ():
            if line[at].tag in ended:
                close(at)
                break
            if line[at].tag in _HOLDS:
                break
        in_article = opened["article"] > 0 or opened["main"] > 0
        node = Node(tag, aside="element" if tag in _NOT_TEXT or tag == "header" and not in_article else "")
        if "=" in rest or "hidden" in rest:
            if "hidden" in rest and re.search(r"\bhidden\b(?!\s*=\s*.?false)", re.sub(r"=\s*(\"[^\"]*\"|'[^']*')", "=", rest)):
                node.aside = "element"
            for kind, *value in _NAMES.findall(rest):
                names = "".join(value).lower()
                if kind.lower() == "class":
                    node.name = re.sub(r"\d+", "", names)
                if not node.aside and any(_stands_beside(n, in_article) for n in names.split()):
                    node.aside = "name"
        if tag in ("article", "main") and not node.aside:
            # What holds the article does not stand beside it, whatever its name.
            for above in line:
                above.aside = "" if above.aside == "name" else above.aside
        line[min(len(line), DEPTH) - 1].items.append(node)
        if tag not in _EMPTY and not rest.endswith("/"):
            line.append(node)
            opened[tag] += 1
    return root


def outline(node: Node) -> list:
    """What a block element holds in page order: texts with single spaces, and (tag, outline) of the blocks within."""
    found, text = [], []

    def end_text() -> None:
        if joined := " ".join("".join(text).split()):
            found.append(joined)
        text.clear()

    def walk(inner: Node) -> None:
        for item in inner.items:
            if isinstance(item, str):
                text.append(item)
            elif item.tag == "br":
                text.append(" ")
            elif item.aside:
                if item.tag in _HOLDS:
                    end_text()
            elif item.tag in _INLINE:
                walk(item)
            else:
                end_text()
                found.append((item.tag, outline(item)))

    walk(node)
    end_text()
    return found


def content(page: str) -> tuple[str, list]:
    """The layout of a page, and the outline of its articles, else of its main element, else of all of it."""
    root = parse(page)

    def find(node: Node, tag: str, above: str) -> Iterator[tuple[str, Node]]:
        for item in node.items:
            if isinstance(item, Node) and not item.aside:
                path = f"{above}>{item.tag}.{item.name}"
                if item.tag == tag:
                    yield path, item
                else:
                    yield from find(item, tag, path)

    regions = list(find(root, "article", "")) or list(find(root, "main", ""))
    if regions:
        return regions[0][0], [(node.tag, outline(node)) for _, node in regions]
    blocks = {f"{x.tag}.{x.name}" for x in root.items if isinstance(x, Node) and not x.aside and x.tag in _HOLDS}
    return " ".join(sorted(blocks)), outline(root)


def texts(items: list, path: str = "") -> Iterator[tuple[bytes, str]]:
    """Every text of an outline with a key of its place and words."""
    for item in items:
        if isinstance(item, str):
            yield xxhash.xxh3_64_digest(f"{path}\0{item}"), item
        else:
            yield from texts(item[1], f"{path}>{item[0]}")


def _runs(text: str) -> set[int]:
    """Hashes of about an eighth of a text's runs of three words, the same ones in every text; one at least."""
    words = text.encode("utf-8", "replace").split()
    hashes = {zlib.crc32(b" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))}
    return {h for h in hashes if h % 8 == 0} | {min(hashes)}


def digest(items: list) -> tuple[list, dict[bytes, set[int]]]:
    """An outline with keys in place of texts, and each key's runs of words."""
    found = list(texts(items))
    keys = iter([key for key, _ in found])

    def replace(inner: list) -> list:
        return [next(keys) if isinstance(x, str) else (x[0], replace(x[1])) for x in inner]

    return replace(items), {key: _runs(text) for key, text in found}


def _varies(slot: bytes | tuple) -> bool:
    return not (slot if isinstance(slot, bytes) else slot[1])


def _reduced(items: list, shared: set[bytes]) -> list:
    """An outline without the texts that are not shared; neighbours of one tag that hold no others are one slot."""
    found: list = []
    for item in items:
        if isinstance(item, bytes):
            slot = item if item in shared else b""
        else:
            inner = _reduced(item[1], shared)
            slot = (item[0], [] if all(map(_varies, inner)) else inner)
        if not (found and slot == found[-1] and _varies(slot)):
            found.append(slot)
    return found


def align(left: list, right: list) -> tuple[int, list[bytes]]:
    """Simple tree matching of two outlines: the weight of the best match that keeps the order, and the texts it finds on both.

    A matched place weighs 1, and 1 more if it holds the same text.
    """

    def match(a, b) -> tuple[int, list[bytes]]:
        if isinstance(a, bytes) and isinstance(b, bytes):
            return (2, [a]) if a and a == b else (1, [])
        if isinstance(a, bytes) or isinstance(b, bytes) or a[0] != b[0]:
            return 0, []
        weight, same = align(a[1], b[1])
        return weight + 1, same

    weight, same = 0, []
    # Equal places at both ends belong together in a best match.
    first = 0
    while first < min(len(left), len(right)) and left[first] == right[first]:
        first += 1
    last = 0
    while last < min(len(left), len(right)) - first and left[-1 - last] == right[-1 - last]:
        last += 1
    for a in left[:first] + left[len(left) - last :]:
        more, found = match(a, a)
        weight += more
        same += found
    left, right = left[first : len(left) - last], right[first : len(right) - last]
    if not left or not right:
        return weight, same

    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    matched = {}
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            more, found = match(a, b)
            if found:
                matched[i, j] = found
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + more)
    i, j = len(left), len(right)
    weight += best[i][j]
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            same += matched.get((i, j), [])
    return weight, same


def _headings(items: list) -> set[bytes]:
    """Keys of the texts in main headings."""
    blocks = [x for x in items if isinstance(x, tuple)]
    return {key for tag, inner in blocks for key in (filter(lambda x: isinstance(x, bytes), inner) if tag == "h1" else _headings(inner))}


def vote(pages: list[tuple[list, dict[bytes, set[int]]]]) -> dict[bytes, list[int]]:
    """How many pages agree and disagree with the first one on each of its texts that any other has."""
    (first, first_runs), *others = pages
    votes: dict[bytes, list[int]] = {}
    compared = 0
    for other, runs in others:
        one = set().union(*(r for key, r in first_runs.items() if key not in runs))
        two = set().union(*(r for key, r in runs.items() if key not in first_runs))
        # Versions of one article have the same main heading, or what differs between them is alike or only added.
        if 3 * len(one & two) >= min(len(one), len(two)) or _headings(first) & _headings(other):
            continue
        compared += 1
        shared = first_runs.keys() & runs.keys()
        if shared:
            for key in set(align(_reduced(first, shared), _reduced(other, shared))[1]):
                votes.setdefault(key, [0, 0])[0] += 1
    for counts in votes.values():
        counts[1] = compared - counts[0]
    return votes


def main_text(page: str | None, template: frozenset[bytes] = frozenset()) -> str:
    """The page's blocks of article text, each with single spaces, joined by one space, without those of the template."""
    return " ".join(text for key, text in texts(content(page)[1]) if key not in template) if page else ""


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of each host as (host, template), keys of constant texts, from all its pages (host, html)."""

    def outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                layout, items = content(page)
                tree, runs = digest(items)
                rows.append((host, xxhash.xxh3_64_digest(layout), xxhash.xxh3_64_intdigest(b"".join(runs)) >> 1, pickle.dumps((tree, runs))))
            yield pd.DataFrame(rows, columns=["host", "layout", "hash", "tree"])

    def count(block: pd.DataFrame) -> pd.DataFrame:
        votes = vote([pickle.loads(tree) for tree in block.sort_values("hash")["tree"]])
        return pd.DataFrame([(block["host"].iloc[0], key, *counts) for key, counts in votes.items()], columns=["host", "key", "agree", "differ"])

    trees = stored(pages.where("length(html) > 0").mapInPandas(outlines, "host string, layout binary, hash long, tree binary"), "page-outlines")
    sizes = trees.groupBy("host", "layout").agg(F.greatest(F.lit(1), F.expr(f"approx_count_distinct(hash) div {BLOCK}")).alias("blocks"))
    # Pages with equal contents count once.
    blocks = trees.dropDuplicates(["host", "layout", "hash"]).join(sizes, ["host", "layout"]).withColumn("block", F.expr("hash % blocks"))
    votes = blocks.groupBy("host", "layout", "block").applyInPandas(count, "host string, key binary, agree long, differ long")
    constant = votes.groupBy("host", "key").agg(F.sum("agree").alias("agree"), F.sum("differ").alias("differ"))
    return constant.where((F.col("agree") >= AGREEING) & (F.col("agree") >= 3 * F.col("differ"))).groupBy("host").agg(F.collect_list("key").alias("template"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of every page as column ``to``: the article without what surrounds it.

    A text is template if at least three pages of a host agree with another one on it, and three times as many as
    disagree; hosts with fewer than four different articles are read by their elements and names alone. Pages without
    a host share one. A null or empty page has an empty text. Nothing else is dropped or cut. A column ``to`` that
    exists is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)", 1))
    templates = stored(host_templates(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "page-templates")

    @F.pandas_udf(T.StringType())
    def text(page: pd.Series, template: pd.Series) -> pd.Series:
        found = [main_text(p, frozenset(t) if t is not None else frozenset()) for p, t in zip(page, template)]
        return pd.Series(found, index=page.index, dtype=object)

    others = [c for c in pages.columns if c != to]
    placed = pages.select(F.struct(*others).alias("row"), F.col(html_col).alias("html"), host.alias("host"))
    return placed.join(templates, "host", "left").select("row.*", text("html", "template").alias(to))
