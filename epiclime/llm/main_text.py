"""Main text of web pages, by template deduction across the pages of a host.

A page is a sequence of blocks, each with the path of elements that it stands
in.  Paths, and texts at their paths, are the tokens of a page.  Tokens of one
host with the same occurrence vector (how often each page has them) form an
equivalence class.  A class is sound when its tokens come in the same order on
all pages and it nests: it always lies in the same gap of the class around it.
Sound classes that many pages share are the template, and the blocks that it
leaves open are the slots.  The names of elements only choose among the slots:
those of the article, or else those outside menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiclime.llm.stored import stored

#: A template needs this many pages of a host, and tokens on this share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.5

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>
    |<[a-z/!?][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no main text.
_ASIDE = frozenset("nav aside footer form button select dialog menu object audio video canvas".split())
#: Words in class, id and role names of such elements.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored banner promo cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe signup nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer comment comments disqus respond replies social share sharing "
    "related recommended pagination pager login search complementary contentinfo".split())
#: Words that such names are often joined with, as in "comment-list".
_FILLERS = frozenset("area block box buttons entry item items links list post posts section site widget wrapper".split())
#: The same, but only outside an article.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HEADS = frozenset("header masthead topbar".split())
#: Elements that hold an article.
_CONTENT = frozenset(("article", "main"))


#: Elements that the start of another one ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "head": {"body"}}


class _Open(NamedTuple):
    """An open element: its path as a hash, why its text is left out, whether it is in an article.

    ``doubts`` counts the articles around it that have, or stand in, an element named like an aside.
    Text is ``dropped`` in an inline element that is left out of its block.
    """

    tag: str
    path: int
    left_out: str
    inside: bool
    doubts: int
    dropped: bool


class Block(NamedTuple):
    """A block of text with the path of its element, and whether that is a heading; see ``_Open``."""

    path: int
    text: str
    left_out: bool
    inside: bool
    doubts: int
    heading: bool


#: What ``_named`` has found, for the names seen last.  It travels with the functions to workers without this package.
_KNOWN: dict[tuple[str, frozenset[str]], bool] = {}


def _named(names: str, words: frozenset[str]) -> bool:
    """Whether one of ``names`` is one of ``words``, or is joined from them and fillers only.

    "no-sidebar" and "comments-open" say something about a page, not that an element is a sidebar or comments.
    """
    if (names, words) not in _KNOWN:
        if len(_KNOWN) >= 10_000:
            _KNOWN.clear()
        parts = [set(re.findall(r"[^\W\d_]+", name)) for name in names.split()]
        _KNOWN[names, words] = any(not p.isdisjoint(words) and p <= words | _FILLERS for p in parts)
    return _KNOWN[names, words]


def _entered(tag: str, attributes: str, outer: _Open) -> _Open:
    """The element that ``tag`` opens within ``outer``."""
    names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower()
    content = tag in _CONTENT or "articlebody" in names.split()
    left_out, doubts = outer.left_out, outer.doubts
    if not left_out:
        if tag in _ASIDE or not outer.inside and tag in _HEADS or _HIDDEN.search(attributes):
            left_out = tag
        elif tag not in ("html", "body") and (
                _named(names, _ASIDE_NAMES) or not outer.inside and _named(names, _HEADS)):
            left_out = "name"
    if content and left_out == "form":
        left_out = ""  # some sites put the whole page in a form
    elif content and left_out == "name":
        left_out, doubts = "", doubts + 1
    dropped = bool(left_out) and (outer.dropped or tag in _INLINE and not outer.left_out)
    path = outer.path if tag in _INLINE else xxhash.xxh3_64_intdigest(f"{outer.path} {tag} {names}")
    return _Open(tag, path, left_out, outer.inside or content, doubts, dropped)


def blocks(page: str) -> list[Block]:
    """The blocks of a page."""
    out: list[Block] = []
    stack, number, parts = [_Open("", 0, "", False, 0, False)], Counter(), []

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                top = stack[-1]
                tag = next((x.tag for x in reversed(stack) if x.tag not in _INLINE), "")
                out.append(Block(top.path, text, bool(top.left_out) and not top.dropped, top.inside, top.doubts,
                                 tag in _HEADINGS))

    def leave(at: int) -> None:
        number.subtract(x.tag for x in stack[at:])
        del stack[at:]

    for token in _TOKEN.finditer(page):
        if token["text"]:
            if not stack[-1].dropped:
                parts.append(token["text"])
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        inline = tag in _INLINE
        if not inline:
            end_block()
        if token["close"]:
            if number[tag] > 0:
                at = len(stack) - 1
                while stack[at].tag != tag and not (inline and stack[at].tag not in _INLINE):
                    at -= 1
                if stack[at].tag == tag:
                    leave(at)
        elif tag not in _VOID:
            if not inline:
                at = len(stack) - 1
                while stack[at].tag in _INLINE:
                    at -= 1
                if stack[at].tag == "p" or tag in _ENDED_BY.get(stack[at].tag, ()):
                    leave(at)
            stack.append(_entered(tag, token["attributes"], stack[-1]))
            number[tag] += 1
    end_block()
    return out


def chosen(found: list[Block]) -> list[Block]:
    """The blocks of the article, or on a page without one all blocks outside menus, adverts and the like.

    An article that is named like an aside, or stands in an element that is,
    may be a comment or a teaser, or the article in an oddly named frame.  It is
    taken when no other article is there and it is longer than the text outside.
    """
    found = [b for b in found if not b.left_out]
    articles = [b for b in found if b.inside]
    if not articles:
        return found
    least = min(b.doubts for b in articles)
    articles = [b for b in articles if b.doubts == least]
    others = [b for b in found if not b.inside]
    if least and sum(len(b.text) for b in others) > sum(len(b.text) for b in articles):
        return others
    return articles


def text_token(path: int, text: str) -> int:
    """The token of ``text`` at ``path``."""
    return xxhash.xxh3_64_intdigest(text, seed=path)


def parsed(pages: DataFrame) -> DataFrame:
    """``pages`` with arrays of their blocks in place of ``html``.

    ``paths`` and ``tokens`` name each block's path and text, ``words`` counts
    its words, and ``texts`` has the text where names choose the block, else
    null.  ``headings`` tells the headings of an article.  ``content`` is a hash
    of the texts, which copies of a page share.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, paths, tokens, words, texts, headings = [], [], [], [], [], []
            for page in batch["html"]:
                found = blocks(page.as_py() or "")
                taken = set(map(id, chosen(found)))
                texts.append([b.text if id(b) in taken else None for b in found])
                contents.append(xxhash.xxh3_64_intdigest("\0".join(filter(None, texts[-1]))) - (1 << 63))
                paths.append([b.path - (1 << 63) for b in found])
                tokens.append([text_token(b.path, b.text) - (1 << 63) for b in found])
                headings.append([b.heading and b.inside for b in found])
                words.append([b.text.count(" ") + 1 for b in found])
            numbers = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], batch["host"], pa.array(contents, pa.int64()),
                 pa.array(paths, numbers), pa.array(tokens, numbers), pa.array(words, pa.list_(pa.int32())),
                 pa.array(texts, pa.list_(pa.string())), pa.array(headings, pa.list_(pa.bool_()))],
                ["page_id", "url", "host", "content", "paths", "tokens", "words", "texts", "headings"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "host", "html").mapInArrow(
        rows, f"page_id {id_type}, url string, host string, content long, paths array<long>, tokens array<long>, "
              "words array<int>, texts array<string>, headings array<boolean>")


def host_classes(pages: DataFrame) -> DataFrame:
    """``host, classes``: the equivalence classes of each host that enough pages have.

    A class has its ``vector`` and ``members``; a member has its ``token``, its
    ``path`` and its number of ``words``, which is 0 for a path.  An occurrence
    vector is summed up as the exclusive or of a hash of page and count, so
    classes form without gathering the pages of a host.  Copies of a page count
    once, or their own text would be taken for template.
    """
    once = pages.groupBy("host", "content").agg(F.min(F.struct("paths", "tokens", "words")).alias("page"))
    as_paths = F.transform("page.paths", lambda p: F.struct(
        p.alias("token"), p.alias("path"), F.lit(0).alias("words")))
    as_texts = F.transform(F.arrays_zip("page.tokens", "page.paths", "page.words"), lambda b: F.struct(
        b["tokens"].alias("token"), b["paths"].alias("path"), b["words"].alias("words")))
    vectors = (once.select("host", "content", F.explode(F.concat(as_paths, as_texts)).alias("member"))
               .groupBy("host", "content", "member").agg(F.count("*").alias("times"))
               .groupBy("host", "member").agg(F.bit_xor(F.xxhash64("content", "times")).alias("vector"),
                                              F.count("*").alias("pages")))
    sizes = pages.select(F.col("host").alias("of"), "content").distinct().groupBy("of").agg(
        F.count("*").alias("all_pages"))
    return (vectors.where(F.col("pages") >= LEAST_PAGES).join(sizes, F.col("host") == F.col("of"))
            .where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
            .groupBy("host", "vector").agg(F.collect_list("member").alias("members"))
            .groupBy("host").agg(F.collect_list(F.struct("vector", "members")).alias("classes")))


def class_shapes(sequence: list[int], class_of: dict[int, int], sizes: dict[int, int]) -> dict[int, int | None]:
    """Order and place of each class on a page with the tokens ``sequence``, as a hash; None if it has no one order.

    A class that is still open when one around it goes on crosses that one and has no order either.
    """
    orders: dict[int, list[int]] = {}
    places: dict[int, set[tuple[int, int]]] = {}
    around: list[int] = []
    crossing = set()
    for token in sequence:
        own = class_of.get(token)
        if own is None:
            continue
        seen = orders.setdefault(own, [])
        if own in around:
            while around[-1] != own:
                crossing.add(around.pop())
        else:
            outer = around[-1] if around else 0
            places.setdefault(own, set()).add((outer, len(orders[outer]) % sizes[outer] if around else 0))
            around.append(own)
        seen.append(token)
        if len(seen) % sizes[own] == 0:
            around.pop()
    shapes = {}
    for own, seen in orders.items():
        first = seen[:sizes[own]]
        sound = (own not in crossing and len(places[own]) == 1 and len(set(first)) == sizes[own]
                 and seen == first * (len(seen) // sizes[own]))
        shapes[own] = xxhash.xxh3_64_intdigest(repr((first, places[own]))) - (1 << 63) if sound else None
    return shapes


def sound_classes(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """``of, vector`` of the classes that have the same order and place on all pages of their host."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, vectors, shapes, known = [], [], [], {}
            for at, host in enumerate(batch["host"].to_pylist()):
                if host not in known:
                    own = batch["classes"][at].as_py()
                    known[host] = ({m["token"]: c["vector"] for c in own for m in c["members"]},
                                   {c["vector"]: len(c["members"]) for c in own})
                blocks_ = zip(batch["paths"][at].as_py(), batch["tokens"][at].as_py(), strict=True)
                for vector, shape in class_shapes([t for b in blocks_ for t in b], *known[host]).items():
                    hosts.append(host), vectors.append(vector), shapes.append(shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(vectors, pa.int64()), pa.array(shapes, pa.int64())],
                ["of", "vector", "shape"])

    return (pages.select("host", "paths", "tokens").join(classes, "host").select("host", "paths", "tokens", "classes")
            .mapInArrow(rows, "of string, vector long, shape long")
            .groupBy("of", "vector").agg(F.min("shape").alias("least"), F.max("shape").alias("most"),
                                         F.count("shape").alias("sound"), F.count("*").alias("pages"))
            .where("least = most AND sound = pages").select("of", "vector"))


def host_templates(pages: DataFrame) -> DataFrame:
    """``of, template``: the text tokens that belong to the template of each host ``of``.

    A class needs two tokens, and each word of a text is one.  A class that
    isn't sound falls apart into its blocks, which count by themselves.
    """
    classes = stored(host_classes(pages), "page-classes")
    sound = sound_classes(pages, classes).withColumn("sound", F.lit(True))
    each = classes.select(F.col("host").alias("of"), F.inline("classes")).join(sound, ["of", "vector"], "left")
    counts = lambda m: (m["words"] > 0) & (
        (m["words"] > 1) | F.col("sound").isNotNull() & (F.size("members") > 1)
        | F.exists("members", lambda other: other["token"] == m["path"]))
    return (each.select("of", F.transform(F.filter("members", counts), lambda m: m["token"]).alias("texts"))
            .groupBy("of").agg(F.flatten(F.collect_list("texts")).alias("template"))
            .where(F.size("template") > 0))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page (``page_id, url, html``).

    The text is what the host's template leaves open of the article, or on a page
    without one of every block outside menus, adverts and the like.  A heading
    that articles share belongs to the text after it: it stays where that is
    open.  Blocks are joined by a space.  Null, empty and textless pages have an empty text; pages
    with no host in their URL share one template.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = stored(parsed(pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))), "blocks")
    templates = stored(host_templates(pages), "templates")
    is_open = lambda token: ~F.coalesce(F.array_contains("template", token), F.lit(False))
    blocks_ = F.arrays_zip("texts", "tokens", "headings")

    def leads_on(at: Column) -> Column:
        after = F.filter(F.slice(blocks_, at + 2, F.size("texts")), lambda b: b["texts"].isNotNull() & ~b["headings"])
        return F.coalesce(is_open(F.get(after, F.lit(0))["tokens"]) & (F.size(after) > 0), F.lit(False))

    slots = F.filter("texts", lambda text, at: text.isNotNull() & (
        is_open(F.col("tokens")[at]) | F.col("headings")[at] & leads_on(at)))
    return (pages.join(templates, F.col("host") == F.col("of"), "left")
            .select("page_id", "url", F.array_join(slots, " ").alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
