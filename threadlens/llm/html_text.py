"""Main text of web pages by site template removal.

What a site repeats on its pages is found by counting: every element, inside an article or
not, is reduced to a hash of its subtree (tags, classes, text and how they
nest), and Spark counts on how many pages of each host it occurs; pages with the same text count
once. Subtrees that recur on many pages are template and are deleted. Elements whose tag or class already says what they are (navigation, adverts,
forms, comments, scripts ...) go on every page, so a host with few pages is clean too. Names can mislead: an article ends
the hiding that elements around it began, and a form or a box with a mere hint in its name stays if it holds most of the page's text.

An article (`article`, `main`, or their roles) is a hint only: its plain passages may rightly recur, so
they must do so on more pages to be template. Boxes in it go by the same count as those around it. The price of
counting: a plain passage that an author does repeat on that many pages of a host is deleted there too.

Pages are parsed twice, first for their hashes and then for their text, since hashes are small to shuffle and texts
aren't. An element holds an unbroken run of a page's blocks, so what a page must delete is a few block ranges.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from threadlens.sources.staging import WorkDir

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never main text, even where an article lies in them by mistake.
UNSEEN = frozenset("title script style noscript template iframe button select textarea dialog menu svg head object canvas audio "
                   "video".split())
#: Elements around the main text. An article in one of them is a teaser, but `main` is not.
BESIDE = frozenset("nav footer aside".split())
#: Elements that stand within a line; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
_WORDS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice\w*|popup|modal|"
          r"nav|navbar|navigation|menu\w*|breadcrumbs?|sidebar|side-?bar|widget\w*|complementary|header|masthead|"
          r"footer|contentinfo|comments?|disqus|respond|related|share|social|newsletter|subscribe|search)")
#: A class, id or role that names furniture, and one that has such a word in it, unless it says that there is none or one beside.
NAMED = re.compile(_WORDS + r"|comments?[-_]\w+")
HINTED = re.compile(r"(?!(?:no|has|with|without|hide)[-_])(?:.*[^a-z])?" + _WORDS + r"(?:[^a-z].*)?")
ARTICLE = frozenset({"article", "main"})
#: Names of furniture that in an article stand for its own head, with the title.
OWN_HEAD = frozenset({"header", "masthead"})
#: Elements of an article that are plain passages if they have no class, id or role.
PASSAGE = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre".split())
#: Pages with deletions up to which these are sent to all tasks, about 100 bytes each; more are joined by shuffling.
FEW_PAGES = 200_000
#: Open elements that a start tag ends: paragraphs by any block, list items and cells by their like.
ENDED_BY_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
SPACE = re.compile(r"\s+")


class _Element:
    __slots__ = ("tag", "name", "shape", "number", "main", "hidden", "guess")

    def __init__(self, tag: str, name: str, number: int, main: bool):
        self.tag, self.name, self.number, self.main = tag, name, number, main
        self.shape: list[str] = []
        #: How firmly its text is hidden: 0 not, 1 until an article, 2 until `main`, 3 for good.
        self.hidden = 0
        #: The nearest element around it that is furniture unless it holds most of the page's text; 0 if none.
        self.guess = 0


class PageReader(HTMLParser):
    """Blocks of text of one page, each with the number of the element around it, and subtree hashes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("", "", 0, False)]
        self.open: Counter[str] = Counter()
        #: By element number: hash of the subtree (0: never template), whether it is a plain passage, the element around it.
        self.hashes, self.plain, self.parents = [0], [False], [0]
        self.blocks: list[tuple[str, int]] = []
        self.guesses: list[int] = []
        #: The next guess around each guessed element.
        self.around_guess: dict[int, int] = {}
        self.parts: list[str] = []

    def parse_html_declaration(self, i: int) -> int:
        """Read on behind a declaration that the parser does not know."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts.clear()
        if text:
            self.blocks.append((text, self.stack[-1].number))
            self.guesses.append(self.stack[-1].guess)

    def close(self) -> None:
        super().close()
        self.end_block()
        while len(self.stack) > 1:
            self.pop()
        held = dict.fromkeys(self.around_guess, 0)
        for (text, _), guess in zip(self.blocks, self.guesses):
            if guess:
                held[guess] += len(text)
        for guess in sorted(held, reverse=True):  # inner elements have higher numbers
            if self.around_guess[guess]:
                held[self.around_guess[guess]] += held[guess]
        most, stays = sum(len(text) for text, _ in self.blocks) / 2, {0: True}
        for guess in sorted(held):
            stays[guess] = held[guess] > most and stays[self.around_guess[guess]]
        self.blocks = [b for b, guess in zip(self.blocks, self.guesses) if stays[guess]]

    def elements(self) -> list[tuple[int, bool, int, int]]:
        """Hash, kind and first and last block of every element that holds blocks."""
        first, last = {}, {}
        for i, (_, number) in enumerate(self.blocks):
            first.setdefault(number, i)
            last[number] = i
        for number in range(len(self.parents) - 1, 0, -1):
            if number in first:
                around = self.parents[number]
                first[around] = min(first[number], first.get(around, first[number]))
                last[around] = max(last[number], last.get(around, last[number]))
        return [(self.hashes[n], self.plain[n], first[n], last[n]) for n in sorted(first) if self.hashes[n]]

    def pop(self) -> None:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        shape = f"<{element.tag} {element.name}>" + "".join(element.shape)
        digest = hashlib.blake2b(shape.encode(errors="replace"), digest_size=8).hexdigest()
        if element.tag not in ("html", "body"):
            self.hashes[element.number] = int(digest, 16) - (1 << 63)
            self.plain[element.number] = element.main and element.tag in PASSAGE and not element.name
        self.stack[-1].shape.append(digest)

    def hide(self, element: _Element, attrs: dict[str, str]) -> None:
        """Settle whether the text of a new element is hidden, by what is around it and by its own tag and names."""
        around, names = self.stack[-1], element.name.split()
        element.hidden, element.guess = around.hidden, around.guess
        starts = element.tag in ARTICLE or element.main and not around.main
        if starts and not self.open["article"]:
            # Comments are often marked up as articles.
            if not any(n.startswith("comment") for n in names) and around.hidden <= (2 if element.tag == "main" else 1):
                element.hidden, element.guess = 0, 0
            return
        if element.tag in UNSEEN:
            element.hidden = 3
        elif element.tag in BESIDE:
            element.hidden = max(element.hidden, 2)
        elif element.tag in ("html", "body"):
            return
        elif element.main:
            # Headings and sections have ids made of their titles, and an article's header has its title.
            names = f"{attrs.get('class', '')} {attrs.get('role', '')}".split()
            if any(NAMED.fullmatch(n) for n in names if n not in OWN_HEAD):
                element.hidden = max(element.hidden, 1)
            elif element.tag == "form":
                self.guess_at(element)
        elif element.tag == "header" or any(map(NAMED.fullmatch, names)):
            element.hidden = max(element.hidden, 1)
        elif element.tag == "form" or any(map(HINTED.fullmatch, names)):
            if element.tag in INLINE:
                element.hidden = max(element.hidden, 1)
            else:
                self.guess_at(element)

    def guess_at(self, element: _Element) -> None:
        self.around_guess[element.number] = element.guess
        element.guess = element.number

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
            ends = ENDED_BY_LIKE.get(tag, {"p"})
            at = len(self.stack) - 1
            while at > 0 and (self.stack[at].tag in INLINE or self.stack[at].tag == "p") and self.stack[at].tag not in ends:
                at -= 1
            if at > 0 and self.stack[at].tag in ends:
                while len(self.stack) > at:
                    self.pop()
        own = {k: v.lower() for k, v in attrs if k in ("class", "id", "role") and v}
        named = " ".join(own.values())
        main = self.stack[-1].main or tag in ARTICLE or named in ARTICLE or own.get("role") in ARTICLE
        element = _Element(tag, named, len(self.hashes), main)
        self.hide(element, own)
        self.hashes.append(0)
        self.plain.append(False)
        self.parents.append(self.stack[-1].number)
        self.stack.append(element)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.open[tag]:
            return
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag == tag:
                while len(self.stack) > at:
                    self.pop()
                return
            if tag in INLINE and self.stack[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.stack[-1].shape.append(SPACE.sub(" ", data))
        if not self.stack[-1].hidden:
            self.parts.append(data)


def read_page(html: str) -> PageReader:
    page = PageReader()
    page.feed(html)
    page.close()
    return page


def _elements(page: PageReader) -> dict:
    """What is counted of a page: the elements that hold its text, and a hash of that text."""
    whole = hashlib.blake2b("\n".join(text for text, _ in page.blocks).encode(errors="replace"), digest_size=8).digest()
    return {"page": int.from_bytes(whole, "little", signed=True),
            "elements": [dict(zip(("hash", "plain", "first", "last"), e)) for e in page.elements()]}


def _texts(page: PageReader) -> dict:
    return {"blocks": [text.encode(errors="replace").decode() for text, _ in page.blocks]}


def _parsed(pages: DataFrame, keep: str, take: Callable[[PageReader], dict], schema: str) -> DataFrame:
    """The columns of `keep` and what `take` reads from every page."""
    added = {field.name: field.dataType for field in T.StructType.fromDDL(schema).fields}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = [take(read_page(h or "")) for h in batch["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), *(pa.array([r[name] for r in rows], to_arrow_type(t)) for name, t in added.items())],
                    names=[*kept, *added])

    kept = keep.split()
    fields = [f for f in pages.schema.fields if f.name in kept]
    kept = [f.name for f in fields]
    return pages.mapInArrow(parse, T.StructType([*fields, *(T.StructField(n, t) for n, t in added.items())]))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 least_pages: int = 20, least_pages_plain: int = 100) -> DataFrame:
    """The main text of every page: its blocks in order, one per line, white space within a block made one space.

    An element is template if its subtree occurs on at least `least_pages` pages of its host; for a plain passage
    of an article it takes `least_pages_plain`. Returns id, url, `text` (empty if there is none) and
    `n_chars`. NULL html is an empty page; pages without a host form one. Repeated pages get a row each. Markup that can't be
    read is skipped. Other columns are ignored.
    """
    work = WorkDir(pages.sparkSession, "html-text")
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"),
                        host.alias("host"), F.xxhash64(id_col, url_col, html_col).alias("key"))
    counted = work.write(_parsed(
        rows, "id key host", _elements, "page long, elements array<struct<hash: long, plain: boolean, first: int, last: int>>"
    ).select("id", "key", "host", "page", F.inline("elements")), "elements")
    template = (
        counted.select("host", "hash", "plain", "page").distinct().groupBy("host", "hash", "plain").agg(F.count("*").alias("n"))
        .filter(F.col("n") >= F.when(F.col("plain"), least_pages_plain).otherwise(least_pages)).drop("n")
    )
    deleted = work.write(
        counted.join(template, ["host", "hash", "plain"]).groupBy(F.col("id").alias("of_id"), F.col("key").alias("of_key"))
        .agg(F.collect_set(F.struct("first", "last")).alias("ranges")), "deleted")
    if deleted.count() <= FEW_PAGES:
        deleted = F.broadcast(deleted)
    texts = _parsed(rows, "id url key", _texts, "blocks array<string>").join(
        deleted, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")), "left")
    stays = F.filter("blocks", lambda _, i: ~F.exists("ranges", lambda r: i.between(r["first"], r["last"])))
    text = F.array_join(F.when(F.col("ranges").isNull(), F.col("blocks")).otherwise(stays), "\n")
    return texts.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text")
    ).withColumn("n_chars", F.char_length("text").cast("long"))
