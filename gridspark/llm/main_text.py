"""Main text of web pages by removal of site templates.

Pages of one site repeat their menus, boxes and footers. Every element outside running text
gets a hash of its whole subtree, Spark counts on how many pages of a host each hash occurs,
and subtrees that recur on many of them are cut out. What the markup itself names as something
else than the article (``nav``, ``aside``, ``form``, ``class="ad"`` and the like) goes as well.

Where a page marks its article, only that is read, and its paragraphs, headings, lists and
tables stay even if other pages repeat them; other parts of it go if they recur and hold less
than half of its text. A page that consists of recurring parts alone keeps them.

A null or empty page has an empty text, a page without a host is judged by its markup alone,
repeated pages count for each other, unclosed elements end as browsers end them, and an empty
table gives an empty result. Pages are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.tables import read

#: A subtree is part of the template if it is on this many pages of its host ...
LEAST_PAGES = 3
#: ... and on this share of them, which also bounds the templates a host can have.
LEAST_SHARE = 0.1
#: Copies of each host's templates, so that the pages of one host spread over many tasks.
SPREAD = 32

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tr td th "
                  "figure figcaption".split())
UNREAD = frozenset("head script style noscript template nav aside form footer menu dialog button select "
                   "textarea iframe object svg canvas video audio".split())
#: Words in ``class``, ``id`` or ``role`` that mark an element as no part of the article.
MARKS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu "
                  "breadcrumb breadcrumbs sidebar complementary footer contentinfo comment comments disqus "
                  "cookie cookies consent notice alert popup modal newsletter subscribe share sharing social "
                  "related pagination search login".split())
#: These mark the top of a page, but inside an article its title.
TOP_MARKS = frozenset(("header", "masthead"))
ARTICLE, MAIN = "article", "main"
#: Elements whose start ends an open one that lacks its end tag; all other blocks end a paragraph.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
SCOPE = frozenset("table ul ol dl select article main".split())
#: Elements that hold no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
    (?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL | re.VERBOSE)
NAMED = re.compile(r"""(?i)(?:^|[\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""")
HIDDEN = re.compile(r"""(?i)(?:^|[\s"'])(?:hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true)""")
BODY = re.compile(r"""(?i)(?:^|[\s"'])(?:itemprop\s*=\s*["']?articleBody|role\s*=\s*["']?main\b)""")
WORD = re.compile("[a-z]+")


def marks_other(attributes: str, in_article: bool) -> bool:
    """Whether attributes say that an element is no part of the article, or is hidden."""
    words = {word for value in NAMED.findall(attributes) for word in WORD.findall(value.lower())}
    return bool(words & MARKS) or not in_article and bool(words & TOP_MARKS) or HIDDEN.search(attributes) is not None


class Page:
    """The elements of a page in order, with their text, the hash and the length of each subtree."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.marked = ["html"], [-1], [False]
        self.hashes, self.sizes = [xxhash.xxh3_64()], [0]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        self.articles = 0
        at = 0
        while (found := TAG.search(html, at)) is not None:
            if found.start() > at:
                self._text(html[at:found.start()])
            at = found.end()
            tag = found["tag"]
            if tag is None:
                continue
            tag = tag.lower()
            if found["end"]:
                if tag not in INLINE:
                    self.pieces.append((0, " "))
                self._end_open((tag,), frozenset())
                continue
            self._start(tag, found["attributes"])
            if tag in RAW:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
        if at < len(html):
            self._text(html[at:])
        while len(self.open) > 1:
            self._end()

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.pieces.append((0, " "))
            self._end_open(ENDED_BY.get(tag, ("p",)), SCOPE)
        if tag in VOID:
            return
        marked = tag in UNREAD or tag == "header" and not self.articles
        if attributes and tag not in ("html", "body"):
            marked = marked or marks_other(attributes, self.articles > 0)
            if BODY.search(attributes):
                tag = ARTICLE
        self.articles += tag in (ARTICLE, MAIN)
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.marked.append(marked)
        self.hashes.append(xxhash.xxh3_64(tag))
        self.sizes.append(0)

    def _end(self) -> None:
        node, above = self.open.pop(), self.open[-1]
        self.articles -= self.tags[node] in (ARTICLE, MAIN)
        digest = self.hashes[node].digest()
        self.hashes[node] = int.from_bytes(digest, "little", signed=True)
        if self.sizes[node]:
            self.sizes[above] += self.sizes[node]
            self.hashes[above].update(digest)

    def _end_open(self, names: tuple[str, ...], scope: frozenset[str]) -> None:
        """End the innermost open element of ``names``, if there is one within ``scope``."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in names:
                while len(self.open) > at:
                    self._end()
                return
            if tag in scope:
                return

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(text)
        node = self.open[-1]
        self.pieces.append((node, text))
        if not text.isspace():
            self.sizes[node] += len(text)
            self.hashes[node].update(text.strip().encode("utf-8", "replace"))

    def regions(self) -> tuple[list[int], list[bool]]:
        """The region of each element and whether it is left out: 0 outside, the outermost article
        (else main) element's number inside it. Without either, the whole page is one region, -1."""
        gone = [False] * len(self.tags)
        for node in range(1, len(self.tags)):
            gone[node] = gone[self.parents[node]] or self.marked[node]
        for name in (ARTICLE, MAIN):
            region = [0] * len(self.tags)
            for node in range(1, len(self.tags)):
                region[node] = region[self.parents[node]] or (node if self.tags[node] == name and not gone[node] else 0)
            if any(self.sizes[node] for node in set(region) - {0}):
                return region, gone
        return [-1] * len(self.tags), gone

    def subtrees(self, region: list[int]) -> Iterator[int]:
        """Elements that may be part of a template: with text, and no running text of an article."""
        kept = [False] * len(self.tags)
        for node in range(1, len(self.tags)):
            tag = self.tags[node]
            kept[node] = region[node] > 0 and (kept[self.parents[node]] or tag in PROSE or region[node] == node)
            inside = region[node] > 0 and (kept[node] and region[node] != node or 2 * self.sizes[node] >= self.sizes[region[node]])
            if region[node] == node:
                kept[node] = False
            elif self.sizes[node] and not inside and tag not in INLINE and tag != "body":
                yield node

    def text(self, template: frozenset[int]) -> str:
        """The page's main text without the subtrees whose hash is in ``template``."""
        region, gone = self.regions()
        cut = list(gone)
        recurring = {node for node in self.subtrees(region) if self.hashes[node] in template} if template else ()
        for node in range(1, len(self.tags)):
            cut[node] = cut[node] or cut[self.parents[node]] or node in recurring
        for left_out in (cut, gone):
            text = "".join(piece for node, piece in self.pieces if piece == " " or region[node] and not left_out[node])
            words = text.split()
            if words:
                break
        return " ".join(words)


def host(url: Column) -> Column:
    """The lower-case host of an address; null without one."""
    found = F.lower(F.regexp_extract(url, "://([^/?#]+)", 1))
    return F.when(found != "", found)


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: hashes of the subtrees that recur on the pages of each host."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch["html"].to_pylist():
                page = Page(html or "")
                # The page itself counts as a subtree, 0, that all pages share.
                found.append([0, *{page.hashes[node] for node in page.subtrees(page.regions()[0])}])
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(found, pa.list_(pa.int64()))], ["host", "subtrees"])

    counted = (pages.select(host(F.col("url")).alias("host"), "html").filter("host is not null")
               .mapInArrow(hashed, "host string, subtrees array<long>")
               .select("host", F.explode("subtrees").alias("subtree"))
               .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages"))
               .filter((F.col("subtree") == 0) | (F.col("pages") >= LEAST_PAGES)))
    found = counted.groupBy("host").agg(F.max(F.when(F.col("subtree") == 0, F.col("pages"))).alias("all"),
                                        F.collect_list(F.when(F.col("subtree") != 0, F.struct("subtree", "pages"))).alias("found"))
    return found.select("host", F.filter("found", lambda x: x["pages"] >= LEAST_SHARE * F.col("all"))["subtree"]
                        .alias("template")).filter(F.size("template") > 0)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page of ``(page_id, url, html)``."""
    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html or "").text(frozenset(template or ()))
                     for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    copies = site_templates(pages).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"),
                         F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int").alias("part"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (dealt.join(copies, ["host", "part"], "left").select("page_id", "url", "html", "template")
            .mapInArrow(read_texts, f"page_id {id_type}, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return main_texts(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
