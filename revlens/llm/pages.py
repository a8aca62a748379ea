"""Main text of web pages: marked parts are told by their markup, the rest by what a site repeats.

A site's menus and notices are the word sequences that many of its pages share.  They are what a
suffix array over the site's pages, one after the other, shows side by side.  Here Spark does its
sorting: each suffix is cut to the RUN words that decide whether it belongs to a repetition and is
grouped with its equals of the same site, so that no site, however large, is held in one place.
Overlapping repeated runs add up to the long repeated sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import BROADCAST_IDS, only_ids, saved, table
from revlens.llm.words import mixed, shingle_hashes, slices, text_bytes, word_hashes

#: Words of a run, pages of a site that must share it, and the share of a block's words in such runs from which the block goes.
RUN, PAGES, COVERED = 4, 3, 0.8

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements without text for readers, elements around the article, and elements that hold it.
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video".split())
AROUND = frozenset("nav footer aside form menu dialog button select textarea fieldset".split())
ARTICLE = frozenset(("article", "main"))
#: First or last words of class names and ids, and roles, that mark menus, notices, adverts and comments.
MARKS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav navbar
                  navigation newsletter notice notices pagination pager popup promo related share sharing sidebar social sponsor sponsored subscribe
                  toolbar complementary contentinfo search alert""".split())
#: Elements that an end tag inside them doesn't reach beyond, and start tags that end an open element of their kind.
HOLDERS = frozenset("html body div section table ul ol dl td th blockquote header figure".split()) | AROUND | ARTICLE
ENDS_ITSELF = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",)}


class PageBlocks(HTMLParser):
    """Splits a page into blocks of text, each with its zone: "article", "around" it, or "open" where the markup doesn't tell."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.path: list[tuple[str, str]] = [("", "open")]
        self.counts = Counter()
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((text, self.path[-1][1]))

    def zone(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        outer = self.path[-1][1]
        if outer == "unseen" or tag in UNSEEN:
            return "unseen"
        if outer == "around" or tag in AROUND or (tag == "header" and outer != "article"):
            return "around"
        names = [name for key, value in attributes if key in ("class", "id", "role") and value for name in value.lower().split()]
        if tag in ARTICLE or tag in ("html", "body"):
            marked = any(name in MARKS for name in names) and tag == "article"
        else:
            marked = any(word in MARKS for name in names for word in (name.replace("_", "-").split("-")[0], name.replace("_", "-").split("-")[-1]))
        if marked:
            return "around"
        return "article" if tag in ARTICLE or "main" in [value for key, value in attributes if key == "role"] else outer

    def leave(self, tags: tuple[str, ...]) -> None:
        """Close the innermost open element among ``tags`` and all in it, unless another kind of holder lies between."""
        if not any(self.counts[tag] for tag in tags):
            return
        for at in range(len(self.path) - 1, 0, -1):
            tag = self.path[at][0]
            if tag in tags:
                self.counts.subtract(name for name, _ in self.path[at:])
                del self.path[at:]
                return
            if tag in HOLDERS and not HOLDERS.intersection(tags):
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.leave(ENDS_ITSELF.get(tag, ("p",)))
        if tag not in VOID:
            zone = self.zone(tag, attributes)
            if zone != self.path[-1][1]:
                self.end_block()
            self.path.append((tag, zone))
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE or any(name == tag and zone != self.path[-2][1] for name, zone in self.path[-1:]):
            self.end_block()
        self.leave((tag,))

    def handle_data(self, data: str) -> None:
        if self.path[-1][1] != "unseen":
            self.parts.append(data)


def _runs(streams: list[str], sites: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of RUN words and its site, and where each stream's runs begin."""
    runs, bounds = shingle_hashes(*word_hashes(*text_bytes(pa.array(streams, pa.string()))), RUN)
    places, edges = word_hashes(*text_bytes(pa.array([site or "-" for site in sites], pa.string())))
    return mixed(runs ^ np.repeat(places[edges[:-1]], np.diff(bounds)), 9), bounds


def _repeatable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs outside the articles, each with a hash of its page's whole text; ``page`` is null where no block is open."""
    for batch in slices(batches, 2):
        pages = [PageBlocks(html or "").blocks for html in batch.column(2).to_pylist()]
        runs, bounds = _runs([" ".join(text for text, zone in blocks if zone != "article") for blocks in pages], batch.column(1).to_pylist())
        owner = np.repeat(np.arange(len(pages)), np.diff(bounds))
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        first = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))[:len(runs)]
        runs, owner = runs[first], owner[first]
        words, ends = word_hashes(*text_bytes(pa.array([" ".join(text for text, _ in blocks) for blocks in pages], pa.string())))
        sums = np.append(np.uint64(0), np.cumsum(mixed(words * (np.arange(len(words), dtype=np.uint64) - np.repeat(ends[:-1], np.diff(ends)).astype(np.uint64) + np.uint64(1)))))
        content = sums[ends[1:]] - sums[ends[:-1]]
        open_ = np.array([any(zone == "open" for _, zone in blocks) for blocks in pages], bool)
        ids = batch.column(0).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(content[owner].view(np.int64)),
                                          pa.array(ids.to_numpy(), mask=~open_[owner])], ["run", "content", "page"])


def _main_text(blocks: list[tuple[str, str]], site: str, repeated: set[int]) -> str:
    """The article's blocks, and open ones that aren't mostly repeated; a page that would be left empty keeps its open blocks."""
    keep = {i for i, (_, zone) in enumerate(blocks) if zone != "around"}
    if repeated:
        stream = [(i, text) for i, (text, zone) in enumerate(blocks) if zone != "article"]
        runs, _ = _runs([" ".join(text for _, text in stream)], [site])
        sizes = [len(word_hashes(*text_bytes(pa.array([text])))[0]) for _, text in stream]
        covered = np.zeros(sum(sizes), bool)
        for place in np.flatnonzero(np.isin(runs.view(np.int64), list(repeated))):
            covered[place:place + RUN] = True
        shares = {i: part.mean() for (i, _), part in zip(stream, np.split(covered, np.cumsum(sizes)[:-1])) if len(part)}
        keep = {i for i in keep if shares.get(i, 0) < COVERED} or keep
    return "\n".join(text for i, (text, _) in enumerate(blocks) if i in keep)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 3):
        texts = [_main_text(PageBlocks(html or "").blocks, site, set(repeated or ()))
                 for site, html, repeated in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by newlines in page order.  Text in ``article`` or ``main`` is kept, whether other
    pages repeat it or not.  Menus, footers, side bars, forms, adverts, notices and comments go where
    elements, class names, ids or roles mark them.  Of all other text, those blocks go whose words
    lie mostly in runs that at least PAGES different pages of the site have outside their articles.

    A null page has an empty text; a null url is a site of its own kind; copies of a page count as
    one page, and each gives a row.  Other columns are not read, and an empty table gives an empty result.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).alias("html"))
    rows = rows.select("page_id", "url", F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("site"), "html",
                       F.xxhash64("page_id", "url", "html").alias("page"))
    runs = saved(rows.select("page", "site", "html").mapInArrow(_repeatable, "run long, content long, page long"))
    common = saved(runs.select("run", "content").distinct().groupBy("run").count().where(F.col("count") >= PAGES).select("run"))
    found = saved(only_ids(runs.where("page is not null").select("run", "page"), common, "run").groupBy("page").agg(F.collect_set("run").alias("repeated")))
    few = (found.agg(F.sum(F.size("repeated") + 1)).first()[0] or 0) <= BROADCAST_IDS
    return (rows.join(F.broadcast(found) if few else found, "page", "left").select("page_id", "url", "site", "html", "repeated")
            .mapInArrow(_extracted, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(table(spark, folder, "pages"))
