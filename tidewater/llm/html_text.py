"""Main text of web pages, with each host's boilerplate found by sorting its suffixes.

The words of a host's pages form one stream, and the places of that stream are
put in the order of the text that follows them.  Places that agree on a number
of words lie side by side there, so a passage that many different pages have is
one stretch of that order.  What such passages cover is boilerplate.  A
quotation is in few pages and stays, and copies of a page count as one page.

Markup settles what repetition cannot: scripts, menus, adverts, comments and the
like are never text even where they are unique.  An article is what its
publisher marked as text, so it loses only whole blocks that at least half the
host's pages have, and never a heading.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path

#: Comments, elements whose content is never text, declarations, and tags with name and attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|iframe|svg|math|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)(?:>|\Z)""", re.I | re.S)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("nav footer aside form button dialog menu".split())
#: Names in class, id and role attributes that mark a part of the page as no text of its own.
NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "copyright footer header menu nav navbar navigation newsletter notice notices popup promo related "
                  "respond share sharing sidebar social sponsored subscribe widget complementary contentinfo "
                  "site-header site-footer main-nav nav-menu cookie-banner cookie-notice related-posts share-buttons".split())
#: Words that mean the same as a part of a class name, as in reader-comments, unless it begins with one of the others.
NAME_PARTS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie menu navbar "
                       "newsletter promo sidebar sponsored".split())
ABOUT_OTHERS = frozenset("has no with without is".split())
#: Elements whose names describe the page, such as has-sidebar, and not a part of it.
WHOLE_PAGE = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)"
#: Words that a passage must have in common with other pages' to count as repeated.
PASSAGE_WORDS = 8
#: Different pages of a host that must have a passage for it to be boilerplate: so many, and such a share,
#: outside articles and in them.
LEAST_PAGES, LEAST_SHARE, LEAST_SHARE_IN_ARTICLES = 3, 0.1, 0.5
#: Characters of pages whose words one task sorts; a host with more is dealt to several tasks, as long as each gets
#: this many different pages: in a part of few, a single page is a tenth, and all its passages would be counted.
SORTED_CHARS, PART_PAGES = 4_000_000, 100


def _names(attributes: str, pattern: re.Pattern) -> set[str]:
    return {x for value in pattern.findall(attributes) for x in re.split(r"[\s\"']+", value.lower()) if x}


def no_text_by_name(element: str, attributes: str) -> bool:
    """Whether class, id or role say that an element is a menu, an advert, comments or the like."""
    names = _names(attributes, NAMED)
    if element in WHOLE_PAGE:  # a reader's comment may be an article of its own
        return element == "article" and "comment" in names
    if not names.isdisjoint(NAMES):
        return True
    parts = [re.split("[-_]+", x) for x in _names(attributes, CLASS)]
    return any(x[0] not in ABOUT_OTHERS and not NAME_PARTS.isdisjoint(x) for x in parts)


def page_blocks(source: str) -> tuple[list[str], list[str], list[bool]]:
    """Text blocks in the article and outside it, and which of the article's are headings.

    Parts that markup says are no text are left out.
    """
    article: list[str] = []
    outside: list[str] = []
    headings: list[bool] = []
    path: list[tuple[str, bool, bool]] = []  # open elements: name, no text, in an article
    block: list[str] = []
    position, dropped, inside = 0, False, False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if not text or dropped:
            return
        (article if inside else outside).append(text)
        if inside:
            headings.append(any(name in HEADINGS for name, _, _ in path))

    for found in MARKUP.finditer(source):
        block.append(source[position:found.start()])
        position = found.end()
        name = (found[3] or "").lower()
        if not name or name in INLINE and not (found[4] and NAMED.search(found[4])) and not any(
                name == x for x, _, _ in path[-1:]):
            continue
        if name in VOID:
            if name in ("br", "hr"):
                end_block()
            continue
        if found[2]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == name:
                    if name not in INLINE or path[depth][1]:
                        end_block()
                    del path[depth:]
                    break
            else:
                if name not in INLINE:
                    end_block()
        else:
            no_text = (dropped or name in NEVER_TEXT or name == "header" and not inside
                       or no_text_by_name(name, found[4]))
            if name not in INLINE or no_text != dropped:
                end_block()
            if name in ("p", "li") and path and path[-1][0] == name:
                path.pop()
            path.append((name, no_text, inside or name in ("article", "main")))
        dropped, inside = path[-1][1:] if path else (False, False)
    block.append(source[position:])
    end_block()
    return article, outside, headings


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (page_id, url, host, html) to the text blocks of each page; ``headings`` is null without an article."""
    for batch in batches:
        texts, marks = [], []
        for source in batch.column("html"):
            article, outside, headings = page_blocks(source.as_py() or "")
            texts.append(article or outside)
            marks.append(headings if article else None)
        yield pa.record_batch([
            batch.column("page_id"), batch.column("url"), batch.column("host"),
            pa.array(texts, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.bool_()))],
            names=["page_id", "url", "host", "blocks", "headings"])


def passages(words: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """The rank of the first ``length`` words from each place on; -1 where fewer are left.

    Each step sorts the suffixes by up to twice as many words as the last one.
    """
    rank, done = words, 1
    while done < length:
        step = min(done, length - done)
        following = np.concatenate((rank[step:], np.zeros(step, rank.dtype)))[:len(rank)]
        rank = np.unique(rank * (following.max(initial=0) + 1) + following, return_inverse=True)[1]
        done += step
    return np.where(left >= length, rank, -1)


def _different(pages: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The different pages of each host, and which of them every row is."""
    numbers: dict[tuple, int] = {}
    copy = np.array([numbers.setdefault((host, tuple(blocks), headings and tuple(headings)), len(numbers))
                     for host, blocks, headings in zip(*(pages.column(x).to_pylist() for x in ("host", "blocks", "headings")),
                                                       strict=True)], np.int64)
    return pages.take(np.unique(copy, return_index=True)[1]), copy


class Places(NamedTuple):
    """Where passages begin in texts that follow each other."""
    words: pa.DictionaryArray
    block_words: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    #: The same number for the same words of the same host.
    passage: np.ndarray


def find_places(hosts: list[str], blocks: pa.Array, length: int) -> Places:
    """Places with at least ``length`` words of their text from there on."""
    split = pc.split_pattern(pc.list_flatten(blocks), " ")
    words = pc.list_flatten(split).dictionary_encode()
    block_words = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    last_block = np.cumsum(pc.list_value_length(blocks).to_numpy(zero_copy_only=False))
    ends = np.append(0, np.cumsum(block_words))[last_block]
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    numbers: dict[str, int] = {}
    host = np.array([numbers.setdefault(x, len(numbers)) for x in hosts], np.int64)
    rank = passages(words.indices.to_numpy().astype(np.int64), ends[text] - np.arange(len(words)), length)
    starts = np.flatnonzero(rank >= 0)
    passage = np.unique(rank[starts] * len(numbers) + host[text[starts]], return_inverse=True)[1]
    return Places(words, block_words, starts, text[starts], passage)


def pages_with(places: Places, texts: int) -> np.ndarray:
    """How many of the first ``texts`` texts have each passage."""
    own = places.text < texts
    pairs = np.unique(places.passage[own] * texts + places.text[own])
    return np.bincount(pairs // max(texts, 1), minlength=places.passage.max(initial=-1) + 1)


def _with_listed(pages: pa.Table, listed: pa.Table, length: int) -> tuple[Places, np.ndarray]:
    """The places of pages followed by listed passages, and the number of each of these."""
    blocks = pa.chunked_array([*pages.column("blocks").chunks, *(
        pa.array([[x] for x in chunk.to_pylist()], pa.list_(pa.string())) for chunk in listed.column("passage").chunks)])
    places = find_places(pages.column("host").to_pylist() + listed.column("host").to_pylist(), blocks.combine_chunks(), length)
    return places, places.passage[places.text >= pages.num_rows]


def _common_passages(length: int):
    """Map a part of the pages to the passages that enough of its different pages have."""
    def run(pages: pa.Table) -> pa.Table:
        pages, _ = _different(pages)
        hosts = pages.column("host").to_pylist()
        places = find_places(hosts, pages.column("blocks").combine_chunks(), length)
        of_host = Counter(hosts)
        parts = pages.column("parts").to_numpy()
        least = np.maximum(np.array([of_host[x] for x in hosts]) * LEAST_SHARE - 1e-9, np.where(parts == 1, LEAST_PAGES, 1))
        first = np.unique(places.passage, return_index=True)[1]
        first = first[pages_with(places, len(hosts)) >= least[places.text[first]]]
        return pa.table({
            "host": pa.array([hosts[k] for k in places.text[first]], pa.string()), "parts": parts[places.text[first]],
            "passage": pa.array([" ".join(places.words[k:k + length].to_pylist()) for k in places.starts[first].tolist()],
                                pa.string())})
    return run


def _count_passages(length: int):
    """Map a part of the pages, and passages, to how many of its different pages have each, and how many there are."""
    def run(pages: pa.Table, listed: pa.Table) -> pa.Table:
        held = of_host = np.zeros(listed.num_rows, np.int64)
        if listed.num_rows and pages.num_rows:
            pages, _ = _different(pages)
            places, numbers = _with_listed(pages, listed, length)
            held = pages_with(places, pages.num_rows)[numbers]
            hosts = Counter(pages.column("host").to_pylist())
            of_host = np.array([hosts[x] for x in listed.column("host").to_pylist()], np.int64)
        return listed.select(["host", "parts", "passage"]).append_column("held", pa.array(held)).append_column(
            "pages", pa.array(of_host))
    return run


def _own_text(length: int):
    """Map a part of the pages, and their hosts' repeated passages, to texts without boilerplate."""
    def run(pages: pa.Table, listed: pa.Table) -> pa.Table:
        different, copy = _different(pages) if pages.num_rows else (pages, np.zeros(0, np.int64))
        blocks_of, headings_of = (different.column(x).to_pylist() for x in ("blocks", "headings"))
        if listed.num_rows and pages.num_rows:
            places, numbers = _with_listed(different, listed, length)
            held, of_host = np.zeros((2, places.passage.max() + 1), np.int64)
            held[numbers], of_host[numbers] = listed.column("held").to_numpy(), listed.column("pages").to_numpy()
            share = np.array([LEAST_SHARE if x is None else LEAST_SHARE_IN_ARTICLES for x in headings_of])
            page = places.text < len(share)
            starts, passage = places.starts[page], places.passage[page]
            least = np.maximum(LEAST_PAGES, np.ceil(of_host[passage] * share[places.text[page]] - 1e-9))
            starts = starts[held[passage] >= least]
            size = len(places.words) + 1
            covered = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + length, minlength=size)) > 0
            block_words = places.block_words.tolist()
        else:
            covered, block_words = None, []

        texts, at, number = [], 0, 0
        for blocks, headings in zip(blocks_of, headings_of, strict=True):
            if covered is None:
                texts.append(" ".join(blocks))
                continue
            kept = []
            for k, block in enumerate(blocks):
                own = ~covered[at:at + block_words[number]]
                at, number = at + len(own), number + 1
                if own.all() or headings and (headings[k] or own.any()):
                    kept.append(block)
                elif own.any():
                    kept.append(" ".join(word for word, stays in zip(block.split(" "), own, strict=True) if stays))
            texts.append(" ".join(kept or (blocks if headings else [])))
        return pa.table({"page_id": pages.column("page_id"), "url": pages.column("url"),
                         "text": pa.array([texts[k] for k in copy], pa.string())})
    return run


def extract_text(pages: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    ``pages`` has (page_id, url, html); other columns are ignored.  The text of
    a page is its article (``article`` or ``main`` element), or without one what
    stands outside menus, adverts and similar parts.  Passages of at least
    ``passage_words`` words that a tenth of the host's different pages have are
    removed from it.  An article loses only whole blocks that half of them have,
    no heading, and never all of its text.  Character references are decoded, white space
    inside a block becomes one space, and blocks are joined by one space in page
    order.  A null or empty page gives an empty text, a repeated row is returned
    as often as it occurs, and an empty table gives an empty result.

    A large host's pages are dealt to several tasks, which changes no text: a
    passage that a tenth of all its pages have is in a tenth of some part's, so
    each part names such passages, and all parts then count those named.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "page-text")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.select("page_id", "url").schema)
    host = F.lower(F.coalesce(F.regexp_extract("url", HOST, 1), F.lit("")))
    with_host = pages.select("page_id", "url", host.alias("host"), "html")
    with_host.groupBy("host").agg(F.sum(F.length("html")).alias("chars"), F.approx_count_distinct("html").alias("pages")) \
        .write.parquet(f"{path}/hosts")
    hosts = spark.read.parquet(f"{path}/hosts")
    total = hosts.agg(F.sum("chars")).first()[0] or 0
    parts = F.ceil(F.least(F.col("chars") / SORTED_CHARS, F.col("pages") / PART_PAGES))
    large = hosts.select("host", parts.alias("parts")).where("parts > 1")
    # Small hosts share a task; their passages are told apart there.
    group = F.pmod(F.xxhash64("host"), F.lit(max(64, total // SORTED_CHARS * 4))).alias("group")
    dealt = (with_host.mapInArrow(_read_pages, f"{types}, host string, blocks array<string>, headings array<boolean>")
             .join(F.broadcast(large), "host", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))).select(
                 "page_id", "url", "host", "blocks", "headings", "parts", group,
                 F.pmod(F.xxhash64("blocks"), F.col("parts")).alias("part")).groupBy("group", "part"))

    def to_all_parts(passages: DataFrame):
        part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
        return passages.select("*", group, part).groupBy("group", "part")

    listed = "host string, parts long, passage string"
    common = dealt.applyInArrow(_common_passages(passage_words), listed).distinct()
    counted = (dealt.cogroup(to_all_parts(common)).applyInArrow(_count_passages(passage_words), f"{listed}, held long, pages long")
               .groupBy("host", "parts", "passage").agg(F.sum("held").alias("held"), F.sum("pages").alias("pages"))
               .where((F.col("held") >= LEAST_PAGES) & (F.col("held") >= F.col("pages") * LEAST_SHARE - 1e-6)))
    found = dealt.cogroup(to_all_parts(counted)).applyInArrow(_own_text(passage_words), f"{types}, text string")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def extract_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
