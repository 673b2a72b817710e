"""Main text of web pages: markup to text blocks, then differencing between neighbouring pages.

Pages of a host are put in URL path order and each is compared with its nearest neighbour.
The longest common subsequence of their blocks is what a site repeats on its pages, and those
blocks go.  Pages of a host with the same text, such as ``/a`` and ``/a?ref=x``, are one page here.
Blocks inside an article are its own text and stay even if a neighbour carries the
same article; blocks in menus, adverts, forms and the like go on any page.
"""

from __future__ import annotations

import html as markup
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = ("script", "style", "noscript", "template", "iframe", "textarea", "title", "svg")
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
MAIN = frozenset(("article", "main"))
OUTSIDE = frozenset("nav footer aside form menu dialog button select head object audio video canvas".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Classes, ids and roles of page furniture that also stand on wrappers around a whole page with such a part.
LAYOUT = frozenset(
    "banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav navbar navigation notice "
    "notices popup sidebar social toolbar".split()
)
FURNITURE = LAYOUT | frozenset(
    "ad ads advert advertisement advertising comment comments disqus newsletter promo promoted related replies reply "
    "share sharing sponsor sponsored subscribe widget".split()
)
#: Words that a name of page furniture may have besides, as in ``site-footer`` or ``ad-slot-2``.
BESIDES = frozenset(
    "area articles bar block bottom box button buttons column container first global group header inner item items left "
    "links list main outer page panel post posts primary right row secondary section site slot top unit wrap wrapper".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:(script|style|noscript|template|iframe|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-zA-Z][^\s/<>]*)|[!?])",
    re.S | re.I,
)
_EDGE = re.compile("[>\"']")
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_WORD = re.compile(r"[a-z]+")

DROPPED, OPEN, ARTICLE = 0, 1, 2
#: While a page is read: text in a form, in a layout wrapper, and in an article inside one of them.
IN_FORM, IN_LAYOUT, INNER_ARTICLE = 3, 4, 5


def _furniture(attributes: str) -> set[str]:
    """The furniture words of classes, ids and roles that as a whole name page furniture."""
    found: set[str] = set()
    for value in _NAMES.findall(attributes):
        for name in value.lower().split():
            words = set(_WORD.findall(name))
            if words <= FURNITURE | BESIDES:
                found |= words & FURNITURE
    return found


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of each tag; comments, scripts and the like have no name.

    A tag ends at the first ``>`` outside quotes.  Where one has no end, the quotes and ends
    looked at are remembered, so that no other tag goes the same way again and the time
    grows with the length of the page, however badly it is formed.
    """
    edges = [m.start() for m in _EDGE.finditer(page)]
    last_end, futile, at = page.rfind(">"), set(), 0

    def end_of_tag(place: int) -> int:
        passed = []
        while (i := bisect_left(edges, place)) < len(edges) and i not in futile:
            if page[edges[i]] == ">":
                return edges[i] + 1
            passed.append(i)
            place = page.find(page[edges[i]], edges[i] + 1) + 1
            if not place:
                break
        futile.update(passed)
        return 0

    while (start := page.find("<", at)) >= 0:
        found = _MARKUP.match(page, start)
        at = start + 1
        if not found and page[at : at + 1] != "/":
            continue
        slash, name = (found[2], found[3]) if found and found[3] else ("", "")
        if name:
            end = end_of_tag(found.end())
        elif found and found.end() > start + 2:
            end = found.end()
        else:
            end = page.find(">", at) + 1 if found and start < last_end else 0
        if not end and start > last_end and page[at] != "?" and page.find("<", at) < 0:
            end, name = len(page), ""
        if end:
            yield start, end, slash, name.lower(), page[found.end() : end - 1] if name else ""
            at = end


def page_blocks(page: str | None) -> list[tuple[str, int]]:
    """Text blocks in page order, each ``DROPPED`` (page furniture), ``ARTICLE`` or ``OPEN``.

    An article in a form or layout wrapper counts if the page has none elsewhere, and other
    text in a form if the page has no text elsewhere: then they are around the whole page.
    Character references are decoded and white space inside a block is one space.  Unclosed
    elements end with the element around them.
    """
    blocks: list[tuple[str, int]] = []
    held: list[str] = []
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    kind, at, page = OPEN, 0, page or ""

    def close_block() -> None:
        text = " ".join(markup.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((text, kind))

    for start, end, slash, name, attributes in _tags(page):
        held.append(page[at:start])
        at = end
        if not name:
            continue
        if name in BLOCKS:
            close_block()
        elif name == "br":
            held.append(" ")
        if slash:
            depth = len(stack) - 1 if opened[name] else -1
            while depth >= 0 and stack[depth][0] != name and (name in BLOCKS or stack[depth][0] not in BLOCKS):
                depth -= 1
            if depth >= 0 and stack[depth][0] == name:
                kind = stack[depth][1]
                opened.subtract(open_name for open_name, _ in stack[depth:])
                del stack[depth:]
        elif name not in VOID and not attributes.endswith("/"):
            if name == "p" and stack and stack[-1][0] == "p":
                kind = stack.pop()[1]
                opened["p"] -= 1
            inner, around = kind, kind in (OPEN, IN_FORM, IN_LAYOUT)
            if name in MAIN and around:
                inner = ARTICLE if kind == OPEN or name == "main" else INNER_ARTICLE
            marks = set() if name in HEADINGS or name in ("html", "body", *MAIN) else _furniture(attributes)
            if name in OUTSIDE or (name == "header" and around) or marks:
                if name not in BLOCKS and inner != DROPPED:
                    close_block()
                if name == "form" and around:
                    inner = IN_FORM if kind == OPEN else kind
                else:
                    inner = IN_LAYOUT if around and name not in OUTSIDE and name != "header" and marks <= LAYOUT else DROPPED
            stack.append((name, kind))
            opened[name] += 1
            kind = inner
    held.append(page[at:])
    close_block()
    kinds = {kind for _, kind in blocks}
    final = {IN_LAYOUT: DROPPED, INNER_ARTICLE: DROPPED if ARTICLE in kinds else ARTICLE}
    final[IN_FORM] = DROPPED if kinds & {OPEN, ARTICLE, INNER_ARTICLE} else OPEN
    return [(text, final.get(kind, kind)) for text, kind in blocks]


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    last = 0
    while last < min(len(a), len(b)) - first and a[-1 - last] == b[-1 - last]:
        last += 1
    where: dict[int, list[int]] = {}
    for j in range(len(b) - last - 1, first - 1, -1):
        where.setdefault(b[j], []).append(j)
    tails: list[int] = []
    ends: list[tuple] = []
    for i in range(first, len(a) - last):
        for j in where.get(a[i], ()):
            k = bisect_left(tails, j)
            link = (i, ends[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                ends.append(link)
            elif j < tails[k]:
                tails[k], ends[k] = j, link
    middle, link = [], ends[-1] if ends else None
    while link:
        middle.append(link[0])
        link = link[1]
    return [*range(first), *middle[::-1], *range(len(a) - last, len(a))]


def _own(page: str | None) -> list[tuple[str, int]]:
    return [block for block in page_blocks(page) if block[1] != DROPPED]


def _hashes(blocks: list[tuple[str, int]]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(text) - (1 << 63) for text, _ in blocks]


def _key(host: str | None, hashes: list[int]) -> int:
    """The same for all pages of a host with the same blocks."""
    return xxhash.xxh3_64_intdigest((host or "").encode() + b"\0" + np.array(hashes, np.int64).tobytes()) - (1 << 63)


def _block_hashes(pages: DataFrame) -> DataFrame:
    """``_key, _host, _path`` and the hashes of each page's blocks that aren't page furniture."""
    schema = "_key long, _host string, _path string, blocks array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_hashes(_own(page)) for page in batch.column(2).to_pylist()]
            keys = [_key(host, found) for host, found in zip(batch.column(0).to_pylist(), hashes)]
            columns = [pa.array(keys, pa.int64()), *batch.columns[:2], pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["_key", "_host", "_path", "blocks"])

    return pages.select("_host", "_path", "html").mapInArrow(run, schema)


def _numbered(rows: DataFrame, folder: str) -> DataFrame:
    """Rows in (host, path) order with a gapless ``_at``: places within range partitions plus the partitions' starts."""
    ordered = rows.repartitionByRange("_host", "_path", "_key").sortWithinPartitions("_host", "_path", "_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(np.arange(start, start + len(batch)))
            start += len(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(batch), part, np.int32)), places], [*batch.schema.names, "_part", "_place"]
            )

    schema = T.StructType([*ordered.schema, T.StructField("_part", T.IntegerType()), T.StructField("_place", T.LongType())])
    ordered.mapInArrow(run, schema).write.parquet(folder)
    placed = rows.sparkSession.read.schema(schema).parquet(folder)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    bases = totals.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return placed.join(F.broadcast(bases), "_part").select(*rows.columns, (F.col("_base") + F.col("_place")).alias("_at"))


def _shared_blocks(placed: DataFrame) -> DataFrame:
    """``_key, _shared``: places of the blocks that a page has in common with its nearest neighbour.

    The neighbour is the page before or after it on the same host whose path agrees in more
    leading folders, the one before if both do.
    """
    parts = lambda path: F.split(path, "/")
    other = placed.select(
        F.col("_host").alias("_other_host"), F.col("_path").alias("_other_path"), F.col("blocks").alias("_other"),
        F.col("_at").alias("_other_at"), F.explode(F.array(F.col("_at") - 1, F.col("_at") + 1)).alias("_at"),
    )
    folders = F.zip_with(parts("_path"), parts("_other_path"), lambda a, b: a.eqNullSafe(b))
    depth = F.coalesce(F.array_position(folders, False), F.lit(0))
    depth = F.when(depth == 0, F.size(folders) + 1).otherwise(depth)
    pairs = placed.join(other, "_at").where(F.col("_host") == F.col("_other_host"))
    order = F.struct(depth.alias("depth"), (-F.col("_other_at")).alias("at"))
    best = Window.partitionBy("_at").orderBy(order.desc())
    nearest = pairs.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select("_key", "blocks", "_other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [common_lines(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared, pa.list_(pa.int32()))], ["_key", "_shared"])

    return nearest.mapInArrow(run, "_key long, _shared array<int>").where(F.size("_shared") > 0)


def _own_blocks(pages: DataFrame) -> DataFrame:
    """``_key`` and ``_blocks`` in place of ``_host`` and ``html``.

    ``_blocks`` are those that aren't page furniture, each with its place if differencing may drop it.
    """
    names = [c for c in pages.columns if c not in ("_host", "html")]
    block = T.StructType([T.StructField("text", T.StringType()), T.StructField("place", T.IntegerType())])
    found = [T.StructField("_key", T.LongType()), T.StructField("_blocks", T.ArrayType(block))]
    schema = T.StructType([*(pages.schema[c] for c in names), *found])
    kind = pa.list_(pa.struct([("text", pa.string()), ("place", pa.int32())]))

    def placed(blocks: list[tuple[str, int]]) -> list[dict]:
        return [{"text": text, "place": i if kind == OPEN else None} for i, (text, kind) in enumerate(blocks)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                own = [_own(page) for page in rows.column(len(names) + 1).to_pylist()]
                keys = [_key(host, _hashes(blocks)) for host, blocks in zip(rows.column(len(names)).to_pylist(), own)]
                columns = [pa.array(keys, pa.int64()), pa.array([placed(blocks) for blocks in own], kind)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-2], *columns], schema.names)

    return pages.select(*names, "_host", "html").mapInArrow(run, schema)


def extract_main_text(pages: DataFrame, folder: str) -> DataFrame:
    """``text``, the main text of each page, in place of ``html``: its blocks joined by line feeds.

    A null or empty page has an empty text.  Pages with a null or odd URL have no neighbours.
    Pages of a host with the same text count as one page, under the first of their paths, when
    pages are compared.  All other columns and repeated rows stay, an existing ``text`` is
    replaced, and an empty table stays empty.  Working tables go to ``folder``, a new one that
    all executors reach.
    """
    names = [c for c in pages.columns if c not in ("html", "text")]
    pages = pages.select(F.struct(*names).alias("row"), "url", "html")
    host = F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    hosted = pages.withColumn("_host", host)
    hashed = _block_hashes(hosted.withColumn("_path", path).where("_host != ''"))
    hashed = hashed.groupBy("_key", "_host").agg(F.min("_path").alias("_path"), F.first("blocks").alias("blocks"))
    shared = _shared_blocks(_numbered(hashed, f"{folder.rstrip('/')}/blocks"))
    stays = lambda block: block["place"].isNull() | ~F.coalesce(F.array_contains("_shared", block["place"]), F.lit(False))
    kept = F.transform(F.filter("_blocks", stays), lambda block: block["text"])
    joined = _own_blocks(hosted.drop("url")).join(shared, "_key", "left")
    return joined.select("row", F.array_join(kept, "\n").alias("text")).select("row.*", "text")
