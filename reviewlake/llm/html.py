"""Main text of web pages as the best-scoring stretch of the page.

A page is read as a row of words and tags. Words score positive, tags and links
negative, and one linear scan finds the contiguous stretch with the largest sum,
which then takes in its first and last block whole, and short blocks without links
that close the element it ends in. What a
tag costs is learnt from pages whose author marked the main text with an
``article`` or ``main`` element: tags that mostly stand outside it cost most.
The marks serve for learning only, as authors also mark teasers and readers'
comments so; every page is scored alike, marked or not. Parts that are never
main text (menus, forms, scripts, comments and so on) are left out first, also
inside the stretch.

Pages are read in the tasks that scan them. Learning counts tags in all marked
pages and gathers one row for each known tag.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.sources.tables import read_table

# Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr
""".split())
BLOCKS = frozenset("""
address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html img li main nav ol p pre section summary table tbody td tfoot th thead tr ul video
""".split())
# Elements that never hold main text.
NEVER_MAIN = frozenset("""
aside audio button canvas datalist dialog embed fieldset footer form head header map menu nav object select video
""".split())
# Words in an element's class, id or role that mark it as no main text.
CUES = frozenset("""
ad ads advert advertisement advertising advertorial alert banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer header masthead menu nav navbar navigation newsletter notice notification pagination popup promo
promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())
# Such words that can also name a part of the main text or what surrounds it, as in "entry-header" or "content-sidebar".
LAYOUT_CUES = frozenset("banner footer header menu nav navbar navigation sidebar toolbar".split())
# Words that may stand beside a cue in one name: for shape and place, and for what comments and adverts belong to.
# With any other word, as in "social-science" or "with-sidebar", a name is no cue.
SHAPES = frozenset("""
area bar block body bottom box button buttons card container desktop fixed form global group holder inner item items left
link links list message mobile outer panel primary right row secondary section signup site slot sticky text thread top
unit wrap wrapper
""".split())
OWNERS = frozenset("article content entry page post posts reader readers story user users".split())
# A form that holds one of these is wrapped around the page.
_PAGE_PARTS = frozenset("article footer h1 header main nav".split())
# Elements that hold the blocks of a text together.
CONTAINERS = frozenset("article div main section td".split())
# Elements that a new one of the same name closes.
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Least and most that a tag can cost, where a word earns 1, and the cost of one that no marked page has.
TAG_COSTS = (0.1, 3.0)
UNSEEN_COST = 0.5
# Letters of scripts without blanks between words (Thai to Burmese, Khmer, kana, Han), about two to a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]+")
LETTERS_OF_A_WORD = 2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _parts(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """A page as (text before the tag, closing tag, tag name or '', attributes)."""
    at = 0
    for found in _MARKUP.finditer(page):
        yield page[at:found.start()], found[2] == "/", (found[3] or "").lower(), found[4] or ""
        at = found.end()
    yield page[at:], False, "", ""


def _ends(parts: list[tuple[str, bool, str, str]]) -> dict[int, int]:
    """Where the element of each opening tag ends; one that is never closed ends at the next block."""
    ends, closings, following, block = {}, defaultdict(list), {}, len(parts) - 1
    for i in range(len(parts) - 1, -1, -1):
        _, closing, name, _ = parts[i]
        if not name:
            continue
        if closing:
            closings[name].append(i)
        elif name not in _EMPTY:
            ends[i] = closings[name].pop() if closings[name] else block
            if name in _CLOSED_BY_NEXT:
                ends[i] = following.get(name, ends[i])
        following[name] = i
        if name not in INLINE:
            block = i
    return ends


def _is_cue(name: str) -> bool:
    """Whether a class, id or role says that an element is no main text."""
    words = {w.lower() for w in _LETTERS.findall(name)}
    beside = words - CUES
    return words != beside and beside <= (SHAPES if words & LAYOUT_CUES else SHAPES | OWNERS)


def _never_main(parts: list[tuple[str, bool, str, str]], start: int, end: int) -> bool:
    """Whether the element from one part to another is no main text."""
    _, _, name, attributes = parts[start]
    if name == "form":
        return not any(part[2] in _PAGE_PARTS for part in parts[start:end])
    if name in NEVER_MAIN:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    return any(_is_cue(x) for names in _NAMES.findall(attributes) for x in names.strip("\"'").split())


def _candidates(page: str) -> Iterator[tuple[str, bool, str]]:
    """Parts of a page that can be main text, as (text before the tag, closing tag, tag name or '')."""
    parts = list(_parts(page))
    ends, left_out, end = _ends(parts), "", -1
    for i, (text, closing, name, _) in enumerate(parts):
        if i < end:
            continue
        if i == end:
            text = ""
            if closing and name == left_out:
                continue
        if i in ends and _never_main(parts, i, ends[i]):
            left_out, end = name, ends[i]
        yield text, closing, name


def _count_words(text: str) -> float:
    """Words of a text, by blanks or, in scripts without them, by letters."""
    if text.isascii():
        return len(text.split())
    spaced = _UNSPACED.sub(" ", text)
    return len(spaced.split()) + sum(map(len, _UNSPACED.findall(text))) / LETTERS_OF_A_WORD


def _pieces(page: str, costs: dict[str, float]) -> Iterator[tuple[float, str, bool, int]]:
    """Texts and tags as (score, text, whether it ends a block, containers it opens or, negative, closes)."""
    linked = False
    for text, closing, name in _candidates(page):
        if text:
            if "&" in text:
                text = html.unescape(text)
            yield _count_words(text) * (-1 if linked else 1), text, False, 0
        if name:
            linked = name == "a" and not closing or linked and name in INLINE and name != "a"
            inline = name in INLINE
            level = (-1 if closing else 1) if name in CONTAINERS else 0
            yield -costs.get(name, UNSEEN_COST), "" if inline else " ", not inline, level


def best_stretch(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum, the longest of equals; (0, 0) if none is positive."""
    best, chosen = 0.0, (0, 0)
    total, start = 0.0, 0
    for at, score in enumerate(scores, 1):
        total += score
        if total < 0:
            total, start = 0.0, at
        elif total > best or total == best > 0 and start == chosen[0]:
            best, chosen = total, (start, at)
    return chosen


def _closing_blocks(pieces: list[tuple[float, str, bool, int]], end: int) -> int:
    """Where the blocks are over that follow ``end`` in the same container, up to the first link."""
    if sum(level for *_, level in pieces[:end]) <= 0:
        return end
    inside, whole = 0, end
    for at in range(end, len(pieces)):
        score, text, ends_block, level = pieces[at]
        inside += level
        if inside < 0 or ends_block:
            whole = at
        if inside < 0 or score < 0 and text.strip():
            break
    return whole


def main_text(page: str, costs: dict[str, float]) -> str:
    """The best stretch of a page with the rest of its blocks and container, with single spaces."""
    pieces = list(_pieces(page, costs))
    start, end = best_stretch(score for score, *_ in pieces)
    if start == end:
        return ""
    while start and not pieces[start - 1][2]:
        start -= 1
    while end < len(pieces) and not pieces[end][2]:
        end += 1
    end = _closing_blocks(pieces, end)
    return " ".join("".join(text for _, text, *_ in pieces[start:end]).split())


def learn_tag_costs(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """Cost of each known tag, from all pages that mark their main text.

    It is the logarithm of how much more often the tag stands outside the main
    text than inside, within ``TAG_COSTS``, in the parts of pages that are scored.
    Without marked pages it is empty.
    """

    def count(batches: Iterable[pa.RecordBatch]):
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                parts, depth = list(_candidates(page)), 0
                marks = Counter(name for _, closing, name in parts if not closing and name in ("article", "main"))
                if not marks:
                    continue
                # Several articles are teasers, or parts of what the page marks as main.
                mark = "main" if marks["main"] and marks["article"] != 1 else "article"
                for _, closing, name in parts:
                    if name == mark:
                        depth = max(depth + (-1 if closing else 1), 0)
                    elif name in INLINE or name in BLOCKS:
                        (inside if depth else outside)[name] += 1
        names = sorted({*inside, *outside})
        yield pa.RecordBatch.from_pydict(
            {"tag": names, "inside": [inside[n] for n in names], "outside": [outside[n] for n in names]},
            schema=pa.schema([("tag", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))

    marked = pages.select(F.col(column).alias("html")).filter(F.col("html").rlike("(?i)<(article|main)"))
    counts = marked.mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    least, most = TAG_COSTS
    return {r.tag: min(max(math.log((r.outside + 1) / (r.inside + 1)), least), most) for r in counts.collect()}


def extract_main_text(pages: DataFrame, costs: dict[str, float], key: str = "page_id", column: str = "html") -> DataFrame:
    """Main text of every whole page: rows of ``key`` and ``text``.

    Character references are decoded, white space becomes single spaces, and
    blocks are joined in page order. A page that is null, empty or without words
    has an empty text. One row comes out for each row of ``pages``, whatever its
    keys; other columns are not returned.
    """

    def run(batches: Iterable[pa.RecordBatch]):
        for rows, _, _ in T.blocks(batches, column):
            texts = [main_text(page or "", costs) for page in rows.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(key), pa.array(texts, pa.string())], [key, "text"])

    return pages.select(key, column).mapInArrow(run, T.keyed_schema(pages, key, "text string"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with tag costs learnt from all pages."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "html", F.struct("page_id", "url").alias("page"))
    found = extract_main_text(pages, learn_tag_costs(pages), key="page")
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
