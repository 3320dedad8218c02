"""Extract the main text of web pages by deducing each host's page template.

Pages of one host come from one template. Its tokens (elements with their path,
and constant texts) occur together: over the host's pages they have the same
vector of occurrence counts. Tokens that share a vector form an equivalence
class, and a class that spans nearly all of the host's filled pages is valid. Valid
classes nest by their element paths into the template. What a page holds between
template tokens are slots. The constant texts go with the template wherever they
stand, also inside an article, and the slots are the main text. Element and class
names are a further hint: slots under navigation, adverts, forms and the like are
dropped.

Occurrence vectors are never collected: a vector is represented by an
order-independent hash that is combined within tasks before the shuffle, so a
host with a third of all pages costs one row per token and task.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.runtime import materialize, run_folder

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not markup: it ends at the same element's end tag.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a block of text; all others begin and end a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "svg", "time", "tt", "u", "var", "wbr",
}
_BOILERPLATE = {"nav", "aside", "form", "head", "button", "select", "dialog", "menu", *_RAW}
_BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
#: Words that say only where or in what form something stands, as in "site-footer" or "related-posts".
_PLACE_NAMES = {
    "area", "bar", "block", "bottom", "box", "container", "global", "inner", "items", "left", "links", "list", "main", "outer",
    "page", "panel", "posts", "primary", "right", "secondary", "section", "site", "top", "wrap", "wrapper",
}
_MAIN = {"article", "main"}
#: Start tags that end an open element of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = {
    "p", "div", "article", "section", "ul", "ol", "dl", "table", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "hr",
    "footer", "header", "nav", "aside", "form", "main", "figure",
}


def page_segments(source: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """Walk a page: (open elements, text, whether a block ends here).

    Elements carry their class, id and role after a space. Unclosed and
    misplaced tags are tolerated the way browsers do for common cases.
    """
    stack: list[str] = []
    at = 0

    def close(names: set[str], until: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            name = stack[i].split(" ", 1)[0]
            if name in names:
                del stack[i:]
                return
            if name in until:
                return

    while True:
        tag = _TAG.search(source, at)
        text = source[at : tag.start()] if tag else source[at:]
        if text:
            yield tuple(stack), text, False
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in _INLINE:
            yield tuple(stack), "", True
        elif name == "br":
            yield tuple(stack), " ", False
        if tag[1]:
            close({name}, set())
        elif name in _RAW and not (name == "svg" and tag[3].endswith("/")):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in _VOID and not tag[3].endswith("/"):
            if name in _ENDS_PARAGRAPH:
                close({"p"}, {"td", "th", "li", "article", "body", "div", "section"})
            if name in _CLOSES:
                close(_CLOSES[name], {"ul", "ol", "dl", "table", "select"})
            marks = " ".join("".join(m) for m in _NAMES.findall(tag[3])) if tag[3] else ""
            stack.append(f"{name} {marks}" if marks else name)


def _clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _text_token(path: tuple[str, ...], words: str) -> str:
    """A text at its path; a digest stands for a long text."""
    return "/".join(path) + "\n" + (words if len(words) <= 200 else hashlib.sha256(words.encode()).hexdigest())


def page_blocks(source: str) -> Iterator[tuple[tuple[str, ...], list[tuple[tuple[str, ...], str]]]]:
    """The blocks of text of a page: (open elements, pieces of text with their own open elements)."""
    pieces: list[tuple[tuple[str, ...], str]] = []
    path: tuple[str, ...] = ()
    for path, text, block_ends in page_segments(source):
        if not block_ends:
            pieces.append((path, text))
        elif pieces:
            yield path, pieces
            pieces = []
    if pieces:
        yield path, pieces


def template_tokens(source: str) -> dict[str, int]:
    """How often each possible template token occurs: element paths and whole blocks of text at their path."""
    counts: dict[str, int] = {}
    for path, pieces in page_blocks(source):
        words = _clean("".join(text for _, text in pieces))
        if words:
            for key in ("/".join(path), _text_token(path, words)):
                counts[key] = counts.get(key, 0) + 1
    return counts


def _tells_boilerplate(marks: str, inside_article: bool) -> bool:
    """Whether a class, id or role names a page part: all of it, but for words of place."""
    for mark in marks.lower().split():
        words = set(re.split("[_-]+", mark)) - {""}
        parts = words & _BOILERPLATE_NAMES
        if parts and words <= parts | _PLACE_NAMES and not (inside_article and parts <= {"header", "footer"}):
            return True
    return False


def _is_boilerplate(path: tuple[str, ...]) -> bool:
    inside_article = False
    for element in path:
        name, _, marks = element.partition(" ")
        if name in _BOILERPLATE or (name in {"header", "footer"} and not inside_article):
            return True
        if marks and name not in {"html", "body"} and _tells_boilerplate(marks, inside_article):
            return True
        inside_article |= name in _MAIN
    return False


def main_text(source: str, template: set[str]) -> str:
    """The blocks of a page's remaining slots, one per line."""
    blocks: list[str] = []
    dropped: dict[tuple[str, ...], bool] = {}
    for path, pieces in page_blocks(source):
        for own, _ in pieces:
            if own not in dropped:
                dropped[own] = _is_boilerplate(own)
        words = _clean("".join(text for own, text in pieces if not dropped[own]))
        if words and not (template and _text_token(path, _clean("".join(text for _, text in pieces))) in template):
            blocks.append(words)
    return "\n".join(blocks)


def deduce_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """The constant texts of each host's template: (host, texts).

    A text belongs to the template if nearly all filled pages of the host have it,
    at least ``min_pages``, and it occurs once on each or as often as some element
    path. Nearly all are nine tenths, or all but one on small hosts. Pages with the
    same texts count as one, so an article that many of them hold is no template.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                tokens = template_tokens(source)
                texts = "\0".join(sorted(tokens)).encode()
                page = int.from_bytes(hashlib.blake2b(texts, digest_size=8).digest(), "little", signed=True)
                # The empty token stands for the page itself.
                rows += [(host, page, token, n) for token, n in ({"": 1} | tokens if tokens else tokens).items()]
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            types = (pa.string(), pa.int64(), pa.string(), pa.int64())
            arrays = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["host", "page", "token", "n"])

    tokens = pages.select("host", "html").mapInArrow(count, "host string, page long, token string, n long").distinct()
    vectors = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages"), F.count_if(F.col("n") == 1).alias("once")
    )
    vectors = materialize(vectors.where(F.col("pages") >= min_pages))
    sizes = vectors.where("token = ''").select("host", F.col("pages").alias("filled"))
    nearly_all = F.least(0.9 * F.col("filled"), F.col("filled") - 1)
    constant = F.instr("token", "\n") > 0
    classes = (
        vectors.where("token <> ''").join(sizes, "host")
        .where(F.col("pages") >= nearly_all)
        .groupBy("host", "vector")
        .agg(
            F.collect_list(F.when(constant, F.col("token"))).alias("all_texts"),
            F.collect_list(F.when(constant & (F.col("once") >= nearly_all), F.col("token"))).alias("single_texts"),
            F.count_if(~constant).alias("paths"),
        )
        .select("host", F.when(F.col("paths") > 0, F.col("all_texts")).otherwise(F.col("single_texts")).alias("texts"))
        .where("size(texts) > 0")
    )
    return classes.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are left out. Returns
    page_id, url, text and n_chars (code points). A null or empty page has an empty
    text. Pages without a host form a host of their own; a host with few pages has
    no template, and its pages are judged by their elements alone. Repeated rows
    each get their text; an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/:?#]+)", 1))
    rows = pages.select(
        "page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    )
    folder = run_folder(pages.sparkSession, "page-templates")
    deduce_templates(rows).write.parquet(folder)
    templates = pages.sparkSession.read.parquet(folder)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, known = batch.column("html").to_pylist(), batch.column("texts").to_pylist()
            texts = [main_text(source, set(template or ())) for source, template in zip(sources, known, strict=True)]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    joined = rows.join(templates, "host", "left").select("page_id", F.col("url").cast("string").alias("url"), "html", "texts")
    return joined.mapInArrow(extract, schema).withColumn("n_chars", F.char_length("text").cast("long"))
