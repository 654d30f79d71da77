"""Main text of web pages, from the container that a host's pages agree on.

1. Each page is cut into blocks of text, each with its path of containers: tags with
   classes, digits generalised. The deepest container that holds most of the text that
   isn't page furniture is widened to the whole article around it, titles included, and
   gets the page's vote.
2. Votes are summed per host, weighted by text.
3. Pages are extracted again from their host's winning path, or from their own best
   container where they lack it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.common import prepare_workers, staged, table

# A page's head may lack its end tag, so its parts are hidden one by one.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
# Quotes enclose a value only after an equals sign.
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>")
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
CONTAINERS = frozenset("html body main article section div table tbody tr td th ul ol dl nav header footer aside form figure details dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr del".split())
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog button".split())
#: Names of what articles hold besides their content, and of other page furniture.
_INSERTED = "ads?|adverts?|advertisement|sponsored|promo|cookies?|related|recommended|share|sharing|social|comments?|replies|disqus|newsletter|subscribe"
_OTHERS = "banner|consent|notice|alert|popup|modal|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|sidebar|side|widget|search|login|pagination"
_FURNITURE = re.compile(rf"(?:^|[\s_-])(?:{_INSERTED}|{_OTHERS})(?:$|[\s_-])", re.I)
#: In an article, post-header or side-effects are content: only whole names count, or classes that begin with an insert's.
_WHOLE = re.compile(rf"(?<!\S)(?:{_INSERTED}|{_OTHERS})(?!\S)", re.I)
_BEGINNING = re.compile(rf"(?<!\S)(?:{_INSERTED})[_-]", re.I)
#: A form around any of these is the whole page's.
_PAGE_PARTS = re.compile(r"</form\s*>|<(?:article|main|nav|header|footer|h1)\b", re.I)
#: Classes that tell a state, such as has-sidebar or comments-open, not what a container is.
_STATE = re.compile(r"(?<!\S)(?:(?:has|no|not|with|without|is|show|hide)[-_]\S+|\S+[-_](?:open|opened|closed|enabled|disabled|active|inactive))(?!\S)", re.I)
#: Containers of the content itself, whatever their classes say.
CONTENT_TAGS = frozenset("html body main article".split())
#: What stands beside the content, not in it.
_BESIDE = re.compile(r"(?:^|[\s_-])(?:menu|nav|navbar|navigation|header|masthead|footer|sidebar|side)(?:$|[\s_-])", re.I)
#: Share of a page's text that its main container holds.
MOST = 0.6


def _is_furniture(tag: str, names: dict[str, str], in_article: bool) -> bool:
    """Whether a tag with these class, id and role names holds something other than content."""
    if tag in CONTENT_TAGS or tag == "header" and in_article:
        return False
    if tag in FURNITURE_TAGS or tag == "header":
        return True
    told = _STATE.sub(" ", " ".join(names.values()))
    if in_article:
        return bool(_WHOLE.search(told) or _BEGINNING.search(_STATE.sub(" ", names.get("class", ""))))
    return bool(_FURNITURE.search(told))


def blocks(page: str | None) -> tuple[list[tuple[tuple[str, ...], str]], set[tuple[str, ...]]]:
    """Text blocks in page order, without furniture, each with its containers' path; and
    the paths of what stands beside the content: page furniture and lists of links."""
    page = _HIDDEN.sub(" ", page or "")
    out: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, str, bool]] = []
    pieces: list[str] = []
    beside: set[tuple[str, ...]] = set()
    link, linked, dropped = False, 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not dropped and not (stack and stack[-1][2]):
            path = tuple(name for _, name, _ in stack)
            out.append((path, text))
            if 2 * linked > len(text) and stack and stack[-1][0] in ("ul", "ol"):
                beside.add(path)
        linked = 0

    at = 0
    for tag in _TAG.finditer(page):
        pieces.append(page[at : tag.start()])
        linked += link * len(pieces[-1])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            link = not tag[1]
        if name == "br":
            pieces.append(" ")
        if not name or name in INLINE:
            continue
        close()
        each = {} if tag[1] else {kind.lower(): "".join(value) for kind, *value in _NAMES.findall(tag[3])}
        in_article = any(t == "article" for t, _, _ in stack)
        dropped = False
        if name not in CONTAINERS and name != "button":
            # A paragraph or heading ends at the next block.
            dropped = bool(each) and _is_furniture(name, each, True)
            continue
        if not tag[1]:
            names = " ".join(each.values())
            furniture = _is_furniture(name, each, in_article)
            if name == "form":
                inner = _PAGE_PARTS.search(page, at)
                furniture = inner is None or inner[0].startswith("</")
            stack.append((name, re.sub(r"\d+", "0", f"{name}.{names}" if names else name), furniture or bool(stack) and stack[-1][2]))
            if furniture and (name in ("nav", "footer", "aside", "header") or not in_article and _BESIDE.search(names)):
                beside.add(tuple(name for _, name, _ in stack))
        elif any(t == name for t, _, _ in stack):
            while stack.pop()[0] != name:
                pass
    pieces.append(page[at:])
    close()
    return out, beside


def _widened(path: tuple[str, ...], beside: set[tuple[str, ...]]) -> tuple[str, ...]:
    """The outermost article around a container, or main part without one, and from
    there the outermost container that adds nothing of what stands beside the content."""
    tags = [name.split(".")[0] for name in path]
    depth = next((tags.index(t) + 1 for t in ("article", "main") if t in tags), len(path))
    while depth > 1 and not any(b[: depth - 1] == path[: depth - 1] and b[:depth] != path[:depth] for b in beside):
        depth -= 1
    return path[:depth]


def best_container(found: list[tuple[tuple[str, ...], str]], beside: set[tuple[str, ...]]) -> tuple[tuple[str, ...], int]:
    """The deepest path that holds most of the text, widened to all of the content, and how much it holds."""
    size: dict[tuple[str, ...], int] = {}
    for path, text in found:
        for depth in range(len(path) + 1):
            size[path[:depth]] = size.get(path[:depth], 0) + len(text)
    total = size.get((), 0)
    best = max((p for p, n in size.items() if n >= MOST * total), key=len, default=())
    best = _widened(best, beside)
    return best, size.get(best, 0)


def main_text(page: str | None, agreed: str | None) -> str:
    found, beside = blocks(page)
    depth = agreed.count(">") + 1 if agreed else 0
    inside = [text for path, text in found if agreed and ">".join(path[:depth]) == agreed]
    if not inside:
        own, _ = best_container(found, beside)
        inside = [text for path, text in found if path[: len(own)] == own]
    return "\n".join(inside)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``text``, the page's main text, and ``n_chars`` to ``page_id`` and ``url``.

    Needs ``html``; null and empty pages have an empty text. Pages without a readable
    host form a group of their own.
    """
    prepare_workers(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_container(*blocks(page.as_py())) for page in batch["html"]]
            yield pa.record_batch([batch["host"], pa.array([">".join(p) for p, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())], ["host", "path", "size"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, size long").groupBy("host", "path").agg(F.sum("size").alias("size"))
    agreed = staged(votes.filter("path <> ''").groupBy("host").agg(F.max(F.struct("size", "path")).getField("path").alias("path")), "paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), path.as_py()) for page, path in zip(batch["html"], batch["path"])]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.join(agreed, "host", "left").select("page_id", "url", "html", "path").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(table(spark, root, "pages"))
