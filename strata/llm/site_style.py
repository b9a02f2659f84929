"""Main text of web pages, told from a site's frame by what its pages have in common."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.store import small_batches, stored
from strata.llm.text import text_column
from strata.llm.url_rules import address_parts
from strata.operators.joins import broadcast_if_bounded

_OPENING = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTES = re.compile(r"""((?:"[^"]*"|'[^']*'|[^'">])*+)>""")
_NAMES = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

#: Elements whose text is no text of the page.
HIDDEN = frozenset("head script style template noscript textarea iframe object svg title select option button datalist".split())
#: Elements that stand beside the article by their meaning.
FRAME = frozenset("nav footer aside form dialog menu".split())
#: Words in a class, id or role that say the same.
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer cookie cookies consent gdpr notice notices popup modal comment comments disqus share "
    "sharing social related newsletter subscribe complementary contentinfo search".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul caption".split()
)
#: Elements that hold the article or its text, whatever their names say of the page around them.
WHOLE = frozenset("html body main article".split())
#: Elements whose id is a mere link target, often made from their text.
ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HOLDS_P = frozenset("td th li div article section main body".split())
_HOLDS_ITEMS = frozenset("ul ol dl table".split())
_HASH = 0x7FFFFFFF
#: A start tag ends an open element of these, if no other container was opened in it.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


@dataclass(eq=False)
class Element:
    """path: hash of the tags and classes from the root, above: the element around this one.

    frame and article: whether it or an element around it is of the site's frame or of the article.
    layout and content are hashes of the elements right below and of all text below; power is what
    joins the content of two elements to that of both.
    """

    tag: str
    path: int
    above: Element | None
    frame: bool
    article: bool
    layout: int = 0
    content: int = 0
    power: int = 1


@dataclass
class Page:
    """Blocks of text with the element right around each, and all block elements in page order."""

    blocks: list[tuple[str, Element]] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def _is_frame(tag: str, attributes: str, article: bool, nested: bool) -> bool:
    """Whether an element begins a part of the frame. article: it lies in an article or main part; nested: in an article element."""
    if tag in FRAME or tag in HIDDEN or (tag == "header" and not article):
        return True
    if not attributes or (tag in WHOLE and not (tag == "article" and nested)):
        return False
    return any(
        not FRAME_NAMES.isdisjoint(re.split(r"[^a-z]+", "".join(m.groups("")[1:]).lower()))
        for m in _NAMES.finditer(attributes)
        if tag not in ANCHORS or m[1].lower() != "id"
    )


def _next_markup(source: str, at: int) -> tuple[int, int, str, str, str] | None:
    """Start and end of the next tag, comment or declaration; whether it closes, its name and attributes.

    One that never ends takes the rest of the page with it, as in a browser.
    """
    m = _OPENING.search(source, at)
    if m is None:
        return None
    if m[4] and (rest := _ATTRIBUTES.match(source, m.end())):
        return m.start(), rest.end(), m[3], m[4].lower(), rest[1]
    end = source.find("-->" if m[1] else ">", m.end())
    if end < 0:
        return m.start(), len(source), "", "", ""
    # A quote that stays open to the end of the page ends with its tag.
    return m.start(), end + (3 if m[1] else 1), m[3] or "", (m[4] or "").lower(), source[m.end() : end] if m[4] else ""


class _Reader:
    """Takes up a page's tags and texts in order; each element is opened and closed once."""

    def __init__(self) -> None:
        self.page = Page()
        self.stack = [Element("", 0, None, False, False)]
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            around = self.stack[-1]
            around.content = (around.content * 31 + crc32(text.encode("utf-8", "surrogatepass"))) & _HASH
            around.power = around.power * 31 & _HASH
            self.page.blocks.append((text, around))

    def close(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these, and all in it, unless one of ``within`` is further in."""
        if not any(self.open[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                self.end_down_to(i)
                return
            if self.stack[i].tag in within:
                return

    def end_down_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            ended = self.stack.pop()
            self.open[ended.tag] -= 1
            if self.stack:
                above = self.stack[-1]
                above.content = (above.content * ended.power + ended.content) & _HASH
                above.power = above.power * ended.power & _HASH

    def start(self, tag: str, attributes: str, frame: bool) -> None:
        above = self.stack[-1]
        kind = crc32(f"{tag} {_style(attributes.strip().lower())}".encode("utf-8", "surrogatepass"))
        above.layout = (above.layout * 31 + kind) & _HASH
        path = (above.path * 1000003 + kind) & 0x7FFFFFFFFFFFFFFF
        element = Element(tag, path, above, above.frame or frame, above.article or tag in ("article", "main"))
        self.stack.append(element)
        self.open[tag] += 1
        self.page.elements.append(element)


def read_page(source: str) -> Page:
    """Divide a page into blocks; unclosed, misnested and cut-off markup is taken as browsers mostly do."""
    reader, at = _Reader(), 0
    unended: set[str] = set()
    while markup := _next_markup(source, at):
        start, end, closing, tag, attributes = markup
        if start > at:
            reader.parts.append(html.unescape(source[at:start]))
        at = end
        if not tag:
            continue
        if tag == "br":
            reader.parts.append(" ")
        elif tag in HIDDEN:
            if not closing and not attributes.endswith("/") and tag not in unended:
                ended = re.compile(rf"(?i)</{re.escape(tag)}\b[^>]*>").search(source, at)
                if ended or tag in ("script", "style", "textarea"):
                    at = ended.end() if ended else len(source)
                else:
                    unended.add(tag)
        elif closing:
            if tag in BLOCKS or reader.open[tag]:
                reader.flush()
                reader.close((tag,))
        else:
            frame = tag not in _VOID and _is_frame(tag, attributes, reader.stack[-1].article, reader.open["article"] > 0)
            if tag in BLOCKS or frame or reader.open[tag]:
                reader.flush()
                reader.close(("p",), _HOLDS_P)
                if tag in _ENDS:
                    reader.close(_ENDS[tag], _HOLDS_ITEMS)
                if tag not in _VOID:
                    reader.start(tag, attributes, frame)
    reader.parts.append(html.unescape(source[at:]))
    reader.flush()
    reader.end_down_to(0)
    return reader.page


def _style(attributes: str) -> str:
    """The classes of an element, without numbers that differ from page to page."""
    return " ".join(re.sub(r"\d+", "", "".join(m.groups("")[1:])) for m in _NAMES.finditer(attributes) if m[1] == "class")


def main_text(page: Page, low: frozenset[int] = frozenset()) -> str:
    """The page's blocks, one per line, without the frame and without branches whose path is in ``low``.

    If the page marks an article or main part, only what lies in it counts, and ``low`` drops nothing of it.
    """
    marked = any(around.article and not around.frame for _, around in page.blocks)
    # Elements come after those around them, so what lies in a dropped branch is known in one pass.
    dropped: set[Element] = set()
    for element in page.elements:
        if element.above in dropped or (element.path in low and not element.article):
            dropped.add(element)
    return "\n".join(
        text for text, around in page.blocks if not around.frame and around not in dropped and (around.article or not marked)
    )


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"host": pa.string(), "first": pa.int32()}
    for batch in batches:
        rows: dict[str, list] = {"host": [], "path": [], "above": [], "layout": [], "content": [], "first": []}
        for host, source in zip(batch.column(0).to_pylist(), text_column(batch, "html").to_pylist()):
            met = set()
            for element in read_page(source).elements:
                rows["host"].append(host)
                rows["path"].append(element.path)
                rows["above"].append(element.above.path)
                rows["layout"].append(element.layout)
                rows["content"].append(element.content)
                rows["first"].append(int(element.path not in met))
                met.add(element.path)
        yield pa.record_batch({k: pa.array(v, type=types.get(k, pa.int64())) for k, v in rows.items()})


def _digamma(n: Column) -> Column:
    """Digamma function of n >= 1, to four decimals."""
    x = n.cast("double") + 1
    return F.log(x) - 1 / (2 * x) - 1 / (12 * x * x) - 1 / n


def _entropy(nodes: DataFrame, what: str) -> DataFrame:
    """Per tree node, the entropy of ``what`` over its occurrences, in nats; 1 where there is only one.

    The plain estimate from shares grows with the number of pages read. This
    one (Grassberger, 1988) stays about the same: digamma(n) less the mean
    digamma of how often each occurrence's value was met.
    """
    n = F.sum("count")
    met = F.sum(F.col("count") * _digamma(F.col("count"))) / n
    return (
        nodes.groupBy("host", "path", "above", what)
        .agg(F.count("*").alias("count"), F.sum("first").alias("first"))
        .groupBy("host", "path", "above")
        .agg(F.sum("first").alias("n"), F.when(n > 1, F.greatest(_digamma(n) - met, F.lit(0.0))).otherwise(1.0).alias(what))
    )


def style_tree(pages: DataFrame, fade: float = 0.9) -> DataFrame:
    """``host``, ``path``, ``above``, ``n`` (its pages) and ``importance`` of each node of each site's style tree.

    The pages of a host are laid over each other; elements with equal tags and
    classes from the root down are one node. Its importance joins the entropy of
    the layouts met below it with that of the texts, each up to 1, the layouts
    counting more the more of them there are: (1 - fade^k) layout + fade^k content,
    where k is the number of equally frequent layouts with the same entropy.
    """
    nodes = small_batches(pages).select("host", "html").mapInArrow(_nodes, "host string, path long, above long, layout long, content long, first int")
    nodes = stored(nodes, "page-elements")
    content = _entropy(nodes, "content")
    layout = _entropy(nodes, "layout").drop("n", "above")
    share = F.pow(F.lit(fade), F.exp("layout"))
    return content.join(layout, ["host", "path"]).select(
        "host", "path", "above", "n", ((1 - share) * F.least("layout", F.lit(1.0)) + share * F.least("content", F.lit(1.0))).alias("importance")
    )


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low = [frozenset(paths or ()) for paths in batch.column(batch.schema.get_field_index("low")).to_pylist()]
        texts = [main_text(read_page(source), paths) for source, paths in zip(text_column(batch, "html").to_pylist(), low)]
        yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, type=pa.string())})


def extract_main_text(pages: DataFrame, threshold: float = 0.15, least: int = 2) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each page.

    A branch of a site's style tree is dropped from all its pages when its
    importance is below ``threshold``, it is on ``least`` pages or more, and the
    branch above it does vary (so copies of one page do not erase each other).
    Nothing is dropped so from a marked article or main part, nor from a site's only page.
    Menus, forms, adverts and the like that the markup itself names go on every page. Character references are decoded, white space within
    a block becomes one space, and blocks are joined by a line feed. A null or
    empty page has an empty text. One row per input row.
    """
    host, _ = address_parts("url")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    pages = pages.withColumn("host", host)
    tree = stored(style_tree(pages), "style-tree")
    varied = tree.where("importance >= 0.5").select("host", F.col("path").alias("above"))
    low = (
        tree.where((F.col("importance") < threshold) & (F.col("n") >= least))
        .join(varied, ["host", "above"], "left_semi")
        .groupBy("host")
        .agg(F.collect_set("path").alias("low"))
    )
    return pages.join(broadcast_if_bounded(low), "host", "left").select("page_id", "url", "html", "low").mapInArrow(
        _extracted, pages.select("page_id", "url").schema.add("text", "string")
    )
