"""Main text of web pages, without the template that a site puts around it.

Every element is hashed with all it contains, and Spark counts on how many
different pages of a host each hash occurs. Elements that recur on many pages of
their host belong to its template and are deleted. For the templates of single
sections of a large host, it is enough that a longer element outside articles
recurs beside many different texts, which near copies of one page do not have.
Inside an article, headings and entries of lists and tables often recur by
chance, so they go only with the element around them.

On hosts of any size, elements whose markup says that they are not content are
deleted, unless they hold the article. A form also stays if it holds more text
than the rest of the page; its labels and fields go. Where a page marks an article, text outside it is kept only near
running text, which lists of links and short labels are not.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.llm.storage import read_corpus, saved

# An element belongs to the template if it is on so many pages and such a share of the host's.
MIN_PAGES = 5
MIN_SHARE = 0.3
# Or, if it holds a longer text, beside so many different texts and such a share of the pages.
MIN_TEXTS = 20
MIN_SECTION = 0.01
# An element holds running text if it has so many characters outside links.
RUNNING_TEXT = 40

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
TELLING = frozenset(("class", "id", "role", "hidden"))

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe svg template".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr td th".split())
ARTICLE = frozenset(("article", "main"))
ENTRIES = frozenset("dd dt h1 h2 h3 h4 h5 h6 li tr".split()) | INLINE
NOT_CONTENT = frozenset("aside button dialog footer form head label legend menu nav select".split()) | RAW
NOT_CONTENT_ROLES = frozenset("banner complementary contentinfo dialog form navigation search".split())
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
    "footer menu nav navbar navigation newsletter notice popup promo related share sidebar social "
    "sponsored subscribe".split())


class Element:
    """An open or closed element with what is needed to hash and judge it."""

    __slots__ = ("tag", "names", "parent", "inside_article", "holds_article", "deleted", "can_wrap",
                 "parts", "texts", "links", "in_link", "plain", "size", "hash")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent, self.names = tag, parent, ""
        self.inside_article = tag in ARTICLE or (parent is not None and parent.inside_article)
        self.deleted = tag in NOT_CONTENT or (tag == "header" and not self.inside_article)
        # What only a name or a form tag speaks against stays if it turns out to hold the article.
        self.can_wrap = not self.deleted or tag == "form"
        if attributes and not attributes.isspace():
            for name, *values in ATTRIBUTE.findall(attributes):
                name = name.lower()
                if name in TELLING:
                    value = "".join(values).lower()
                    self.names += f" {name}={value}"
                    if name == "hidden":
                        self.deleted, self.can_wrap = True, False
                    elif tag not in ("html", "body"):
                        self.deleted |= (not NOT_CONTENT_NAMES.isdisjoint(value.split())
                                         or name == "role" and value in NOT_CONTENT_ROLES)
        self.holds_article = tag in ARTICLE
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.links = int(tag == "a")
        self.plain = 0  # characters outside links, articles and deleted elements
        self.size = 0  # characters of all text
        self.parts: list[int] = []
        self.texts: list[str] = []
        self.hash = 0

    def add(self, text: str) -> None:
        self.texts.append(text)
        self.size += len(text.strip())
        if not self.in_link:
            self.plain += len(text.strip())

    def can_recur(self) -> bool:
        """Whether the element belongs to a template if it is on many pages."""
        return not (self.holds_article or self.inside_article and self.tag in ENTRIES)

    def close(self) -> None:
        """Hash the element and tell its parent."""
        self.deleted &= not (self.can_wrap and self.holds_article)
        content = " ".join("".join(self.texts).split())
        self.hash = _digest(f"{self.tag}{self.names}|{self.parts}|{content}")
        if self.parent is not None:
            self.parent.holds_article |= self.holds_article
            self.parent.links += self.links
            self.parent.size += self.size
            if not (self.deleted or self.tag in ARTICLE):
                self.parent.plain += self.plain
            if not self.parent.parts or self.parent.parts[-1] != self.hash:
                self.parent.parts.append(self.hash)


def parse(page: str) -> list[tuple[Element, str]]:
    """The page's blocks of text in order, each with the innermost element around all of it.

    Open paragraphs, list items and table rows end where the next one begins,
    and a closing tag ends all that is open inside its element.
    """
    root = Element("", "", None)
    open_elements, blocks, run, forms = [root], [], [], []
    owner = root

    def end_block() -> None:
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                blocks.append((owner, text))
            run.clear()

    def add(text: str) -> None:
        nonlocal owner
        if text:
            if not run:
                owner = open_elements[-1]
                while owner.tag in INLINE and not owner.deleted:
                    owner = owner.parent
            run.append(text)
            open_elements[-1].add(text)

    def end_elements(depth: int) -> None:
        while len(open_elements) > depth:
            open_elements.pop().close()

    at = 0
    while found := TOKEN.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag in ("br", "td", "th"):
            add(" ")
        if found[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].tag == tag:
                    end_elements(depth)
                    break
            continue
        if tag not in INLINE:
            for depth in range(len(open_elements) - 1, 0, -1):
                around = open_elements[depth].tag
                if around == "p" or around == tag and tag in ("li", "tr", "dt", "dd", "option"):
                    end_elements(depth)
                    break
                if around not in INLINE:
                    break
        if tag in VOID:
            continue
        element = Element(tag, found[3] or "", open_elements[-1])
        if tag == "form":
            forms.append(element)
        if tag in RAW:
            stop = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            element.close()
        elif tag in INLINE and element.deleted:
            end_block()
            open_elements.append(element)
        else:
            open_elements.append(element)
    add(page[at:])
    end_block()
    end_elements(0)
    for form in forms:  # some sites put the whole page in one form
        form.deleted &= not (form.can_wrap and form.plain > root.plain)
    return blocks


def subtree_hashes(blocks: list[tuple[Element, str]]) -> dict[int, int | None]:
    """Hashes of all elements with text that could belong to a template.

    For an element with a longer text outside articles, the value stands for the longest block
    outside it, if that is running text.
    """
    places: dict[Element, list[int]] = {}
    for at, (element, _) in enumerate(blocks):
        while element is not None and element.tag not in ("", "html", "body"):
            if element.can_recur():
                places.setdefault(element, [at, at])[1] = at
            element = element.parent
    running = [text if len(text) >= RUNNING_TEXT and not _is_deleted(element) else ""
               for element, text in blocks]
    before = list(accumulate(running, _longer, initial=""))
    after = list(accumulate(reversed(running), _longer, initial=""))[::-1]
    return {element.hash: _digest(_longer(before[first], after[last + 1]))
            if element.size >= RUNNING_TEXT and not element.inside_article else None
            for element, (first, last) in places.items()}


def _is_deleted(element: Element | None) -> bool:
    while element is not None and not element.deleted:
        element = element.parent
    return element is not None


def _longer(a: str, b: str) -> str:
    return b if (len(b), b) > (len(a), a) else a


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def kept_text(blocks: list[tuple[Element, str]], template: frozenset[int] = frozenset()) -> str:
    """The blocks outside deleted elements and the template, joined by line feeds."""
    kept = []
    has_article = any(element.inside_article for element, _ in blocks)
    for element, text in blocks:
        outside = has_article and not element.inside_article
        wanted = not outside or element.holds_article and len(text) >= RUNNING_TEXT
        while element is not None and not element.deleted and (
                element.hash not in template or not element.can_recur()):
            if outside and not element.holds_article:
                if element.links > 1 and not element.plain:
                    break
                wanted |= element.plain >= RUNNING_TEXT
            element = element.parent
        if element is None and wanted:
            kept.append(text)
    return "\n".join(kept)


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The text of a page without its host's template."""
    return kept_text(parse(page), template)


def content_digest(blocks: list[tuple[Element, str]]) -> int:
    """The same number for pages that differ at most in elements that are deleted anyway."""
    return _digest(kept_text(blocks))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host, element hash, the page's content digest and the text beside the element.

    A row without a hash stands for the page itself.
    """
    for batch in batches:
        rows: dict[str, list] = {"host": [], "hash": [], "content": [], "beside": []}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            blocks = parse(page.as_py() or "")
            found = {None: None} | subtree_hashes(blocks)
            rows["host"] += [host] * len(found)
            rows["hash"] += found
            rows["content"] += [content_digest(blocks)] * len(found)
            rows["beside"] += found.values()
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
            [("host", pa.string()), *((name, pa.int64()) for name in ("hash", "content", "beside"))]))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates: dict[str | None, frozenset[int]] = {}
        texts = []
        for host, template, page in zip(batch.column("host").to_pylist(), batch.column("template"),
                                        batch.column("html")):
            if host not in templates:
                templates[host] = frozenset(template.as_py() or ())
            texts.append(main_text(page.as_py() or "", templates[host]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
            names=["page_id", "url", "text"])


def site_templates(pages: DataFrame) -> DataFrame:
    """``host`` and its ``template``: hashes of the elements that recur on its pages.

    Copies of a page count once, since all their elements recur with them.
    A page has few elements and each hash is on a fixed share of a host's pages,
    so the array stays small however many pages the host has.
    """
    hashes = pages.select("host", "html").mapInArrow(
        _hashes, "host string, hash long, content long, beside long")
    counts = saved(
        hashes.distinct().groupBy("host", "hash", "beside").agg(F.count("*").alias("n"))
        .groupBy("host", "hash").agg(F.sum("n").alias("n"), F.count("beside").alias("texts"))
        .where(F.col("hash").isNull() | (F.col("n") >= MIN_PAGES)), "element-counts")
    totals = counts.where("hash is null").select("host", F.col("n").alias("pages"))
    in_section = (F.col("texts") >= MIN_TEXTS) & (F.col("texts") >= MIN_SECTION * F.col("pages"))
    return (counts.where("hash is not null").join(totals, "host")
            .where((F.col("n") >= MIN_SHARE * F.col("pages")) | in_section)
            .groupBy("host").agg(F.collect_list("hash").alias("template")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``. A null or empty
    page has an empty text. Pages without a host in their url share no template
    with others.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    templates = saved(site_templates(pages.where("host is not null")), "site-templates")
    return pages.join(templates, "host", "left").mapInArrow(
        _texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_pages(read_corpus(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
