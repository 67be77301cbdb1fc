"""Main text of web pages, by deducing the template that pages of a host share.

Each page is a list of tokens: its containers (element names with class or id, along the
path from the root) and its blocks of text.  Tokens with the same occurrence vector over
the pages of a host form an equivalence class.  A class is valid if it holds a container
and recurs on enough pages, and if those pages differ in most of their text; the class of
the page root encloses all others, and nested classes are optional parts such as notices.
Text in a valid class belongs to the template.  Text that makes up most of the pages that
share it is an article with several addresses, not a template.  What is left are the template's slots, of which those of menus, headers,
footers, adverts, forms and the like are dropped by the container that holds them.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages of a host on which a class must recur.
LEAST_PAGES = 5
#: Bytes of all templates together up to which they are sent to every executor.
BROADCAST_BYTES = 8 << 20

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>""", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NUMBER = re.compile(r"(?<=[^\d.])\d{2,}|(?<=[-_])\d+")

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_BLOCK = frozenset(["p"])
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())

#: Elements that hold no article text.
_ASIDE = frozenset("head nav header footer aside form button menu dialog".split())
#: Classes, ids and roles that say the same of any element but those that hold the article.
_ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer form header masthead menu nav navbar navigation newsletter notice popup
promo promoted related search share sharing sidebar signup social sponsor sponsored subscribe widget
ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-area comments-section cookie-banner
cookie-bar cookie-consent cookie-notice disqus_thread disqus-thread footer-menu footer-widgets left-sidebar main-menu
main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup page-footer post-navigation related-articles
related-posts right-sidebar search-box search-form share-buttons share-links side-bar sidebar-left sidebar-right
site-footer site-header site-navigation site-nav social-links social-media social-share top-bar top-nav widget-area""".split())
_MAIN = frozenset(["article", "main"])
_MAIN_NAMES = frozenset(["main", "main-content", "main_content"])
#: Elements of running text.  A class on a word or a heading there says how it looks.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | {"p", "pre", "blockquote", "figcaption"}
#: Elements whose names describe the layout of what they hold, not its kind.
_HOLDERS = _MAIN | {"html", "body"}


def _hash(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


class Page:
    """The containers of a page and its text blocks with the path that holds each."""

    def __init__(self, source: str):
        self.containers: list[str] = [""]
        self.blocks: list[tuple[str, str, bool, bool]] = []  # (path, text, aside, in article)
        self._text: list[str] = []
        # Open elements: name, path, aside, in article.
        self._open = [("", "", False, False)]
        at = 0
        for tag in _MARKUP.finditer(source):
            if tag.start() > at:
                self._text.append(source[at:tag.start()])
            at = tag.end()
            if tag["name"]:
                self._tag(tag["name"].lower(), bool(tag["close"]), tag["attributes"])
        self._text.append(source[at:])
        self._end_block()

    def _tag(self, name: str, closes: bool, attributes: str) -> None:
        if name in _INLINE and (self._open[-1][0] in _PROSE or not (attributes and _named(attributes) & _ASIDE_NAMES)):
            if not closes or all(x[0] != name for x in self._open):
                return
        self._end_block()
        if closes:
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k][0] == name:
                    del self._open[k:]
                    break
        elif name not in _VOID:
            last = self._open[-1][0]
            if last in _CLOSED_BY_BLOCK or last == name and name in _CLOSED_BY_SAME:
                self._open.pop()
            _, path, aside, main = self._open[-1]
            names = _named(attributes)
            # Numbers in names count pages or their parts, so they say nothing of the template.
            label = _NUMBER.sub("#", ".".join([name, *sorted(names)]) if names else name)
            # The header of an article holds its title.
            if name not in _HOLDERS and not (main and name == "header"):
                aside = aside or name in _ASIDE or name not in _HEADINGS and bool(names & _ASIDE_NAMES)
            self._open.append((name, f"{path}/{label}", aside, main or name in _MAIN or bool(names & _MAIN_NAMES)))
            self.containers.append(self._open[-1][1])

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split()) if self._text else ""
        self._text.clear()
        if text:
            _, path, aside, main = self._open[-1]
            self.blocks.append((path, text, aside, main))

    def slots(self) -> list[tuple[str, str, bool, bool]]:
        """The blocks of the article, or of the page if it marks none."""
        slots = [b for b in self.blocks if not b[2]]
        return [b for b in slots if b[3]] or slots

    def main_text(self, template: frozenset[int]) -> str:
        """The text of the slots.  A page that the template would leave empty is a copy of
        its neighbours and keeps its text."""
        slots = self.slots()
        own = [b for b in slots if _hash(b[0], b[1]) not in template] if template else slots
        return " ".join(b[1] for b in own or slots)


def _named(attributes: str) -> set[str]:
    return {w for m in _NAMED.findall(attributes) for w in "".join(m).lower().split()} if "=" in attributes else set()


_TOKENS = "array<struct<token:long,container:boolean,chars:long,page_chars:long,low:long,high:long>>"
_TOKEN = pa.struct([("token", pa.int64()), ("container", pa.bool_()), *((c, pa.int64()) for c in ("chars", "page_chars", "low", "high"))])


def _tokens(pages: pa.Array) -> pa.Array:
    """Each page's distinct tokens, with their characters and those of all slots; ``low``
    and ``high`` are a hash of the page and of how often the token occurs there."""
    out = []
    for source in pages.to_pylist():
        page, found = Page(source), {}
        slots = page.slots()
        for token in [(_hash(c), True, 0) for c in page.containers] + [(_hash(b[0], b[1]), False, len(b[1])) for b in slots]:
            found[token] = found.get(token, 0) + 1
        key, total = _hash(source), sum(len(b[1]) for b in slots)
        out.append([])
        for (token, container, chars), n in found.items():
            mark = hash((key, n))
            out[-1].append({"token": token, "container": container, "chars": n * chars, "page_chars": total,
                            "low": mark & 0xFFFFFFFF, "high": mark >> 32})
    return pa.array(out, pa.list_(_TOKEN))


def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    known: dict[tuple, frozenset[int]] = {}
    for pages, templates in batches:
        out = []
        for source, template in zip(pages.to_pylist(), templates.to_pylist(), strict=True):
            key = tuple(template or ())
            if key not in known:
                known = {key: frozenset(key)}
            out.append(Page(source).main_text(known[key]))
        yield pa.array(out, pa.string())


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def host_templates(pages: DataFrame, *, url: str = "url", source: str = "html", least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, template): the hashes of all template texts of each host.

    An occurrence vector is kept as the sum of a hash for every page and number of
    occurrences, so it is added up before the shuffle and never held as a list.  Pages that
    were stored twice count twice in it.
    """
    tokens = pages.select(host_of(F.col(url)).alias("host"), F.inline(F.arrow_udf(_tokens, _TOKENS)(F.coalesce(F.col(source), F.lit("")))))
    vectors = (tokens.groupBy("host", "token", "container")
               .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in ("chars", "page_chars", "low", "high")))
               .where(F.col("n") >= least_pages))
    classes = vectors.groupBy("host", "n", "low", "high").agg(
        F.bool_or("container").alias("recurs"), (2 * F.sum("chars") <= F.max("page_chars")).alias("varies"),
        F.collect_list(F.when(~F.col("container"), F.col("token"))).alias("texts"))
    return (classes.where("recurs and varies and size(texts) > 0").groupBy("host")
            .agg(F.sort_array(F.flatten(F.collect_list("texts"))).alias("template")))


def extract_main_text(pages: DataFrame, *, url: str = "url", source: str = "html", into: str = "main_text",
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """All rows and columns with the page's main text in the column ``into``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one space.  Null and empty pages give an empty text; pages without
    a host share the empty one.  An older column of that name is replaced, and repeated
    rows give repeated results.
    """
    templates = host_templates(pages, url=url, source=source, least_pages=least_pages).checkpoint()
    size = templates.agg(F.sum(8 * F.size("template") + F.length("host") + 32)).first()[0] or 0
    templates = templates.toDF("template_host", "template_texts")
    rows = pages.drop(into).join(F.broadcast(templates) if size <= BROADCAST_BYTES else templates,
                                 host_of(F.col(url)) == F.col("template_host"), "left")
    text = F.arrow_udf(_extract, "string")(F.coalesce(F.col(source), F.lit("")), F.col("template_texts"))
    return rows.withColumn(into, text).drop("template_host", "template_texts")
