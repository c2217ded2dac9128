"""Main text of web pages: structural rules, then removal of each site's recurring templates.

A page is parsed once into an element tree.  Elements that HTML or their class
names declare to be menus, notices, adverts, comments and the like go at once.
What is left is cut into blocks, each listing the hashes of the container
elements around it.  Spark counts those hashes per host; containers that recur
across many different pages of a host are its template and are removed too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.batches import store, text_slices

# Elements whose text is never part of an article.
DROPPED = frozenset("script style noscript template head nav footer aside form button select textarea "
                    "iframe svg object dialog menu canvas audio video map".split())
# Words of a class or id that mark an element as something beside the article.
BESIDE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
                   "cookie cookies consent gdpr notice notices newsletter subscribe subscription signup sidebar "
                   "menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead comment "
                   "comments respond reply replies disqus share sharing social related recommended popup modal "
                   "overlay login search widget toolbar hidden".split())
ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu "
                  "menubar toolbar".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
CONTAINERS = frozenset("div section ul ol dl table figure details center fieldset".split())
BLOCKS = CONTAINERS | frozenset("header address article aside blockquote body br caption dd dt figcaption footer form h1 h2 "
                                "h3 h4 h5 h6 hr legend li main menu nav option p pre summary tbody td tfoot th thead "
                                "tr html head dialog optgroup select textarea button".split())
# A start tag that ends open elements: those it ends, and where the search for them stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
INSIDE_P = frozenset("br td th tr li dt dd option tbody thead tfoot caption legend summary figcaption html body "
                     "head button".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

BLOCK_ROWS = "array<struct<text: string, within: array<long>>>"


class Page:
    """Elements of a page in document order; an element's items are its texts and children."""

    def __init__(self, source: str):
        self.tags, self.attributes, self.parents, self.items = ["#root"], [""], [-1], [[]]
        self._read(source)
        self.sizes = [0] * len(self.tags)
        for node in range(len(self.tags) - 1, -1, -1):
            self.sizes[node] = sum(len(x.strip()) if isinstance(x, str) else self.sizes[x]
                                   for x in self.items[node])

    def _read(self, source: str) -> None:
        at, stack = 0, [0]

        def text(piece: str) -> None:
            if piece:
                self.items[stack[-1]].append(html.unescape(piece) if "&" in piece else piece)

        def close(names, stops=frozenset()) -> None:
            for depth in range(len(stack) - 1, 0, -1):
                tag = self.tags[stack[depth]]
                if tag in names:
                    while len(stack) > depth:
                        space = self.tags[stack.pop()] in BLOCKS
                        if space:
                            self.items[stack[-1]].append(" ")
                    return
                if tag in stops:
                    return

        while found := TAG.search(source, at):
            text(source[at:found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                close({tag})
                continue
            if tag in BLOCKS:
                if tag not in INSIDE_P:
                    close({"p"}, {"article", "main", "div", "section", "td", "li", "blockquote", "body", "button"})
                self.items[stack[-1]].append(" ")
            if tag in ENDS:
                close(*ENDS[tag])
            if tag in VOID:
                continue
            self.items[stack[-1]].append(len(self.tags))
            stack.append(len(self.tags))
            self.tags.append(tag)
            self.attributes.append(found[3])
            self.parents.append(stack[-2])
            self.items.append([])
            if tag in RAW and not found[3].endswith("/"):
                end = re.compile(f"</{tag}", re.I).search(source, at)
                at = end.start() if end else len(source)
        text(source[at:])

    def beside(self, node: int) -> bool:
        """Whether class, id, role or visibility set an element apart from the article."""
        if not (raw := self.attributes[node]) or raw.isspace():
            return False
        values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(raw)}
        names = f"{values.get('class', '')} {values.get('id', '')}"
        return ("hidden" in values or values.get("aria-hidden") == "true"
                or values.get("role", "").lower() in ROLES
                or bool(re.search(r"display\s*:\s*none", values.get("style", "")))
                or any(word.lower() in BESIDE for word in WORD.findall(names)))

    def content(self) -> tuple[list[int], set[int]]:
        """The elements that hold the article, and all elements to leave out."""
        beside = [i > 0 and tag not in ("html", "body") and self.beside(i) for i, tag in enumerate(self.tags)]
        roots = [i for i, tag in enumerate(self.tags) if not beside[i] and self.sizes[i]
                 and (tag in ("article", "main") or 'role="main"' in self.attributes[i])]
        inside_main: set[int] = set()
        depth = [0] * len(self.tags)  # elements around this one that are named as something beside an article
        for i in range(1, len(self.tags)):
            depth[i] = depth[self.parents[i]] + beside[i]
        best = max(roots, key=lambda i: (self.tags[i] == "article", -depth[i], self.sizes[i]), default=None)
        around, node = set(), best
        while node is not None and node > 0:  # whatever is named around the article stays
            around.add(node)
            node = self.parents[node]
        out: set[int] = set()
        for i, tag in enumerate(self.tags):
            if self.parents[i] in inside_main or i in roots:
                inside_main.add(i)
            apart = tag in DROPPED or beside[i] or tag == "header" and i not in inside_main
            wraps = best is None and tag in CONTAINERS and self.sizes[i] > 0.8 * self.sizes[0]
            if self.parents[i] in out or apart and i not in around and not wraps:
                out.add(i)
        kept = [i for i in roots if i not in out]
        articles = [i for i in kept if self.tags[i] == "article"] or kept
        held: set[int] = set()
        tops = []
        for i in articles:
            node = self.parents[i]
            while node > 0 and node not in held:
                node = self.parents[node]
            held.add(i)
            if node <= 0:
                tops.append(i)
        return tops or [0], out

    def blocks(self) -> list[tuple[str, list[int]]]:
        """The article's text in order, cut where the containers around it change."""
        tops, out = self.content()
        total = sum(self.sizes[i] for i in tops)
        digests: dict[int, int] = {}
        for i in range(len(self.tags) - 1, 0, -1):
            pieces = [" ".join(x.split()) if isinstance(x, str) else str(digests[x]) for x in self.items[i]]
            digests[i] = xxhash.xxh64_intdigest(f"{self.tags[i]}\0" + "\0".join(p for p in pieces if p)) - (1 << 63)
        found: list[tuple[list[str], tuple]] = []
        work = [(top, ()) for top in reversed(tops)]
        while work:
            item, within = work.pop()
            if isinstance(item, str):
                if not found or found[-1][1] != within:
                    found.append(([], within))
                found[-1][0].append(item)
            elif item not in out:
                if self.tags[item] in CONTAINERS and item not in tops and 0 < 2 * self.sizes[item] < total:
                    within = (*within, digests[item])
                work.append((" ", within))
                work.extend((x, within) for x in reversed(self.items[item]))
                if self.tags[item] not in BLOCKS:
                    work[-1 - len(self.items[item])] = ("", within)
        return [(text, list(within)) for pieces, within in found if (text := " ".join("".join(pieces).split()))]


def page_blocks(source: str | None) -> list[tuple[str, list[int]]]:
    return Page(source).blocks() if source else []


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user and port; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit(""))


def extract_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.1) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    A container is a host's template if it recurs on at least ``min_pages``
    pages and ``min_share`` of the host's pages, counting pages with the same
    text once, and makes up less than half of the page's text.  A null or
    empty page has empty text; pages without a host share one.  Rows that
    repeat are returned as often as they occur.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("within", pa.list_(pa.int64()))]))
        for part in text_slices(batches, "html"):
            blocks = [[{"text": text, "within": within} for text, within in page_blocks(source)]
                      for source in part["html"].to_pylist()]
            keep = [name for name in part.schema.names if name != "html"]
            yield pa.RecordBatch.from_arrays([*(part[name] for name in keep), pa.array(blocks, kind)],
                                             [*keep, "blocks"])

    keyed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"),
                         F.xxhash64("page_id", "url", "html").alias("row_key"), "html")
    kinds = {f.name: f.dataType.simpleString() for f in keyed.schema if f.name != "html"}
    parsed = store(keyed.mapInArrow(parse, ", ".join(f"{n} {k}" for n, k in kinds.items())
                                    + f", blocks {BLOCK_ROWS}"), "page-blocks")

    def text_of(blocks: Column) -> Column:
        return F.array_join(F.transform(blocks, lambda b: b["text"]), " ")

    def within_of(blocks: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(blocks, lambda b: b["within"])))

    framed = F.exists("blocks", lambda b: F.size(b["within"]) > 0)
    result = ["page_id", "url", "text", F.length("text").cast("long").alias("n_chars")]
    plain = parsed.where(~framed).withColumn("text", text_of(F.col("blocks")))

    seen = parsed.select("host", F.xxhash64(text_of(F.col("blocks"))).alias("content"),
                         within_of(F.col("blocks")).alias("within"))
    elements = (seen.select("host", "content", F.explode("within").alias("element")).distinct()
                .groupBy("host", "element").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    hosts = seen.groupBy("host", "content").agg(F.lit(1)).groupBy("host").agg(F.count("*").alias("n_host"))
    templates = store(elements.join(hosts, "host").where(F.col("n") >= min_share * F.col("n_host"))
                      .select("host", "element"), "site-templates")
    cut = (parsed.where(framed).select("row_key", "host", F.explode(within_of(F.col("blocks"))).alias("element"))
           .join(templates, ["host", "element"]).groupBy("row_key").agg(F.collect_set("element").alias("cut")))
    left = F.filter("blocks", lambda b: ~F.arrays_overlap(b["within"], F.coalesce("cut", F.array().cast("array<bigint>"))))
    trimmed = parsed.where(framed).join(cut, "row_key", "left").withColumn("text", text_of(left))
    return plain.select(*result).unionByName(trimmed.select(*result))
