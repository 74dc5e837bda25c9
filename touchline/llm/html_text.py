"""The main text of web pages through wrappers inferred for each host.

A wrapper is a union-free regular expression over a page's tags and texts: a sequence of
tags, texts that the host's pages share, and slots for texts that vary, in which parts may be
optional or repeat. Pages of a host are aligned one by one; each mismatch becomes a repeated or an optional
part. What fills the slots of a page is its article. An element that marks an article is one text of the page.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Set
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from functools import cache, lru_cache
from hashlib import blake2b
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import saved
from touchline.llm.url_rules import url_host

# Wrappers with fewer characters in all go to every task; more are joined by host.
BROADCAST_CHARS = 16_000_000

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?/]?[a-zA-Z](?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*(?:>|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<", re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)(.*)", re.S)
_HINT = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

# Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "title"}

_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.I) for name in RAW}

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Open elements that a start tag closes, besides a paragraph.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Elements that format text within a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}

# Elements, and words in class, id and role attributes, that mark other things than the article.
OTHER_ELEMENTS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
OTHER_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
MAIN_ELEMENTS = {"article", "main"}

# A name such as has-sidebar or search-page tells about the page around it, not what the element is.
ABOUT_FIRST, ABOUT_LAST = {"has", "no", "show", "hide", "with", "without"}, {"layout", "page", "template"}


@dataclass
class Block:
    """A text between two block boundaries, with the open elements around it.

    article: which element of the page marks the article that the text is in, if any.
    """

    path: str
    text: str
    linked: int
    article: int | None = None


def _step(name: str, attributes: str) -> str:
    """An element's name with its classes, id and role; of these only letters count, with a hyphen between words."""
    if name in ("html", "body"):
        return name
    names = " ".join(g for m in _HINT.finditer(attributes) for g in m.groups() if g).lower().split()
    return ".".join([name, *sorted({"-".join(re.findall("[a-z]+", n)) for n in names} - {""})])


def _words(step: str) -> set[str]:
    """The words in the names of an element that say what it is."""
    names = [n.split("-") for n in step.split(".")[1:]]
    return {w for n in names if len(n) == 1 or not (n[0] in ABOUT_FIRST or n[-1] in ABOUT_LAST) for w in n}


def blocks(page: str | None) -> list[Block]:
    """The page's non-empty text blocks in order; character references decoded, white space as one space."""
    stack: list[str] = []
    starts: list[int] = []
    found: list[Block] = []
    parts: list[str] = []
    linked, in_link, at, page = 0, False, 0, page or ""

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            depth = _article_depth(path := "/".join(stack))
            found.append(Block(path, text, linked, None if depth is None else starts[depth]))
        parts.clear()
        linked = 0

    while m := _TOKEN.match(page, at):
        token, at = m[0], m.end()
        tag = _TAG.match(token) if token[0] == "<" else None
        if not tag:
            if token[0] != "<" or token == "<":
                parts.append(token)
                linked += len(token) * in_link
        elif (name := tag[2].lower()) in RAW:
            if not tag[1]:
                end = _RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
        elif name in INLINE:
            in_link = not tag[1] if name == "a" else in_link
            if name == "br":
                parts.append(" ")
        else:
            close()
            in_link = False
            if tag[1]:
                opened = max((i for i, s in enumerate(stack) if s.split(".", 1)[0] == name), default=-1)
                if opened >= 0:
                    del stack[opened:], starts[opened:]
            elif name not in VOID:
                while stack and (top := stack[-1].split(".", 1)[0]) and (top == "p" or top in CLOSES.get(name, ())):
                    stack.pop()
                    starts.pop()
                stack.append(_step(name, tag[3]))
                starts.append(at)
    close()
    return found


@dataclass
class Part:
    """One element of a wrapper: a block's path, with its text if that is the same on other pages, or
    a group of parts. Parts may be absent or repeat.

    pages: how many pages have it in this place. at: the blocks of a single page that it stands for.
    """

    path: str = ""
    group: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    text: str = ""
    pages: int = 1
    at: list[int] = field(default_factory=list)

    @property
    def key(self) -> str:
        return f"{self.path}={self.text}" if self.path else "(" + " ".join(p.key for p in self.group) + ")"

    def __str__(self) -> str:
        return (self.key if self.path else f"({' '.join(map(str, self.group))})") + "+" * self.repeated + "?" * self.optional


def _merged(copies: list[Part], pages: Callable[[Iterable[int]], int]) -> Part:
    """Parts with the same key as one."""
    group = [_merged(list(g), pages) for g in zip(*(p.group for p in copies), strict=True)]
    return Part(copies[0].path, group, any(p.optional for p in copies), any(p.repeated for p in copies), copies[0].text, pages(p.pages for p in copies), [i for p in copies for i in p.at])


def fold_repeats(parts: list[Part]) -> list[Part]:
    """Replace neighbouring copies of a part, or of up to eight slots, by one repeated part."""
    for size in range(1, 9):
        keys = [p.key for p in parts]
        out: list[Part] = []
        i = 0
        while i < len(parts):
            own, n = keys[i : i + size], 1
            while len(own) == size and (size == 1 or not any(p.text for p in parts[i : i + size])) and keys[i + n * size : i + (n + 1) * size] == own:
                n += 1
            if n == 1:
                out.append(parts[i])
                i += 1
                continue
            each = [_merged(parts[i + k : i + n * size : size], max) for k in range(size)]
            one = each[0] if size == 1 else Part(group=each, pages=max(p.pages for p in each))
            one.repeated = True
            out.append(one)
            i += n * size
        parts = out
    return parts


def shared_texts(wrapper: list[Part], page: list[Part]) -> list[tuple[int, int]]:
    """Where a wrapper and a page have the same texts in the same order."""
    a, b = ([i for i, p in enumerate(parts) if p.text] for parts in (wrapper, page))
    same = SequenceMatcher(None, [wrapper[i].key for i in a], [page[i].key for i in b], autojunk=False)
    return [(a[i + k], b[j + k]) for i, j, n in same.get_matching_blocks() for k in range(n)]


def align(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The smallest change of a wrapper that also fits the page: matched parts join, others become optional.

    Shared texts are matched first, then the slots between them.
    """
    out: list[Part] = []
    i = j = 0
    for to, until in [*shared_texts(wrapper, page), (len(wrapper), len(page))]:
        one, other = wrapper[i:to], page[j:until]
        for what, a, b, c, d in SequenceMatcher(None, [p.key for p in one], [p.key for p in other], autojunk=False).get_opcodes():
            if what == "equal":
                out += [_merged([p, q], sum) for p, q in zip(one[a:b], other[c:d], strict=True)]
            else:
                out += [replace(p, optional=True) for p in one[a:b] + other[c:d]]
        out += [_merged([p, q], sum) for p, q in zip(wrapper[to : to + 1], page[until : until + 1], strict=True)]
        i, j = to + 1, until + 1
    return fold_repeats(out)


def page_parts(own: list[tuple[str, str]], common: Set[tuple[str, str]], pages: int = 1) -> list[Part]:
    """A page's blocks, given as path and digest of the text, as parts: common texts stay, others become slots."""
    return fold_repeats([Part(path, text=text if (path, text) in common else "", pages=pages, at=[i]) for i, (path, text) in enumerate(own)])


def template_blocks(wrapper: list[Part], page: list[Part]) -> set[int]:
    """The page's blocks that match a text of the wrapper which other pages have in the same place."""
    return {at for i, j in shared_texts(wrapper, page) if wrapper[i].pages > 1 for at in page[j].at}


def _marks_article(step: str) -> bool:
    return step.split(".")[0] in MAIN_ELEMENTS or bool(MAIN_ELEMENTS & _words(step))


@cache
def _article_depth(path: str) -> int | None:
    """Which of the elements around a text marks its article: the outermost `article` or else the outermost one with such a name."""
    steps = path.split("/")
    marks = [i for i, s in enumerate(steps) if _marks_article(s)]
    return next((i for i in marks if steps[i].split(".")[0] == "article"), marks[0] if marks else None)


@cache
def _other(path: str) -> bool:
    """Whether a slot lies in a menu, footer, advert or the like; a header counts unless it heads the article.

    What stands around a marked article is such a part only if a whole name says so.
    """
    steps = path.split("/")
    around = next((i for i, s in enumerate(steps) if _marks_article(s)), 0)
    inside = False
    for i, step in enumerate(steps):
        name, *names = step.split(".")
        if name in OTHER_ELEMENTS or OTHER_WORDS & (set(names) if i < around else _words(step)) or (name == "header" and not inside):
            return True
        inside = inside or name in MAIN_ELEMENTS
    return False


def sections(page: str | None) -> list[Block]:
    """The page's blocks outside of menus, footers, adverts and the like; those of one marked article are one, a line each."""
    found = []
    for article, same in groupby((b for b in blocks(page) if not _other(b.path)), lambda b: b.article):
        own = list(same)
        if article is None:
            found += own
        else:
            path = "/".join(own[0].path.split("/")[: _article_depth(own[0].path) + 1])
            found.append(Block(path, "\n".join(b.text for b in own), sum(b.linked for b in own), article))
    return found


def _digest(text: str) -> str:
    return blake2b(text.encode(errors="surrogatepass"), digest_size=8).hexdigest()


def _packed(parts: list[Part]) -> list:
    return [[p.path, _packed(p.group), p.optional, p.repeated, p.text, p.pages] for p in parts]


def _unpacked(rows: list) -> list[Part]:
    return [Part(path, _unpacked(group), *rest) for path, group, *rest in rows]


@dataclass
class Template:
    """What some pages of a host have in common: their wrapper, and how much text, linked or not, each slot holds."""

    wrapper: list[Part] | None = None
    chars: Counter[str] = field(default_factory=Counter)
    linked: Counter[str] = field(default_factory=Counter)

    def add(self, wrapper: list[Part], chars: dict[str, int], linked: dict[str, int]) -> None:
        self.wrapper = wrapper if self.wrapper is None else align(self.wrapper, wrapper)
        self.chars.update(chars)
        self.linked.update(linked)

    def packed(self) -> str:
        return json.dumps([_packed(self.wrapper or []), self.chars, self.linked])


def _joined(packed: Iterable[str]) -> Template:
    whole = Template()
    for row in sorted(packed):
        wrapper, chars, linked = json.loads(row)
        whole.add(_unpacked(wrapper), chars, linked)
    return whole


_BLOCKS = "array<struct<path: string, text: string, chars: int, linked: int>>"


def _page_sections(pages: DataFrame) -> DataFrame:
    """(host, blocks): the sections of each page; copies count once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hosts, found = [], []
            for host, page in zip(b["host"].to_pylist(), b["html"], strict=True):
                if own := sections(page.as_py()):
                    hosts.append(host)
                    found.append([{"path": x.path, "text": _digest(x.text), "chars": len(x.text), "linked": x.linked} for x in own])
            kind = pa.list_(pa.struct({"path": pa.string(), "text": pa.string(), "chars": pa.int32(), "linked": pa.int32()}))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(found, kind)], ["host", "blocks"])

    return pages.select("host", "html").mapInArrow(read, f"host string, blocks {_BLOCKS}").distinct()


def common_texts(pages: DataFrame) -> DataFrame:
    """(host, common): the texts that more than half of a host's pages with such a path have there, and two pages at least."""
    each = pages.select("host", F.explode(F.array_distinct(F.transform("blocks", lambda b: F.struct(b["path"].alias("path"), b["text"].alias("text"))))).alias("b"))
    texts = each.groupBy("host", "b.path", "b.text").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    paths = pages.select("host", F.explode(F.array_distinct("blocks.path")).alias("path")).groupBy("host", "path").agg(F.count(F.lit(1)).alias("of"))
    return texts.join(paths, ["host", "path"]).where("2 * n > of").groupBy("host").agg(F.collect_list(F.struct("path", "text")).alias("common"))


def _by_host(pages: DataFrame, found: DataFrame, size: Column) -> DataFrame:
    """`pages` with what was found for their host; small tables go to every task."""
    total = found.agg(F.sum(F.length("host") + size)).first()[0] or 0
    return pages.join(F.broadcast(found) if total < BROADCAST_CHARS else found, "host", "left")


def infer_wrappers(pages: DataFrame, salts: int = 16) -> DataFrame:
    """(host, wrapper, links, common): each host's wrapper, the paths of mostly linked slots, and the texts its pages share.

    pages: (host, html). Texts that a host's pages share become the wrapper's template, others become
    slots. Each task aligns the pages it reads and passes on one template per host and batch. Templates are
    aligned with each other in `salts` groups of a host first and then for the whole host, so a host
    with a third of all pages spreads over tasks.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: dict[str, Template] = defaultdict(Template)
            layouts: dict[str, dict[str, tuple[list, set, int]]] = defaultdict(dict)
            for host, page, shared in zip(*(b[c].to_pylist() for c in ("host", "blocks", "common")), strict=True):
                own, common = [(x["path"], x["text"]) for x in page], {(x["path"], x["text"]) for x in shared or ()}
                for x, key in zip(page, own, strict=True):
                    if key not in common:
                        found[host].chars[x["path"]] += x["chars"]
                        found[host].linked[x["path"]] += x["linked"]
                layout = " ".join(f"{path}={text if (path, text) in common else ''}" for path, text in own)
                layouts[host][layout] = own, common, layouts[host].get(layout, (0, 0, 0))[2] + 1
            for host, each in layouts.items():
                for own, common, n in each.values():
                    found[host].add([replace(p, at=[]) for p in page_parts(own, common, n)], {}, {})
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([t.packed() for t in found.values()], pa.string())], ["host", "template"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows["host"].iloc[:1], "template": [_joined(rows["template"]).packed()]})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        t = _joined(rows["template"])
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(_packed(t.wrapper or []))], "links": [sorted(s for s in t.chars if 2 * t.linked[s] >= t.chars[s])]})

    own = saved(_page_sections(pages), "page-sections")
    common = saved(common_texts(own), "common-texts")
    parts = _by_host(own, common, 100 * F.size("common")).select("host", "blocks", "common").mapInArrow(of_batches, "host string, template string")
    some = parts.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(salts)).alias("salt")).applyInPandas(join, "host string, template string")
    return some.groupBy("host").applyInPandas(finish, "host string, wrapper string, links array<string>").join(common, "host", "left")


@lru_cache(maxsize=64)
def _wrapper(packed: str) -> list[Part]:
    return _unpacked(json.loads(packed))


def article(page: str | None, wrapper: str | None, common: list[dict[str, str]] | None, links: list[str] | None) -> list[str]:
    """The texts of the page's article.

    Menus, footers, adverts and the like are out. The rest is matched against the wrapper of the page's host: what
    fills slots counts. If marked articles do, only these count, each as a whole; a page whose marked articles
    all belong to the template keeps them. Without marks, slots of mostly linked text are out.
    """
    own = sections(page)
    shared = {(x["path"], x["text"]) for x in common or ()}
    template = template_blocks(_wrapper(wrapper), page_parts([(b.path, _digest(b.text)) for b in own], shared)) if shared and wrapper else ()
    slots = [b for i, b in enumerate(own) if i not in template]
    marked = [b.text for b in slots if b.article is not None] or [b.text for b in own if b.article is not None]
    return marked or [b.text for b in slots if b.path not in (links or ())]


def _text_in(page: pa.Array, wrapper: pa.Array, common: pa.Array, links: pa.Array) -> pa.Array:
    """The article's texts, one to a line."""
    return pa.array(["\n".join(article(p.as_py(), *rest)) for p, *rest in zip(page, wrapper.to_pylist(), common.to_pylist(), links.to_pylist(), strict=True)], pa.string())


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of `pages` (page_id, url, html).

    text holds the article's blocks in page order, one to a line, with character references
    decoded and white space within a block as one space. It is empty for null or empty pages and for
    pages without an article. Pages without a host in their url share one wrapper. Rows that repeat are
    extracted again; other columns are ignored.
    """
    own = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = saved(infer_wrappers(own), "wrappers")
    joined = _by_host(own, wrappers, F.length("wrapper") + 100 * F.size(F.coalesce("common", F.array())) + F.length(F.array_join("links", " ")))
    texts = joined.select("page_id", "url", F.arrow_udf(_text_in, "string")("html", "wrapper", "common", "links").alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
