"""Main text of web pages by wrappers that are inferred from the pages of each host.

A wrapper is a union-free regular expression over page elements: a sequence of elements, each of
which may be optional or repeated, with text slots. It starts as the structure of one page, in
which neighbouring groups of equal elements are folded into one repeated group. Aligning it with
another page resolves each mismatch: an element on one side only becomes optional, and text that
differs becomes a slot, while text that never differs is part of the template.

Wrappers hold no texts, so each task reduces its pages to one small wrapper per host, and these
are merged in two steps; no task gets all pages of a host.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paidlens.llm.url_rules import host_of
from paidlens.session import checkpoint_root

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|textarea|title|select|iframe|object)\b.*?(?:</\1\s*>|\Z)"""
                 r"""|<(/?)([a-z][a-z0-9-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes if it is still open: elements whose end tag may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements and words in class, id or role that mark page furniture.
FURNITURE_TAGS = set("nav footer aside form button menu dialog header head".split())
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices popup promo promotion related replies reply respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe toolbar widget".split())

#: Words that may stand beside those in a name of page furniture.
PLAIN_WORDS = set("all area article bar block blog bottom box button container content entry form group inner item items latest "
                  "left links list main outer post posts reader readers recent right section site thread top user users visitor "
                  "wrap wrapper".split())
#: Deeper elements belong to the one at this depth, unless they are page furniture.
DEEPEST = 150
#: The most elements that repeat as one group.
LONGEST_GROUP = 50


@dataclass(slots=True)
class Element:
    """An element of a page or wrapper. ``said`` is a digest of its text while all pages agree."""

    name: str
    parts: list[Element] = field(default_factory=list)
    optional: int = 0
    repeated: int = 0  # elements in the repeated group, 0 if it occurs once
    letters: int = 0
    pages: int = 1
    said: int | None = 0
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def plain(self) -> list:
        return [self.name, [x.plain() for x in self.parts], self.optional, self.repeated, self.letters, self.pages, self.said]

    @classmethod
    def of(cls, plain: list) -> Element:
        return cls(plain[0], [cls.of(x) for x in plain[1]], *plain[2:])


def element_name(tag: str, attributes: str) -> str:
    names = {"-".join(re.findall(r"[a-z]+", name)) for m in NAMED.finditer(attributes)
             for name in (m[2] or m[3] or m[4] or "").lower().split()}
    return " ".join([tag, *sorted(names - {""})])


@lru_cache(maxsize=1 << 16)
def is_furniture(name: str) -> bool:
    """Whether the tag or a whole class name, id or role says so: ``comment-list`` does, ``no-comments`` doesn't."""
    tag, *names = name.split(" ")
    return tag in FURNITURE_TAGS or tag not in ("html", "body", "main") and any(
        not FURNITURE_WORDS.isdisjoint(words) and FURNITURE_WORDS.union(PLAIN_WORDS).issuperset(words)
        for words in (x.split("-") for x in names))


def parse_page(page: str) -> Element:
    """The page's elements with their blocks of text, numbered in page order."""
    top = Element("page")
    stack, text, count = [("", top)], [], 0
    is_open: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal count
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            stack[-1][1].blocks.append((count, block))
            count += 1

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        if not any(is_open[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = stack[depth][0]
            if tag in tags:
                is_open.subtract(tag for tag, _ in stack[depth:])
                del stack[depth:]
                return
            if tag in within:
                return

    def enter(tag: str, name: str) -> None:
        parent = stack[-1][1]
        if len(stack) <= DEEPEST or is_furniture(name) and not is_furniture(parent.name):
            parent.parts.append(Element(name))
            parent = parent.parts[-1]
        stack.append((tag, parent))
        is_open[tag] += 1

    at = 0
    for m in TAG.finditer(page):
        text.append(page[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        name = element_name(tag, m[4]) if " " in m[4] and not m[2] else tag
        if tag in INLINE and (m[2] or tag in VOID or not is_furniture(name)) and not is_open[tag]:
            continue
        end_block()
        if m[2]:
            close({tag})
        else:
            if tag not in INLINE:
                close({"p"}, {"div", "article", "section", "td", "li", "blockquote"})
            close(CLOSES.get(tag, set()), {"ul", "ol", "dl", "table"})
            if tag not in VOID and not m[4].endswith("/"):
                enter(tag, name)
    text.append(page[at:])
    end_block()
    return top


def absorb(one: Element, other: Element, pages: bool) -> None:
    """Makes ``one`` match what ``other`` does too: the next page, or the next of a repeated group."""
    one.parts = align(one.parts, other.parts, pages)
    one.optional |= other.optional
    one.repeated = max(one.repeated, other.repeated)
    one.letters += other.letters
    one.blocks += other.blocks
    if pages:
        one.pages += other.pages
        one.said = one.said if one.said == other.said else None
    else:  # the digest of a repeated group covers all its texts
        one.said = zlib.crc32(f"{one.said} {other.said}".encode())


def pairs(left: list[Element], right: list[Element]) -> Iterator[tuple[Element | None, Element | None]]:
    """Both sequences side by side, with as many equal names opposite each other as possible."""
    if [x.name for x in left] == [x.name for x in right]:
        yield from zip(left, right)
        return
    table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            table[i][j] = table[i + 1][j + 1] + 1 if left[i].name == right[j].name else max(table[i + 1][j], table[i][j + 1])
    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i].name == right[j].name:
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif j == len(right) or i < len(left) and table[i + 1][j] >= table[i][j + 1]:
            yield left[i], None
            i += 1
        else:
            yield None, right[j]
            j += 1


def align(left: list[Element], right: list[Element], pages: bool) -> list[Element]:
    out = []
    for one, other in pairs(left, right):
        if one and other:
            absorb(one, other, pages)
        else:
            (one or other).optional = 1
        out.append(one or other)
    return out


def fold(element: Element) -> Element:
    """Turns neighbouring groups of equal elements into one repeated group, innermost first."""
    out: list[Element] = []
    for part in element.parts:
        out.append(fold(part))
        size = 1
        while size <= LONGEST_GROUP and 2 * size <= len(out):
            if out[-1].name == out[-1 - size].name and all(a.name == b.name for a, b in zip(out[-2 * size:-size], out[-size:])):
                for a, b in zip(out[-2 * size:-size], out[-size:]):
                    absorb(a, b, False)
                    a.repeated = max(a.repeated, size)
                del out[-size:]
                size = 0
            size += 1
    element.parts = out
    texts = [text for _, text in element.blocks]
    element.letters, element.said = sum(map(len, texts)), zlib.crc32("\n".join(texts).encode("utf-8", "replace"))
    return element


def structure(page: str | None) -> Element:
    return fold(parse_page(page or ""))


def weight(x: Element) -> int:
    """Letters in an element and its parts, without page furniture."""
    return 0 if is_furniture(x.name) else x.letters + sum(map(weight, x.parts))


def is_marked(x: Element) -> bool:
    return x.name.split(" ", 1)[0] in ("article", "main") or any("main" in name.split("-") for name in x.name.split(" ")[1:])


def marked_elements(x: Element, anywhere: bool = False) -> Iterator[Element]:
    """The outermost article and main elements outside page furniture, or only outside its tags."""
    if is_marked(x):
        yield x
    elif not is_furniture(x.name) or anywhere and x.name.split(" ", 1)[0] not in FURNITURE_TAGS:
        for part in x.parts:
            yield from marked_elements(part, anywhere)


def marked_text(page: Element) -> list[Element]:
    """The outermost article and main elements of a page that hold text."""
    found = [x for x in marked_elements(page) if weight(x)]
    if not found:  # what encloses most of the page's text isn't furniture, whatever its name
        found = [x for x in marked_elements(page, True) if weight(x)]
        if 2 * sum(map(weight, found)) <= sum(x.letters for x in walk(page)):
            return []
    return found


def largest_text(page: Element) -> Element:
    """The smallest element with most of the text outside page furniture and marked elements."""
    def unmarked(x: Element) -> int:
        return 0 if is_furniture(x.name) or is_marked(x) else x.letters + sum(map(unmarked, x.parts))

    top = page
    while top.parts and unmarked(best := max(top.parts, key=unmarked)) > 0.6 * unmarked(top) and best.parts:
        top = best
    return top


def inside(x: Element) -> Iterator[Element]:
    """An element and all in it that isn't page furniture; a header with a heading belongs to the text."""
    yield x
    for part in x.parts:
        heading = part.name.split(" ", 1)[0] == "header" and any(y.name[:2] in ("h1", "h2") for y in part.parts)
        if heading or not is_furniture(part.name):
            yield from inside(part)


def main_elements(wrapper: Element, template_pages: int = 5) -> set[int]:
    """The ids of the wrapper's elements that hold the main text of pages without an article or main element.

    They lie in the element with most of the text. Left out is furniture inside it, and text
    that was the same on ``template_pages`` pages or more while other text there differed.
    """
    found = list(inside(largest_text(wrapper)))
    template = [x for x in found if x.letters and x.said is not None and x.pages >= template_pages]
    if any(x.letters and x.said is None for x in found):
        found = [x for x in found if not any(x is y for y in template)]
    return set(map(id, found))


@lru_cache(maxsize=512)
def read_wrapper(text: str) -> tuple[Element, set[int]]:
    wrapper = Element.of(json.loads(text))
    return wrapper, main_elements(wrapper)


def main_text(page: str | None, wrapper_text: str | None) -> str:
    """The blocks of a page's main text, one a line.

    They are all those of the page's own article and main elements. A page without one has its text where
    its host's wrapper has it or, if nothing is there, in its own largest element.
    """
    if not page:
        return ""
    top = structure(page)
    if marked := marked_text(top):
        return "\n".join(text for _, text in sorted(block for y in marked for x in inside(y) for block in x.blocks))
    wrapper, main = read_wrapper(wrapper_text or json.dumps(top.plain()))
    blocks: list[tuple[int, str]] = []

    def visit(element: Element, known: Element | None, inside: bool) -> None:
        inside = id(known) in main if known else inside and not is_furniture(element.name)
        if inside:
            blocks.extend(element.blocks)
        for part, model in pairs(element.parts, known.parts if known else []):
            if part:
                visit(part, model, inside)

    visit(top, wrapper, False)
    blocks = blocks or [block for x in inside(largest_text(top)) for block in x.blocks]
    return "\n".join(text for _, text in sorted(blocks))


def merge_wrappers(texts: Iterator[str]) -> str:
    whole = None
    for text in texts:
        wrapper = Element.of(json.loads(text))
        if whole is None:
            whole = wrapper
        else:
            absorb(whole, wrapper, True)
    return json.dumps(whole.plain())


def infer_wrappers(pages: DataFrame, host: str = "host", page: str = "html", spread: int = 64) -> DataFrame:
    """One row per host: ``host`` and its ``wrapper``, from all its pages with text."""

    def reduce_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Element] = {}
        part = 0
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                element, name = structure(text.as_py()), name.as_py()
                for x in walk(element):
                    x.blocks = []
                if name in found:
                    absorb(found[name], element, True)
                else:
                    found[name] = element
            if len(found) > 5_000:
                yield partial(found)
                found = {}
        yield partial(found)

    def partial(found: dict[str, Element]) -> pa.RecordBatch:
        texts = [json.dumps(x.plain()) for x in found.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [merge_wrappers(sorted(rows["wrapper"]))]})

    partials = (pages.select(F.col(host), F.col(page)).where(F.col(page) != "")
                .mapInArrow(reduce_pages, "host string, wrapper string")
                .withColumn("share", F.pmod(F.xxhash64("wrapper"), F.lit(spread))))
    some = partials.groupBy("host", "share").applyInPandas(merge, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(merge, "host string, wrapper string")


def walk(element: Element) -> Iterator[Element]:
    yield element
    for part in element.parts:
        yield from walk(part)


def extract_main_text(pages: DataFrame, *, url: str = "url", page: str = "html", to: str = "text",
                      broadcast_bytes: int = 32 << 20) -> DataFrame:
    """``pages`` with the main text of each in the column ``to``, empty for a null or empty page.

    Pages without a host share one wrapper. The wrappers are measured first: up to
    ``broadcast_bytes`` they are broadcast, beyond that they are joined by a shuffle.
    """
    checkpoint_root(pages.sparkSession)
    wrappers = infer_wrappers(pages.select(host_of(url).alias("host"), F.col(page).alias("html")), "host", "html").checkpoint()
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0

    @arrow_udf("string")
    def extract(texts: pa.Array, models: pa.Array) -> pa.Array:
        return pa.array((main_text(text.as_py(), model.as_py()) for text, model in zip(texts, models)), pa.string())

    rows = pages.select(F.struct("*").alias("row"), host_of(url).alias("host"), F.col(page).alias("html"))
    joined = rows.join(F.broadcast(wrappers) if size <= broadcast_bytes else wrappers, "host", "left")
    kept = [F.col("row")[name].alias(name) for name in pages.columns if name != to]
    return joined.select(*kept, extract("html", "wrapper").alias(to))
