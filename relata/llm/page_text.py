"""The main text of web pages, by deducing the template that the pages of a host share.

Tags that occur equally often on each page form a class: their occurrence vectors are equal. The outermost class holds the
tags that occur once on a page. Classes that repeat on a page, as the parts of a list do, are nested in it: each occurrence of
a tag lies in one of its own of the next tag around it. Since two tags belong together when this holds on most pages of
the host, single odd pages do not matter. All classes found on most pages are the template.

The text between two neighbouring template tags, or between the ends of their elements, is a slot. Slots that hold the same
text on most pages, or little but links, belong to the template too; all remaining slots are extracted in page order. Text in
an ``article`` element is always extracted, and menus, adverts and the like never are. All figures of a host are aggregated
by Spark, so its pages are never gathered, however many it has.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.session import materialize

#: Quotes count only after an equals sign. Markup without an end reaches to the end of the page, as in browsers, so each
#: character is read once however broken the page is; a quote that is never closed is an ordinary character.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\w[^>]*(?:>|\Z)|<\?[^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements without a closing tag, inside a line of text, of a single block of text, and never part of an article.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
PARAGRAPH = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre figcaption".split())
ASIDE = set("title nav header footer aside form button menu dialog".split())
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo|related|respond|share|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that end where the next one of their kind begins.
ENDS_AT_NEXT = set("a p li dt dd td th tr".split())
#: Pages that must have the same text in a slot before it can count as the template's.
LEAST_REPEATS = 3


class Tag(NamedTuple):
    name: str
    token: str
    closes: bool
    start: int
    end: int


@lru_cache(1 << 14)
def _token(name: str, attributes: str) -> str:
    label = " ".join(filter(None, (x for found in NAMED.findall(attributes) for x in found))) if attributes else ""
    return f"<{name}{' ' + label if label else ''}>"


def _tags(page: str) -> list[Tag]:
    """The page's tags with their template tokens, after an empty one for the text before them; comments have no name."""
    out = [Tag("", "", False, 0, 0)]
    for match in MARKUP.finditer(page):
        name = (match[3] or "").lower()
        out.append(Tag(name, _token(name, match[4]) if name and not match[2] else "", bool(match[2]), *match.span()))
    return out


def _partners(tags: list[Tag]) -> list[int]:
    """For an opening tag the place where its element ends, for a closing tag its opening tag, else the tag's own place.

    A closing tag of a line or paragraph element does not end the larger elements inside it.
    """
    partners, opened, n_open = list(range(len(tags))), [], Counter()

    def end(at: int) -> int:
        i, name, _ = opened.pop()
        n_open[name] -= 1
        partners[i] = at
        return i

    for i, (name, _, closes, _, _) in enumerate(tags):
        if not name or name in VOID:
            continue
        level = 0 if name in INLINE else 1 if name in PARAGRAPH else 2
        if not closes:
            while opened and (opened[-1][1] == name and name in ENDS_AT_NEXT or level and opened[-1][1] == "p"):
                end(i)
            opened.append((i, name, level))
            n_open[name] += 1
        elif n_open[name]:
            depth = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][1] == name or opened[k][2] > level), -1)
            if depth >= 0 and opened[depth][1] == name:
                while len(opened) > depth:
                    partners[i] = end(i)
    while opened:
        end(len(tags))
    return partners


def _within(partners: list[int], chosen: list[int]) -> list[bool]:
    """For the text after each tag: whether it is inside one of the elements that the chosen tags open."""
    out, until = [False] * len(partners), 0
    for i in chosen:
        if partners[i] > max(i, until):
            out[i: partners[i]] = [True] * (partners[i] - i)
            until = partners[i]
    return out


@lru_cache(1 << 14)
def _named_aside(name: str, token: str) -> bool:
    return bool(token) and (name in ASIDE or " " in token and name not in ("html", "body") and bool(
        ASIDE_NAME.search(token[len(name) + 2: -1])))


class Page:
    """A page's tags and, for the text after each tag, how long it is and whether it is in a link."""

    def __init__(self, page: str) -> None:
        self.page, self.tags = page, _tags(page)
        self.partners = _partners(self.tags)
        self.linked = self._inside("a")
        self.ends = [tag.start for tag in self.tags[1:]] + [len(page)]
        self.chars = [len(page[tag.end: end].strip()) for tag, end in zip(self.tags, self.ends)]
        self.before = [0]
        for n, linked in zip(self.chars, self.linked):
            self.before.append(self.before[-1] + (0 if linked else n))

    def _inside(self, name: str) -> list[bool]:
        return _within(self.partners, [i for i, tag in enumerate(self.tags) if tag.name == name and not tag.closes])

    def leaders(self) -> dict[str, str]:
        """The class of each tag that has one on this page, by the tag that leads it: none for tags that occur once.

        A tag that repeats belongs to the nearest tag around it that occurs as often, if each has one of the other's.
        """
        counts = Counter(tag.token for tag in self.tags if tag.token)
        opened, by_count, around = [], {n: [] for n in counts.values()}, {}
        for i, (name, token, *_) in enumerate(self.tags):
            while opened and self.partners[opened[-1]] <= i:
                by_count[counts[self.tags[opened.pop()].token]].pop()
            if not token or name in INLINE:
                continue
            alike = by_count[counts[token]]
            around.setdefault(token, set()).add(alike[-1] if alike else -1)
            if self.partners[i] > i:
                opened.append(i)
                alike.append(i)
        out = {token: "" for token, n in counts.items() if n == 1}
        for token, places in around.items():
            heads = {self.tags[i].token for i in places}
            if counts[token] == len(places) > 1 and len(heads) == 1 and -1 not in places and token not in heads:
                head = heads.pop()
                out |= {token: head, head: out.get(head, head)}
        return out

    def asides(self) -> Iterator[tuple[int, int]]:
        """Opening tags of elements named like a menu, an advert or a form, and how much unlinked text each holds."""
        for i, tag in enumerate(self.tags):
            if _named_aside(tag.name, tag.token):
                yield i, self.before[max(self.partners[i], i)] - self.before[i]

    def kept(self, template: set[str], wrappers: set[str]) -> list[bool]:
        """For the text after each tag: whether it is outside all asides; an element around most of the text is none."""
        chosen = []
        for i, n in self.asides():
            name, token = self.tags[i][:2]
            wraps = token in wrappers if token in template else 2 * n > self.before[-1]
            if name == "title" or not wraps:
                chosen.append(i)
        return [not inside for inside in _within(self.partners, chosen)]

    def in_article(self) -> list[bool]:
        return self._inside("article")

    def slots(self, template: set[str]) -> list[str]:
        """For the text after each tag: the last template tag before it, marked with / if its element has ended."""
        out, slot = [], ""
        for i, tag in enumerate(self.tags):
            if tag.token in template:
                slot = tag.token
            elif tag.closes and self.tags[self.partners[i]].token in template:
                slot = "/" + self.tags[self.partners[i]].token
            out.append(slot)
        return out


def main_text(content: str, template: set[str], wrappers: set[str], left_out: set[str]) -> str:
    """The page's text outside asides and the slots that are left out, one block on a line."""
    page, blocks = Page(content), [""]
    fields = zip(page.tags, page.ends, page.kept(template, wrappers), page.in_article(), page.slots(template))
    for tag, end, kept, in_article, slot in fields:
        if tag.name and tag.name not in INLINE:
            blocks.append("")
        elif tag.name == "br":
            blocks[-1] += " "
        if kept and (in_article or slot not in left_out):
            blocks[-1] += content[tag.end: end]
    return "\n".join(filter(None, (" ".join(html.unescape(block).split()) for block in blocks)))


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], [*kinds])


def _templates(pages: DataFrame) -> DataFrame:
    """For each host: the tags whose class is the same on most of its pages, and those of them that wrap most text."""
    kinds = {"host": pa.string(), "token": pa.string(), "leader": pa.string(), "pages": pa.int64(), "inside": pa.int64(), "chars": pa.int64()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str, str], list[int]] = {}
            for host, content in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = Page(content)
                inside: dict[str, int] = {}
                for i, n in page.asides():
                    inside[page.tags[i].token] = max(n, inside.get(page.tags[i].token, 0))
                for token, leader in [("", ""), *page.leaders().items()]:
                    entry = found.setdefault((host, token, leader), [0, 0, 0])
                    entry[0] += 1
                    if token in inside:
                        entry[1] += inside[token]
                        entry[2] += page.before[-1]
            yield _batch([(*key, *entry) for key, entry in found.items()], kinds)

    tokens = pages.select("host", "html").mapInArrow(
        count, "host string, token string, leader string, pages long, inside long, chars long")
    tokens = materialize(tokens.groupBy("host", "token", "leader").agg(
        *(F.sum(c).alias(c) for c in ("pages", "inside", "chars"))), "tokens")
    hosts = tokens.where("token = ''").select("host", F.col("pages").alias("all_pages"))
    return tokens.where("token <> ''").join(hosts, "host").where("2 * pages > all_pages").groupBy("host").agg(
        F.sort_array(F.collect_list("token")).alias("template"),
        F.sort_array(F.collect_list(F.expr("if(2 * inside > chars, token, null)"))).alias("wrappers"))


def _left_out(fitted: DataFrame) -> DataFrame:
    """For each host: the slots outside articles with the same text on most pages, or with more text in links than not.

    The slot with most text is never left out. Exact copies of a page count once, and so do equal texts of a slot that repeats.
    """
    kinds = {"host": pa.string(), "slot": pa.string(), "text": pa.int64(), "page": pa.int64(), "plain": pa.int64(),
             "linked": pa.int64()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, articles = [], Counter()
            columns = (batch.column(c).to_pylist() for c in ("host", "html", "template", "wrappers"))
            for host, content, template, wrappers in zip(*columns):
                page, template = Page(content), set(template or ())
                found: dict[str, list] = {}
                fields = zip(page.tags, page.ends, page.chars, page.linked, page.kept(template, set(wrappers or ())),
                             page.in_article(), page.slots(template))
                for tag, end, n, linked, kept, in_article, slot in fields:
                    if n and kept and in_article:
                        articles[host] += n
                    elif n and kept:
                        entry = found.setdefault(slot, [[], 0, 0])
                        entry[0].append(content[tag.end: end].strip())
                        entry[1 + linked] += n
                key = xxhash.xxh64_intdigest(content) >> 1 if found else 0
                rows += [(host, slot, xxhash.xxh64_intdigest("\n".join(dict.fromkeys(texts))) >> 1, key, plain, linked)
                         for slot, (texts, plain, linked) in found.items()]
            yield _batch(rows + [(host, None, 0, 0, n, 0) for host, n in articles.items()], kinds)

    found = fitted.select("host", "html", "template", "wrappers").mapInArrow(
        measure, "host string, slot string, text long, page long, plain long, linked long")
    pages = found.groupBy("host", "slot", "text", "page").agg(F.sum("plain").alias("plain"), F.sum("linked").alias("linked"))
    texts = pages.groupBy("host", "slot", "text").agg(
        F.count("*").alias("same"), F.sum("plain").alias("plain"), F.sum("linked").alias("linked"))
    slots = materialize(texts.groupBy("host", "slot").agg(
        F.max("same").alias("same"), F.sum("same").alias("pages"), F.sum("plain").alias("plain"),
        F.sum("linked").alias("linked")), "slots")
    most = slots.groupBy("host").agg(F.max("plain").alias("most"))
    repeated = f"same >= {LEAST_REPEATS} and 2 * same > pages"
    return slots.join(most, "host").where(f"slot is not null and plain < most and ({repeated} or linked > plain)") \
        .groupBy("host").agg(F.sort_array(F.collect_list("slot")).alias("left_out"))


def extract_pages(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Every row with ``text``, the main text of its page, instead of the page.

    Character references are decoded, white space inside a block becomes one blank, and blocks follow each other on
    lines. A null or empty page gives an empty text. Pages without a host in their address share one template.
    """
    others = [c for c in pages.columns if c not in (page, "text")]
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select(F.struct(*others).alias("row"), host.alias("host"),
                         F.coalesce(page, F.lit("")).alias("html"))
    templates = materialize(_templates(named), "templates")
    chosen = materialize(templates.join(_left_out(named.join(templates, "host", "left")), "host", "left"), "left-out")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("html", "template", "wrappers", "left_out"))
            texts = [main_text(content, *(set(x or ()) for x in sets)) for content, *sets in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    kind = named.schema["row"].dataType.simpleString()
    return named.join(chosen, "host", "left").select("row", "html", "template", "wrappers", "left_out") \
        .mapInArrow(extract, f"row {kind}, text string").select("row.*", "text")
