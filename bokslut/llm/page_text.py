"""The article text of web pages, found through the template that pages of a host share.

Elements with the same chain of tags around them play the same role on a host's
pages, and their chains nest into its template. What stands in such an element,
outside the template elements within it, is a slot. A text outside ``<article>`` that
occurs exactly as often as its element on every page belongs to the template itself,
like a slogan or a list of links; the texts of all other slots are the article, however
many elements it is spread over. What page furniture holds (menus, adverts, forms,
comments and the like, told by element or class name) changes from page to page
like an article does, and is left out by name. Inside ``<article>`` a class name
alone is no proof: such a block is left out if the host's template has it, that is, if
it stands on at least two different pages and half of all; a box that an author put
into one text stays.

Occurrences are compared by hashes, so a host may have any number of pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.llm.texts import small_batches

MARKUP = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^<>]*+>|<(/?)([a-z][a-z0-9-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
EMPTY = {"br", "img", "hr", "meta", "link", "input", "wbr", "source", "col", "area", "base", "embed", "track", "param"}
# Elements that carry text; others are part of a template.
TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tbody", "thead", "tfoot", "tr",
        "td", "th", "caption", "blockquote", "pre", "figure", "figcaption", "address"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "head", "title", "menu", "dialog"}
WHOLE = {"html", "body", "main", "article"}  # hold the article, whatever their class names say of the layout
SPREAD = 64  # parts that a host's pages are dealt into
FEWEST = 2   # pages of different text that show what a host repeats
# Parts of class names, ids and roles of page furniture.
NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|"
                   r"modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|"
                   r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")


class Element(NamedTuple):
    """An open element: its name, the role and number of the slot its text is in, and whether it is page furniture.

    ``box`` is the role of the outermost element around it, in an article, that has a name of page furniture; 0 if none.
    """

    name: str
    role: int
    slot: int
    furniture: bool
    in_article: bool
    box: int


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def tag_of(found: re.Match) -> str:
    """The name of an opening tag, lower-cased, with its class names, id and role.

    Numbers are left out, since many sites number a page's elements by the page.
    """
    names = " ".join(a or b or c for a, b, c in NAMED.findall(found[4])) if "=" in found[4] else ""
    return f"{found[3].lower()} {re.sub('[0-9]+', '', names)}".strip()


def is_furniture(name: str, in_article: bool) -> bool:
    """Whether an element is page furniture by its own name; the header of an article holds its title."""
    return name in FURNITURE and not (in_article and name == "header")


def has_furniture_name(tag: str, in_article: bool) -> bool:
    """Whether a tag's class names, id or role are those of page furniture."""
    name, _, names = tag.partition(" ")
    if not names or name in WHOLE and not (name == "article" and in_article):
        return False
    return bool(NAMES.search(re.sub(r"(?i)header", "", names) if in_article else names))


def walk(html: str) -> Iterator[tuple[str, Element, bool]]:
    """Pieces of text with the element they are in, and whether a new block starts."""
    stack = [Element("", 0, 0, False, False, 0)]
    opened = Counter()
    at, new_block, slots = 0, True, 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            yield html[at:found.start()], stack[-1], new_block
            new_block = False
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        new_block |= name not in INLINE and name != "br"
        if name == "br":
            yield " ", stack[-1], False
        elif found[2]:
            while opened[name]:
                closed = stack.pop().name
                opened[closed] -= 1
                if closed == name:
                    break
        elif name not in EMPTY and not found[4].endswith("/"):
            if name in ("p", "li") and stack[-1].name == name:
                opened[stack.pop().name] -= 1
            around, tag = stack[-1], tag_of(found)
            role, slot, box = around.role, around.slot, around.box
            named = has_furniture_name(tag, around.in_article)
            if name not in TEXT | INLINE or named and around.in_article:
                slots += 1
                role, slot = digest(f"{role} {name if name in WHOLE else tag}"), slots
            if named and around.in_article:
                box = box or role
            stack.append(Element(name, role, slot, around.furniture or is_furniture(name, around.in_article)
                                 or named and not around.in_article, around.in_article or name == "article", box))
            opened[name] += 1
    if at < len(html):
        yield html[at:], stack[-1], new_block


def text_of(html: str, template: list[int] | None) -> str:
    """Blocks of text, one line each, outside page furniture and slots whose text belongs to the template."""
    blocks: list[list[str]] = []
    repeated = set(template or ())
    for text, element, new_block in walk(html):
        if new_block or not blocks:
            blocks.append([])
        if not element.furniture and element.role not in repeated and element.box not in repeated:
            blocks[-1].append(text)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def slots_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and role: the least and greatest hash of the texts in its slots, and their length.

    Boxes in an article have no hashes, and the rest of an article is left out: its
    texts never belong to the template. Role 0 is the page itself and always there. Pages are told apart by their
    text, so that copies of one article do not make it a template.
    """
    for batch in small_batches(batches, "html"):
        out: dict[str, list] = {k: [] for k in ("host", "page", "role", "least", "most", "chars")}
        for host, html in zip(*(c.to_pylist() for c in batch.columns)):
            slots = defaultdict(list)
            article, boxes = [], set()
            for text, element, _ in walk(html):
                if not element.furniture and (text := text.strip()):
                    if element.in_article:
                        article.append(text)
                        boxes.add(element.box)
                    else:
                        slots[element.role, element.slot].append(text)
            whole = "\n".join(article)
            roles: dict[int, list[tuple[int | None, int]]] = {0: [(None, len(whole))]}
            for (role, _), texts in slots.items():
                text = "\n".join(texts)
                roles.setdefault(role, []).append((digest(text), len(text)))
            page = digest(f"{roles} {whole}")
            roles |= {box: [(None, 0)] for box in boxes if box}
            for role, texts in roles.items():
                hashes = [h for h, _ in texts if h is not None]
                for k, v in zip(out, (host, page, role, min(hashes, default=None), max(hashes, default=None),
                                      sum(n for _, n in texts))):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("host", pa.string()), *((k, pa.int64()) for k in list(out)[1:])]))


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: the roles whose slots hold the same text on every page that has them, and boxes in articles.

    They stand on half of the host's pages or more. Where equal texts would hold half of
    all text, the host has nothing but near copies of a page, and only boxes are told.
    """
    slots = (pages.select("host", "html")
             .mapInArrow(slots_of_pages, "host string, page long, role long, least long, most long, chars long").distinct())
    roles = slots.groupBy("host", "role").agg(F.count("*").alias("pages"), F.min("least").alias("least"),
                                              F.max("most").alias("most"), F.sum("chars").alias("chars"))
    box = F.expr("least IS NULL AND role != 0")
    told = F.when(F.expr(f"pages >= {FEWEST}") & (F.expr("least = most") | box), F.struct("role", "pages", "chars", box.alias("box")))
    hosts = roles.groupBy("host").agg(F.max("pages").alias("all_pages"), F.sum("chars").alias("all_chars"),
                                      F.collect_list(told).alias("told"))
    return (hosts.withColumn("told", F.expr("filter(told, s -> 2 * s.pages >= all_pages)"))
            .withColumn("copies", F.expr("2 * aggregate(told, 0L, (n, s) -> n + s.chars) >= all_chars"))
            .withColumn("told", F.expr("filter(told, s -> s.box OR NOT copies)")).where("size(told) > 0")
            .select("host", F.col("told.role").alias("template")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space, and blocks stand on lines of
    their own. A null, empty or textless page has an empty text; pages without a
    url share a template of their own; repeated rows have equal texts.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    typed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = [text_of(h, t) for h, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    # Each host's template is repeated, so that the pages of a large host spread over many tasks.
    dealt = typed.withColumn("part", F.monotonically_increasing_id() % SPREAD)
    told = templates(typed).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return (dealt.join(told, ["host", "part"], "left").select(F.col("page_id").cast("long"), "url", "html", "template")
            .mapInArrow(run, "page_id long, url string, text string"))
