"""Main text of web pages through wrappers inferred for each host.

Pages of a host come from the same template. Aligning their token streams gives a
regular expression without unions: elements that all pages have, optional elements
that some lack, repeated elements, and slots for text. This wrapper shows where the
host keeps its articles and which slot holds most of their text. In all other slots,
a text that half of the host's different pages have belongs to the template.
Alignment is associative, so each task first aligns its own pages and a host costs
one small wrapper for each task.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbuild.llm.tables import written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that never hold article text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
#: What a class, identifier or role calls text around an article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disclaimer", "disqus",
    "footer", "form", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "promoted", "related", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Endings that leave the meaning of a name as it is, such as those of ``comment-list`` and ``ad-slot``.
HOLDER_WORDS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "icons", "inner", "item",
    "items", "left", "links", "list", "posts", "right", "section", "slot", "stories", "top", "unit", "wrap", "wrapper",
}
#: Beginnings of names that tell a page's state, such as ``has-sidebar``.
STATE_WORDS = {"has", "hide", "is", "no", "show", "with", "without"}
ARTICLE = ("article", "main")
#: A list item, paragraph or table part ends where the next one starts.
CLOSED_BY = {
    "li": {"li"}, "p": set(), "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}
#: A text belongs to the template from this many different pages and this share of them on.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.5
#: Two pages are different if the longest blocks that make up this share of their texts differ.
TELLING_SHARE = 0.8
#: Over how many tasks the pages of one host are spread.
SPREAD = 64


class Block(NamedTuple):
    """A run of text between block elements, with the names of all elements around it."""

    path: tuple[str, ...]
    text: str


def tells_aside(name: str) -> bool:
    """Whether a whole class name, identifier or role stands for something around an article."""
    parts = [part for part in re.split(r"[-_]+", name) if part and not part.isdigit()]
    while len(parts) > 1 and parts[-1] in HOLDER_WORDS:
        parts.pop()
    return bool(parts) and parts[-1] in ASIDE_WORDS and parts[0] not in STATE_WORDS


def element_name(tag: str, attributes: str) -> str:
    """The tag and its first class without digits, followed by ``!`` if the element lies outside of articles."""
    if tag in ASIDE:
        return f"{tag}!"
    kind = ""
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return f"{tag}!"
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return f"{tag}!"
        if name in ("class", "id", "role") and tag not in ("html", "body", "main"):
            names = value.split()
            # the classes of an article often tell what else its page has
            if any(own in ASIDE_WORDS if tag == "article" else tells_aside(own) for own in names):
                return f"{tag}!"
            if name == "class":
                kind = next((f".{own}" for own in names if not re.search(r"[\d/!]", own)), "")
    return tag + kind


def tag_of(name: str) -> str:
    return name.rstrip("!").partition(".")[0]


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order; character references are decoded."""
    path: list[str] = []
    tags: list[str] = []
    parts: list[str] = []

    def flush() -> Iterator[Block]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield Block(tuple(path), text)

    at = 0
    for token in TOKEN.finditer(page):
        parts.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        name = element_name(tag, token[4])
        if tag in INLINE and not name.endswith("!"):
            if tag == "br":
                parts.append(" ")
            if token[2] and tag in tags and path[len(tags) - 1 - tags[::-1].index(tag)].endswith("!"):
                name = f"{tag}!"
            else:
                continue
        yield from flush()
        if tag in ("html", "body"):
            # pages may leave these out, so they are no part of a path; a body ends an open head
            if "head" in tags:
                del path[tags.index("head") :], tags[tags.index("head") :]
        elif token[2]:
            if tag in tags:
                last = len(tags) - 1 - tags[::-1].index(tag)
                del tags[last:], path[last:]
        elif tag not in VOID:
            while tags and tags[-1] in CLOSED_BY and (tags[-1] == "p" or tag in CLOSED_BY[tags[-1]]):
                tags.pop()
                path.pop()
            tags.append(tag)
            path.append(name)
    parts.append(html.unescape(page[at:]))
    yield from flush()


def slot(block: Block) -> str:
    return "/".join(block.path)


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def text_mark(block: Block) -> int:
    """One number for a text in its slot."""
    return digest(f"{slot(block)}\n{block.text}")


def page_key(page: list[Block]) -> int:
    """One number for the longest blocks of a page: versions of an article that differ in short lines share it."""
    telling, left = [], TELLING_SHARE * sum(len(b.text) for b in page)
    for block in sorted(page, key=lambda b: (-len(b.text), b.text)):
        if left <= 0:
            break
        telling.append(block.text)
        left -= len(block.text)
    return digest("\n".join(telling))


def in_article(page: list[Block]) -> list[Block]:
    """The blocks outside of all elements that never hold article text."""
    return [b for b in page if not any(name.endswith("!") for name in b.path)]


def wrapper_of(page: list[Block]) -> dict:
    """A page as a wrapper: nested elements in order, repeated neighbours as one."""
    root: dict = {"pages": 1, "chars": 0, "parts": []}
    for block in page:
        node = root
        for name in block.path:
            if not node["parts"] or node["parts"][-1]["name"] != name:
                node["parts"].append({"name": name, "pages": 1, "chars": 0, "parts": []})
            node = node["parts"][-1]
        node["chars"] += len(block.text)
        node.setdefault("texts", {})[str(digest(block.text))] = len(block.text)
    return root


def align(one: dict, two: dict) -> dict:
    """The wrapper that matches what either wrapper matches.

    Parts with the same name in the same order are aligned; a part that only one
    side has becomes optional, which shows in its smaller number of pages. Of the
    texts, those that both sides have stay; all others fill an open slot, of which
    only the length is kept.
    """
    shared = two.get("texts", {})
    texts = {mark: length for mark, length in one.get("texts", {}).items() if mark in shared}
    out = {"name": one.get("name"), "parts": [], "texts": texts}
    out |= {count: one[count] + two[count] for count in ("pages", "chars")}
    left, right = one["parts"], two["parts"]
    matcher = SequenceMatcher(None, [p["name"] for p in left], [p["name"] for p in right], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out["parts"] += [align(x, y) for x, y in zip(left[a:b], right[c:d])]
        else:
            out["parts"] += left[a:b] + right[c:d]
    out["parts"] = fold(out["parts"])
    return out


def fold(parts: list[dict]) -> list[dict]:
    """Neighbours with the same name as one repeated part."""
    folded: list[dict] = []
    for part in parts:
        if folded and folded[-1]["name"] == part["name"]:
            pages = max(folded[-1]["pages"], part["pages"])
            folded[-1] = align(folded[-1], part) | {"pages": pages}
        else:
            folded.append(part)
    return folded


def host_rule(wrapper: dict) -> dict:
    """Where a host keeps its articles.

    ``article`` is the element that holds them on most pages, or none; ``body`` is
    the slot in it with most of the text that changes from page to page, or most text
    if none changes. It is never taken for template.
    """
    holders = dict.fromkeys(ARTICLE, 0)
    slots: dict[tuple[str, ...], tuple[int, int]] = {}

    def visit(node: dict, path: tuple[str, ...]) -> None:
        fixed = node["pages"] * sum(node.get("texts", {}).values())
        changing, chars = slots.get(path, (0, 0))
        slots[path] = changing + max(node["chars"] - fixed, 0), chars + node["chars"]
        for part in node["parts"]:
            if not part["name"].endswith("!"):
                if (tag := tag_of(part["name"])) in holders:
                    holders[tag] += part["pages"]
                visit(part, (*path, part["name"]))

    visit(wrapper, ())
    article = next((name for name in ARTICLE if 2 * holders[name] > wrapper["pages"]), None)
    inside = {path: n for path, n in slots.items() if article in map(tag_of, path)} or slots
    return {"article": article, "body": "/".join(max(inside, key=lambda path: (inside[path], path)))}


def main_text(page: list[Block], rule: dict, template: set[int]) -> str:
    """The article's blocks without those of the template, joined by line feeds."""
    own = [b for b in in_article(page) if slot(b) == rule["body"] or not template or text_mark(b) not in template]
    for tag in dict.fromkeys([rule["article"], *ARTICLE]):
        if tag and (inside := [b for b in own if tag in map(tag_of, b.path)]):
            return "\n".join(b.text for b in inside)
    return "\n".join(b.text for b in own)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row for each ``host``: the ``rule`` that its wrapper gives, and the marks of its ``template`` texts.

    ``pages`` has the columns ``host`` and ``html``. A host has at most twice as many
    template texts as a page has blocks on average.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {}
        for batch in batches:
            keys, marks = [], []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                page = in_article(list(blocks(page)))
                wrapper = wrapper_of(page)
                found[host] = align(found[host], wrapper) if host in found else wrapper
                keys.append(page_key(page))
                marks.append(list({text_mark(b) for b in page}))
            yield pa.RecordBatch.from_pydict(
                {"host": batch["host"], "wrapper": [None] * len(keys), "page": keys, "marks": marks}, schema=kinds
            )
        nothing = [None] * len(found)
        wrappers = list(map(json.dumps, found.values()))
        yield pa.RecordBatch.from_pydict({"host": list(found), "wrapper": wrappers, "page": nothing, "marks": nothing}, schema=kinds)

    def together(group: pa.Table) -> pa.Table:
        first, *others = map(json.loads, group["wrapper"].to_pylist())
        for other in others:
            first = align(first, other)
        return pa.table({"host": group["host"][:1], "rule": [json.dumps(host_rule(first))]})

    kinds = pa.schema([("host", pa.string()), ("wrapper", pa.string()), ("page", pa.int64()), ("marks", pa.list_(pa.int64()))])
    seen = written(pages.mapInArrow(read, "host string, wrapper string, page long, marks array<long>"), "page-marks")
    rules = seen.where("wrapper is not null").select("host", "wrapper").groupBy("host").applyInArrow(together, "host string, rule string")
    own = seen.where("wrapper is null")
    held = own.select("host", "page", F.explode("marks").alias("mark")).distinct().groupBy("host", "mark").agg(F.count("*").alias("n"))
    different = own.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    common = held.where(F.col("n") >= TEMPLATE_PAGES).join(different, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return rules.join(common.groupBy("host").agg(F.collect_list("mark").alias("template")), "host", "left")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, as ``id_col``, ``url_col``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. A null page has an empty text, as has one that holds only
    texts of its host's template. Pages without an address share one wrapper.
    Repeated rows are extracted each; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host")
    )
    rules = written(infer_wrappers(rows.select("host", "html")), "host-rules")
    # a host may have most of the pages: they are spread, and its small rule is repeated
    rules = rules.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = rows.withColumn("part", (F.monotonically_increasing_id() % SPREAD).cast("int"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(batch[name].to_pylist() for name in ("html", "rule", "template")))
            texts = [main_text(list(blocks(page)), json.loads(rule), set(template or ())) for page, rule, template in found]
            columns = [batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=["id", "url", "text", "n_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    found = spread.join(rules, ["host", "part"]).mapInArrow(extract, f"id {kind}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
