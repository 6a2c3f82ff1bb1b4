"""Main text of web pages by composite text density.

Every element gets the characters per tag of its subtree, lowered where the characters are
links. The element whose children's densities have the largest sum is the core of the page.
The text is that of every part which is at least as dense as the page's body, with the
headings that belong to it; if nothing around the core is, it is that of the whole body.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratus.llm.text import map_chunks

#: Elements without text of their own page, read up to their end tag without looking inside.
RAW = "script style noscript template textarea title iframe svg".split()
#: Elements that hold something else than the article.
ASIDE = frozenset("head nav footer aside button select dialog menu".split())
#: The same for elements that say so in their class, id or role, unless they wrap the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer menu nav navbar navigation newsletter notice notices popup promo promoted related replies "
    "share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Names of reader comments. Such a part goes whatever its size, if this many characters of plain
#: text lie outside it, so that it can't be a wrapper of the article.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
ARTICLE_CHARACTERS = 250
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that make up running text; neighbours among them are one part of the page.
FLOW = INLINE | HEADINGS | frozenset("p br hr ul ol dl pre blockquote figure".split())
#: Elements that may stand in a page's head; any other one ends it.
HEAD = frozenset("head base link meta".split())
#: An element that is aside by its name holds at most this share of the page's text: more if the
#: name stands alone ("ad") than if it is part of a longer one ("has-sidebar") or the element is a form.
ALONE_SHARE, PART_SHARE = 0.75, 0.25
#: An open element that a new one of the same group ends.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    rf"|<({'|'.join(RAW)})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^"'<>]|["'])*+)>""",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Element:
    tag: str
    parent: Element | None
    aside: bool = False
    aside_share: float = 0.0
    comments: bool = False
    linked: bool = False
    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    link_tags: int = 0
    children: list[Element] = field(default_factory=list)
    first_block: int = 0
    last_block: int = 0


def _is_aside(tag: str, stack: list[Element]) -> bool:
    return tag in ASIDE or (tag == "header" and not any(e.tag in CONTENT for e in stack))


def _named_aside(tag: str, attributes: str) -> tuple[float, bool]:
    """The largest share of the page's text with which an element is aside, 0 if it never is;
    and whether it is named as comments."""
    names = "" if tag in CONTENT or "=" not in attributes else " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower()
    parts = re.split(r"[^a-z]+", names)
    comments = not COMMENT_NAMES.isdisjoint(parts)
    if not ASIDE_NAMES.isdisjoint(names.split()):
        return ALONE_SHARE, comments
    return PART_SHARE if tag == "form" or not ASIDE_NAMES.isdisjoint(parts) else 0.0, comments


def _close(stack: list[Element], opened: Counter[str], tags: tuple[str, ...], through: frozenset[str] | None, block: int) -> None:
    """End the innermost open element of `tags`, unless one that isn't in `through` lies inside.

    `opened` counts the open elements by tag, so an end tag without a beginning costs nothing.
    """
    if not any(opened[t] for t in tags):
        return
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            for element in stack[depth:]:
                element.last_block = block
                opened[element.tag] -= 1
            del stack[depth:]
            return
        if through is not None and stack[depth].tag not in through:
            return


def parse(page: str) -> tuple[Element, list[list[tuple[Element, str]]]]:
    """The page's elements, and the pieces of its text blocks with the elements that hold them."""
    root = Element("html", None)
    stack, blocks, at = [root], [[]], 0
    opened: Counter[str] = Counter()

    def add(text: str) -> None:
        if stack[-1].tag == "head" and text.strip():
            _close(stack, opened, ("head",), None, len(blocks) - 1)
        inner = stack[-1]
        if text and not inner.aside:
            text = html.unescape(text)
            blocks[-1].append((inner, text))
            size = len(text) - text.count(" ")
            inner.characters += size
            inner.link_characters += size * inner.linked

    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at, tag = found.end(), (found[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE and tag != "br" and blocks[-1]:
            blocks.append([])
        here = len(blocks) - 1
        if found[2]:
            _close(stack, opened, (tag,), None, here)
            continue
        if stack[-1].tag == "head" and tag not in HEAD:
            _close(stack, opened, ("head",), None, here)
        if tag in ("html", "body"):
            continue
        if tag not in INLINE and tag != "br":
            _close(stack, opened, ("p",), INLINE, here)
        if tag in SIBLINGS:
            _close(stack, opened, SIBLINGS[tag], INLINE | {"p", "td", "th"}, here)
        inner = stack[-1]
        element = Element(tag, inner, inner.aside or _is_aside(tag, stack), first_block=here, last_block=here)
        if not element.aside:
            element.aside_share, element.comments = _named_aside(tag, found[4])
        element.linked = inner.linked or tag == "a"
        if not element.aside:
            inner.children.append(element)
        if tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    add(page[at:])
    for element in stack:
        element.last_block = len(blocks)
    return root, blocks


def _leave_out_asides(elements: list[Element]) -> list[Element]:
    """Elements without those that only their names put aside, parents first.

    Such a name also stands on wrappers of the whole page, so it counts only for elements
    without an article and with a small part of the text, or with comments beside an article.
    """
    if not any(e.aside_share for e in elements):
        return elements
    held = {id(e): e.characters for e in elements}
    plain = {id(e): e.characters - e.link_characters for e in elements}
    wraps = {id(e) for e in elements if e.tag in CONTENT}
    for element in reversed(elements[1:]):
        held[id(element.parent)] += held[id(element)]
        plain[id(element.parent)] += plain[id(element)]
        if id(element) in wraps:
            wraps.add(id(element.parent))
    total, article = held[id(elements[0])], plain[id(elements[0])] - ARTICLE_CHARACTERS
    for element in elements[1:]:
        small = held[id(element)] <= element.aside_share * total or (element.comments and plain[id(element)] <= article)
        named = element.aside_share > 0 and id(element) not in wraps
        element.aside = element.parent.aside or (named and small)
    for element in elements:
        element.children = [c for c in element.children if not c.aside]
    return [e for e in elements if not e.aside]


def _density(e: Element, body: Element) -> float:
    """Characters per tag, scaled by how few of the characters and tags are links."""
    if not e.characters:
        return 0.0
    plain = max(1, e.characters - e.link_characters)
    links, tags = max(1, e.link_characters), max(1, e.tags)
    share = body.link_characters / max(1, body.characters)
    base = math.log(e.characters / plain * e.link_characters + share * e.characters + math.e)
    scale = math.log(max(1.0, e.characters / links * tags / max(1, e.link_tags)) + 1e-9) / max(1e-9, math.log(base + 1))
    return e.characters / tags * max(scale, 0.0)


def _dense_parts(root: Element, density: dict[int, float], pieces: list[list[tuple[Element, str]]]) -> list[tuple[int, int]]:
    """Block ranges of the highest parts that are at least as dense as the body.

    A part is an element, or a run of paragraphs and loose text between two other elements.
    """
    parts, open_elements = [], [root]
    while open_elements:
        above = open_elements.pop()
        start, run = above.first_block, []
        for child in [*above.children, None]:
            if child is not None and child.tag in FLOW:
                run.append(child)
                continue
            end = above.last_block if child is None else child.first_block
            if start < end and (start, end) != (above.first_block, above.last_block):
                part = Element("", None, tags=sum(e.tags + 1 for e in run), link_tags=sum(e.link_tags + e.linked for e in run))
                for holder, text in (piece for b in pieces[start:end] for piece in b):
                    size = len(text) - text.count(" ")
                    part.characters += size
                    part.link_characters += size * holder.linked
                if _density(part, root) >= density[id(root)]:
                    parts.append((start, end))
            if child is not None:
                if density[id(child)] >= density[id(root)]:
                    parts.append((child.first_block, child.last_block))
                else:
                    open_elements.append(child)
                start, run = child.last_block, []
    return parts


def _keep_headings(kept: list[bool], lines: list[str], headings: list[Element]) -> None:
    """Keep headings that kept text follows, at once or within the element that holds the heading."""
    heading = {b: e for e in headings for b in range(e.first_block, e.last_block)}
    following, between = None, False
    for b in range(len(kept) - 1, -1, -1):
        if not lines[b]:
            continue
        if b in heading and following is not None:
            kept[b] = kept[b] or not between or following < heading[b].parent.last_block
        if kept[b]:
            following, between = b, False
        elif b in heading:
            following = None
        else:
            between = True


def main_text(page: str | None) -> str:
    """The article's text: a line for each block, with single spaces."""
    if not page:
        return ""
    root, blocks = parse(page)
    elements = [root]
    for element in elements:
        elements.extend(element.children)
    elements = _leave_out_asides(elements)
    for element in reversed(elements[1:]):
        above = element.parent
        above.characters += element.characters
        above.link_characters += element.link_characters
        above.tags += element.tags + 1
        above.link_tags += element.link_tags + element.linked
    density = {id(e): _density(e, root) for e in elements}
    core = max(elements, key=lambda e: sum(density[id(c)] for c in e.children))
    # From the body down to the core, the first element that is at least as dense as the body.
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    chosen = next((e for e in reversed(path[:-1]) if density[id(e)] >= density[id(root)]), root)
    pieces = [[(holder, text) for holder, text in b if not holder.aside] for b in blocks]
    lines = [" ".join("".join(text for _, text in b).split()) for b in pieces]
    kept = [False] * len(blocks)
    for first, last in [(chosen.first_block, chosen.last_block), *_dense_parts(root, density, pieces)]:
        kept[first:last] = [True] * (last - first)
    _keep_headings(kept, lines, [e for e in elements if e.tag in HEADINGS])
    return "\n".join(line for line, keep in zip(lines, kept) if keep and line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every (page_id, url, html) row: page_id, url, text and n_chars.

    Null and empty pages, and pages without an article, have an empty text. Pages of any
    length are read whole; repeated rows give repeated results.
    """

    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(page) for page in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    kind = pages.schema["page_id"].dataType.simpleString()
    columns = {c: c for c in ("page_id", "url", "html")}
    return map_chunks(pages, columns, run, f"page_id {kind}, url string, text string, n_chars long", text="html")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
