"""Main text of web pages by tree scoring: text passes points to the elements around it, links take them away."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import slices, text_of

# A quote counts after an equals sign only; a tag without an end runs to the end of the page.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript iframe xmp noembed noframes".split())  # their content is no markup
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
REMOVED = set("nav footer aside form button select dialog menu svg math canvas object audio video template head".split()) | RAW
# Names in class, id and role that mark what surrounds an article.
AROUND = set(
    "ad ads adverts advert advertisement advertising sponsored sponsor promo banner cookie cookies consent gdpr notice popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead toolbar search login signup subscribe newsletter "
    "comment comments disqus reply replies respond share sharing social related recommended pagination pager widget "
    "contentinfo complementary".split()
)
# Words that say nothing of their own in a compound name such as comment-list.
PLAIN = set("list box section container wrapper wrap block area button buttons link links post posts form bar item items inner outer".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
GIVING = set("p li h1 h2 h3 h4 h5 h6 blockquote pre td dd dt".split())
HEADINGS, PARAGRAPHS = set("h1 h2 h3 h4 h5 h6".split()), set("p blockquote pre".split())
STOPS = set("table ul ol dl td th div section article main body".split())  # implied ends reach no further out


class Element:
    """An element with what it inherits: `block`, the nearest element that is no inline one, and whether it is in an article or a link."""

    __slots__ = ("tag", "parent", "removed", "block", "article", "link", "points", "linked", "length")

    def __init__(self, tag: str, parent: Element | None, removed: bool):
        self.tag, self.parent, self.removed = tag, parent, removed or bool(parent and parent.removed)
        self.block = parent.block if parent and tag in INLINE else self
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.link = tag == "a" or bool(parent and parent.link)
        self.points = self.linked = self.length = 0.0


def _removed(tag: str, attributes: str, parent: Element) -> bool:
    """Whether an element stands around the article. Inside an article, a name must say so as a whole."""
    if tag in REMOVED or tag == "header" and not parent.article:
        return True
    if not attributes.strip(" /") or tag in ("html", "body", "article", "main"):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", "")):
        return True
    names = [set(re.findall("[a-z]+", name)) for name in " ".join(values.get(k, "") for k in ("class", "id", "role")).lower().split()]
    return any(parts & AROUND and (not parent.article or parts <= AROUND | PLAIN) for parts in names)


def blocks_of(page: str) -> list[tuple[Element, str]]:
    """The page's blocks of text in order, each with the element it stands in. Takes time in proportion to the page."""
    node = root = Element("html", None, False)
    elements, opened, blocks, run, linked, at = [root], Counter(), [], [], 0, 0

    def flush():
        nonlocal run, linked
        if run and (text := " ".join(html.unescape("".join(run)).split())):
            owner = node.block
            blocks.append((owner, text))
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(linked / len(text), 1))
            owner.length, owner.linked = owner.length + len(text), owner.linked + min(linked, len(text))
            # A paragraph, heading or item passes all its points to the element around it.
            (owner.parent if owner.tag in GIVING and owner.parent else owner).points += points
        run, linked = [], 0

    def add(text: str):
        nonlocal linked
        if text and not node.removed:
            run.append(text)
            linked += len(text) if node.link else 0

    def close(tags: set[str]):
        """Close the innermost open element of the tags and all inside it."""
        nonlocal node
        found = False
        while not found:
            found = node.tag in tags
            opened[node.tag] -= 1
            node = node.parent

    def ends_here(tags: set[str]) -> bool:
        if not any(opened[t] for t in tags):
            return False
        inner = node.block
        while inner.tag not in tags | STOPS and inner.parent:
            inner = inner.parent.block
        return inner.tag in tags

    while at < len(page):
        match = TOKEN.search(page, at)
        add(page[at : match.start() if match else len(page)])
        if not match:
            break
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag != "br":
            flush()
        if tag == "br":
            add(" ")
        elif match[1]:
            if opened[tag]:
                close({tag})
        elif tag not in VOID:
            ends = CLOSES.get(tag) or (set() if tag in INLINE else {"p"})
            while ends and ends_here(ends):
                close(ends)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not match[3].endswith("/") or tag not in ("svg", "math"):
                node = Element(tag, node, _removed(tag, match[3], node))
                opened[tag] += 1
                elements.append(node)
    flush()
    for element in reversed(elements[1:]):  # inner ones first; half the points reach each further element
        around = element.parent
        around.points, around.length, around.linked = around.points + element.points / 2, around.length + element.length, around.linked + element.linked
    return blocks


def main_text(page: str) -> str:
    """The article: blocks of the best container and of siblings that hold text of the same kind, joined by blank lines.

    An article or main element around the best container counts as the container. Beside any other container, headings
    and paragraphs, whose points went to their parent, stay by their own text: headings and long paragraphs with few
    links, short paragraphs if they are sentences without links.
    """
    blocks = blocks_of(page)
    if not blocks:
        return ""
    density = lambda e: e.linked / e.length if e.length else 0.0
    score = lambda e: e.points * (1 - density(e))
    elements = {}
    for owner, _ in blocks:
        while owner and id(owner) not in elements:
            elements[id(owner)] = owner
            owner = owner.parent
    best = around = max(elements.values(), key=score)
    while around and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    sentences = {id(owner) for owner, text in blocks if re.search(r"[.!?。！？][\"'”’»)]*$", text)}

    def reads_on(e: Element) -> bool:
        if best.tag in ("article", "main") or e.tag not in HEADINGS | PARAGRAPHS or not e.length:
            return False
        return density(e) < 0.25 if e.tag in HEADINGS or e.length > 80 else not e.linked and id(e) in sentences

    chosen = {id(e) for e in elements.values() if e is best or e.parent is best.parent and e.parent and (score(e) >= max(10, score(best) / 5) or reads_on(e))}

    inside = {}

    def within(e: Element) -> bool:
        passed = []
        while e and id(e) not in inside and id(e) not in chosen:
            passed.append(id(e))
            e = e.parent
        found = e is not None and (id(e) in chosen or inside[id(e)])
        inside.update(dict.fromkeys(passed, found))
        return found

    return "\n\n".join(text for owner, text in blocks if within(owner))


def extract(pages: DataFrame, body: str) -> DataFrame:
    """The rows of pages without `body`, with `text`, the main text of the whole page; empty for null pages and those without text."""

    def run(batches):
        for batch in slices(batches, body, 8 << 20):
            texts = [main_text(x.as_py()) for x in batch[body]]
            kept = [c for c in batch.schema.names if c != body]
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    others = [c for c in pages.columns if c not in (body, "text")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*others).schema)
    return pages.select(*others, text_of(body).alias(body)).mapInArrow(run, f"{schema}{', ' if others else ''}text string")
