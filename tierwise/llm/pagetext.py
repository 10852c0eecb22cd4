"""Main text of raw web pages by composite text density.

A page is parsed into a tree (missing end tags are forgiven).  Parts that never belong to
an article (menus, headers, footers, sidebars, forms, scripts, adverts, notices, reader
comments) are cut.  A form, or a part that only its class, id or role marks, stays when the page's article
or most of the text is in it, or when its name may be a topic and it is as dense as text.  Every node gets a density: its characters for each tag below it,
lowered by the share of characters and tags that are links (other formatting inside a line is no tag here).  The node whose
blocks' densities sum highest is the heart of the text.  The article is the article or main element around it, with all
its headings and sections; a page without one gives its whole body but for parts that are mostly links.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
CUT = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "button", "select",
       "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu", "title"}
# Words in a class, id or role that mark such a part whatever its tag.
CUT_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|paywall|popup|promo|"
    r"promoted|related|replies|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE)
# Some of these words also name what a text is about, as in "related-work" or "share-price".
TOPIC_NAME = re.compile(r"^(?:related|share|sharing|search|social|menu)[_-]\w|\w[_-](?:related|share|sharing|search|social|menu)$", re.IGNORECASE)
# A part so named, inside the article, is text if it has this many characters for each tag, and few in links.
TEXT_DENSITY = 40
MOST_LINKED = 0.2
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A part beside the heart is text of the same kind from this share of the least density on the path to the body.
PATH_SHARE = 1 / 3
# An open element of these ends when one of the listed tags begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
          "th": {"td", "th", "tr"}, "option": {"option"}}
# What may stand in a head; anything else begins the body.
HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "parts", "cut", "section", "linked")

    def __init__(self, tag: str, parent: Node | None, cut: bool):
        self.tag, self.parent, self.cut = tag, parent, cut
        self.parts: list[Node | str] = []
        self.section: Section = parent.section if parent else Section(None, False)
        self.linked: bool = tag == "a" or parent is not None and parent.linked


class Section:
    """What stands in a form or marked part, but in no further one inside it; the page itself is the outermost."""

    __slots__ = ("outer", "named", "topic", "chars", "links", "tags", "article", "cut")

    def __init__(self, outer: Section | None, named: bool, topic: bool = False):
        self.outer, self.named, self.topic = outer, named, topic
        self.chars, self.links, self.tags, self.article, self.cut = 0, 0, 0, False, outer is not None

    def is_text(self) -> bool:
        """Whether a part that may be named for its topic reads like the article around it."""
        return self.topic and self.chars >= TEXT_DENSITY * self.tags and self.links <= MOST_LINKED * self.chars


class Tree(HTMLParser):
    """Builds the tree; parts that are cut keep their place but no text."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.sections: list[Section] = []
        self.feed(page)
        self.close()
        self._cut_sections()

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._end_head()
        if tag in ("html", "body"):
            return
        if self.at.tag == "head" and tag not in HEAD:
            self._end_head()
        if tag == "head" or tag in VOID:
            if tag != "head":
                self.at.parts.append(Node(tag, self.at, self.at.cut))
                return
        elif tag not in INLINE:
            self._end_paragraph(tag)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" for k, _ in attrs)
        node = Node(tag, self.at, self.at.cut or tag in CUT or hidden)
        if not node.cut and (tag == "form" or names and CUT_NAME.search(names)):
            # "sidebar-left" names a sidebar, "has-sidebar" only something that has one.
            marks = [name for name in names.split() if CUT_NAME.search(name)]
            topic = bool(marks) and tag != "form" and all(map(TOPIC_NAME.search, marks)) and self._in_article()
            node.section = Section(node.section, any(map(CUT_NAME.match, marks)), topic)
            self.sections.append(node.section)
        if tag in ("article", "main") and not node.cut:
            node.section.article = True
        node.section.tags += tag not in INLINE
        self.at.parts.append(node)
        self.at = node

    def _in_article(self) -> bool:
        node = self.at
        while node is not None and node.tag not in ("article", "main"):
            node = node.parent
        return node is not None

    def _end_head(self) -> None:
        node = self.at
        while node is not None and node.tag != "head":
            node = node.parent
        if node is not None:
            self.at = node.parent

    def _cut_sections(self) -> None:
        """Cuts forms and marked parts, but for those that hold the article or most of the text outside links."""
        page = self.root.section
        for named in (False, True):
            for section in reversed(self.sections):  # inner ones first
                if section.named != named:
                    continue
                rest, outer = 0, section.outer
                while outer is not None:
                    rest, outer = rest + outer.chars, outer.outer
                article = section.article and not page.article
                # A part named for what is cut has to hold nearly all of the text, or the article and most of it.
                needed = rest * (named if article else 9 if named else 1)
                if section.chars > needed or section.is_text():
                    section.cut = False
                    section.outer.chars += section.chars
                    section.outer.article |= section.article and section.outer is not page
                    section.chars = 0
        stack = [self.root]
        while stack:
            node = stack.pop()
            node.cut = node.cut or node.section.cut or node.parent is not None and node.parent.cut
            stack.extend(p for p in node.parts if isinstance(p, Node))

    def _end_paragraph(self, tag: str) -> None:
        """A new block ends an open paragraph, with the inline tags left open in it."""
        node = self.at
        while node.tag in INLINE:
            node = node.parent
        if node.tag == "p" or tag in CLOSES.get(node.tag, ()):
            self.at = node.parent
            if node.tag == "td" and tag == "tr" or node.tag == "th" and tag == "tr":
                self._end_paragraph(tag)

    def handle_endtag(self, tag):
        if tag == "body" or tag == "html":
            return
        node = self.at
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.at = node.parent

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self._end_head()
        if not self.at.cut:
            self.at.parts.append(data)
            if self.at.linked:
                self.at.section.links += len(data.strip())
            else:
                self.at.section.chars += len(data.strip())


def _measure(root: Node) -> dict[Node, tuple[int, int, int, int]]:
    """Characters, tags, link characters and link tags below each node, children first."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(p for p in node.parts if isinstance(p, Node))
    out: dict[Node, tuple[int, int, int, int]] = {}
    for node in reversed(order):
        chars = tags = link_chars = link_tags = 0
        for part in node.parts:
            if isinstance(part, str):
                chars += len(part) - part.count(" ") if part.strip() else 0
            elif not part.cut:
                c, t, lc, lt = out[part]
                chars, link_chars, link_tags = chars + c, link_chars + lc, link_tags + lt
                tags += t + (part.tag == "a" or part.tag not in INLINE and part.tag != "br")
                if part.tag == "a":
                    link_chars, link_tags = link_chars + c - lc, link_tags + 1
        out[node] = chars, tags, link_chars, link_tags
    return out


def _density(node: Node, sizes: dict, body: tuple[int, int, int, int]) -> float:
    """Characters for each tag; links lower it, the more so the more links the page has."""
    chars, tags, link_chars, link_tags = sizes[node]
    if not chars or node.cut:
        return 0.0
    tags, link_tags = max(tags, 1), max(link_tags, 1)
    plain = max(chars - link_chars, 1)
    base = math.log(chars / plain * max(link_chars, 1) + body[2] / max(body[0], 1) * chars + math.e)
    return chars / tags * math.log(chars / max(link_chars, 1) * tags / link_tags + 1) / math.log(base + math.e - 1)


def _cut_around(node: Node, heart: Node | None, density: dict[Node, float], least: float) -> None:
    """Cuts what stands before the first and after the last dense part of ``node``; headings just before the first stay.

    Without a ``heart`` the text stands in ``node`` itself, and only whole boxes around it go."""
    parts = [p for p in node.parts if isinstance(p, Node) and not p.cut and p.tag not in INLINE and p.tag not in VOID]
    dense = [i for i, part in enumerate(parts) if part is heart or density[part] >= least]
    if not dense:
        return
    first, last = dense[0], dense[-1]
    while first and _is_heading(parts[first - 1]):
        first -= 1
    for part in parts[:first] + parts[last + 1:]:
        part.cut = heart is not None or part.tag in ("div", "section", "table")


def _is_heading(node: Node) -> bool:
    """Whether a part is a heading, or a box with nothing but one."""
    while node.tag not in HEADINGS:
        inner = [p for p in node.parts if isinstance(p, Node) or p.strip()]
        if len(inner) != 1 or isinstance(inner[0], str):
            return False
        node = inner[0]
    return True


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; '' when there is none."""
    if not page or not page.strip():
        return ""
    body = Tree(page).root
    sizes = _measure(body)
    density = {n: _density(n, sizes, sizes[body]) for n in sizes}
    total = {n: sum(density[p] for p in n.parts if isinstance(p, Node) and p.tag not in INLINE)
             for n in sizes if not n.cut and n.tag not in INLINE}
    best = max(total, key=total.get)
    if not total[best]:
        best = body
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    for tag in ("article", "main"):
        for node in reversed(path):
            if node.tag == tag:
                return "\n\n".join(_blocks(node))
    least = PATH_SHARE * min(density[node] for node in path)
    for node, heart in zip(path[1:], path):
        _cut_around(node, heart, density, least)
    if best is body:
        _cut_around(body, None, density, least)
    for node in path[1:]:
        for part in node.parts:
            if isinstance(part, Node) and part not in path and part.tag not in INLINE:
                chars, _, link_chars, _ = sizes[part]
                part.cut = part.cut or 2 * link_chars > chars
    return "\n\n".join(_blocks(body))


def _blocks(root: Node) -> list[str]:
    blocks, own = [], []

    def end():
        text = SPACE.sub(" ", "".join(own)).strip()
        if text:
            blocks.append(text)
        own.clear()

    stack: list[Node | str | None] = [root]
    while stack:
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            own.append(part)
        elif part.tag == "br":
            own.append(" ")
        elif not part.cut:
            inline = part.tag in INLINE
            if not inline:
                end()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end()
    return blocks


def extract_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``output`` in place of ``html``; rows stay as they are.

    Null, empty and textless pages give an empty text; text without any markup is its own main text.
    """
    kept = [c for c in pages.columns if c not in (html, output)]
    source = pages.select(*kept, html)
    schema = pages.select(*kept).schema.add(output, "string")

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(len(kept)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*kept, output])

    return source.mapInArrow(run, schema)
