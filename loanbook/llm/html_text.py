"""The text that a reader of an HTML page sees, laid out in lines.

A tree is built with the end tags that HTML lets authors leave out; what is never shown is
skipped; the rest becomes lines with blank lines between paragraphs, marked and indented lists,
and table cells aligned in columns. All visible text is kept, whatever part of the page it is in.
Everything works with explicit stacks, so depth of nesting is no limit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Never shown, with scripts switched on.
HIDDEN = frozenset(
    "head title script style template noscript iframe noembed noframes object video audio canvas datalist rp".split()
)
#: Blocks with a blank line around them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl menu blockquote pre table figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body center dd details dialog dir div dt fieldset figcaption footer form header "
    "hgroup html legend li main nav optgroup option search section summary textarea caption".split()
)
_CELLS, _SECTIONS = {"td", "th"}, {"tbody", "thead", "tfoot"}
_ROOM = {"td", "th", "caption", "button", "object", "table", "template"}
#: For a start tag: the open elements that it ends, and those that it doesn't look beyond.
IMPLIED_ENDS = {
    **{tag: ({"p"}, _ROOM) for tag in BLOCKS - {"body", "html", "option", "optgroup", "legend", "caption"}},
    **{tag: ({"p", "h1", "h2", "h3", "h4", "h5", "h6"}, _ROOM | BLOCKS - SPACED) for tag in ("h1", "h2", "h3", "h4", "h5", "h6")},
    "li": ({"li", "p"}, _ROOM | {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd", "p"}, _ROOM | {"dl"}),
    "dd": ({"dt", "dd", "p"}, _ROOM | {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **{tag: (_CELLS | {"caption"}, {"tr", "table"}) for tag in _CELLS},
    "tr": (_CELLS | {"tr", "caption"}, {"table"}),
    **{tag: (_CELLS | _SECTIONS | {"tr", "caption"}, {"table"}) for tag in _SECTIONS},
}
#: Columns are widened for cells up to this length; longer cells run over.
COLUMN_WIDTH = 40
_INDENTED_LEVELS = 16

#: A name, and a value if there is one. A quote opens a value only right after the equals sign and
#: if it is closed again; anywhere else it is an ordinary character.
_NAME, _VALUES = r"[^\s/>][^\s/>=]*+", r""""([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)"""
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*+=\s*+(?:{_VALUES}))?+")
_ATTRIBUTES = rf"(?:[\s/]++|{_NAME}(?:\s*+=\s*+(?:{re.sub(r'[()]', '', _VALUES)}))?+)*+"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(>?)", re.S)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)|\Z", re.I) for tag in RAW}
_SPACES = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)


class Node:
    """An element; children are nodes and texts."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        """The value of an attribute, empty if it has none, None if it is absent."""
        if name not in self.attributes.lower():
            return None
        for key, *values in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape("".join(values))
        return None


def build_tree(html: str) -> Node:
    """The page as a tree. Broken markup is repaired or taken as text; nothing raises."""
    root = Node("#page")
    path, count, at = [root], Counter(), 0

    def close(depth: int) -> None:
        for node in path[depth:]:
            count[node.tag] -= 1
        del path[depth:]

    def find(tags, stops) -> int:
        """Depth of the outermost open element of `tags` before a stop, or 0."""
        found = 0
        if any(count[tag] for tag in tags):
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag in tags:
                    found = depth
                elif path[depth].tag in stops:
                    break
        return found

    while token := _TOKEN.search(html, at):
        if token[2] and not token[4]:  # nothing ends this tag or a later one, so the rest is text
            break
        if token.start() > at:
            path[-1].children.append(unescape(html[at : token.start()]))
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if count[tag]:
                stops = {"table"} if tag in _CELLS or tag in _SECTIONS or tag == "tr" else _ROOM - {tag}
                for depth in range(len(path) - 1, 0, -1):
                    if path[depth].tag == tag:
                        close(depth)
                        break
                    if path[depth].tag in stops and tag != "table":
                        break
            continue
        if tag in IMPLIED_ENDS and (depth := find(*IMPLIED_ENDS[tag])):
            close(depth)
        node = Node(tag, token[3])
        path[-1].children.append(node)
        if tag in RAW:
            end = _RAW_END[tag].search(html, at)
            text = html[at : end.start()]
            node.children.append(unescape(text) if tag in ("textarea", "title") else text)
            at = end.end()
        elif tag not in VOID:
            path.append(node)
            count[tag] += 1
    if at < len(html):
        path[-1].children.append(unescape(html[at:]))
    return root


class _Lines:
    """Lines of a page or of a table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.flowing, self.gap = "", [], 0
        self.lists: list[list] = []
        self.marker = ""

    def _take(self) -> str:
        text = _SPACES.sub(" ", "".join(self.flowing))
        self.flowing = []
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        self.line += text
        return self.line

    def end_line(self) -> bool:
        """Finish the line under way; False if it had no text."""
        text = self._take().rstrip(" \n")
        self.line = ""
        if not text:
            return False
        if self.lines:
            self.lines += [""] * (self.gap - 1)
        indent = "  " * min(len(self.lists) - (1 if self.marker else 0), _INDENTED_LEVELS) if self.lists else ""
        self.lines.append(indent + self.marker + text)
        self.marker, self.gap = "", 1
        return True

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)

    def exact(self, text: str) -> None:
        """Preformatted text, with its own spaces and line ends."""
        first, *rest = text.replace("\r\n", "\n").split("\n")
        self._take()
        self.line += first
        for line in rest:
            if not self.end_line() and self.lines:
                self.gap += 1
            self.line = line

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


def _span(node: Node, name: str, most: int) -> int:
    value = node.attribute(name) or ""
    return min(max(int(value), 1), most) if value.isascii() and value.isdigit() and len(value) < 9 else 1


class _Table:
    """Cells by row; each is its column and its lines."""

    def __init__(self, outside: _Lines):
        self.outside, self.rows, self.taken = outside, [], {}

    def start_row(self) -> None:
        self.rows.append([])
        self.taken = {column: left - 1 for column, left in self.taken.items() if left > 1}

    def add(self, cell: Node, lines: list[str]) -> None:
        row = self.rows[-1]
        column = row[-1][0] + row[-1][1] if row else 0
        while column in self.taken:
            column += 1
        across, down = _span(cell, "colspan", 1000), _span(cell, "rowspan", 65534)
        row.append((column, across, lines))
        if down > 1:
            self.taken |= {column + i: down for i in range(across)}

    def laid_out(self) -> list[str]:
        """Rows as lines, with columns two spaces apart."""
        widths: Counter = Counter()
        for row in self.rows:
            for column, across, lines in row:
                if across == 1:
                    fitting = [len(line) for line in lines if len(line) <= COLUMN_WIDTH]
                    widths[column] = max(widths[column], *fitting, 0, 0)
        starts, at = {}, 0
        for column in range(max((row[-1][0] for row in self.rows if row), default=-1) + 1):
            starts[column] = at
            at += widths[column] + 2 if widths[column] else 0
        out = []
        for row in self.rows:
            for height in range(max((len(lines) for *_, lines in row), default=0)):
                line = ""
                for column, _, lines in row:
                    if height < len(lines) and lines[height]:
                        line = line.ljust(starts[column]) if len(line) < starts[column] else line + "  " * bool(line)
                        line += lines[height]
                out.append(line)
        return out


class _Styles:
    """What a page's own styles say of plain tag, .class and #id selectors."""

    def __init__(self, root: Node):
        self.hidden: set[str] = set()
        self.visible: dict[str, bool] = {}
        stack = [root]
        while stack:
            node = stack.pop()
            if node.tag == "style":
                for rule in "".join(node.children).split("}"):
                    selectors, _, body = rule.rpartition("{")
                    self._add(selectors.rpartition("{")[2], body)
            elif node.tag in ("#page", "html", "head", "body"):
                stack += [child for child in reversed(node.children) if isinstance(child, Node)]

    def _add(self, selectors: str, body: str) -> None:
        hidden, visibility = _NOT_SHOWN.search(body), _VISIBILITY.search(body)
        if hidden or visibility:
            plain = [s for s in map(str.strip, selectors.split(",")) if re.fullmatch(r"[.#]?[\w-]+", s)]
            if hidden:
                self.hidden.update(plain)
            if visibility:
                self.visible.update(dict.fromkeys(plain, visibility[1].lower() == "visible"))

    def of(self, node: Node) -> tuple[bool, bool | None]:
        """Whether an element is left out with all inside, and whether its own text is visible (None: as around it)."""
        if node.tag in HIDDEN:
            return True, None
        if not node.attributes:
            return node.tag == "dialog" or node.tag in self.hidden, self.visible.get(node.tag)
        names = [node.tag]
        if node.attribute("hidden") is not None or (node.tag == "dialog" and node.attribute("open") is None):
            return True, None
        if self.hidden or self.visible:
            names += ["." + name for name in (node.attribute("class") or "").split()]
            names.append("#" + (node.attribute("id") or ""))
        style = node.attribute("style") or ""
        own = _VISIBILITY.search(style)
        said = [self.visible[name] for name in names if name in self.visible]
        visible = own[1].lower() == "visible" if own else said[-1] if said else None
        return bool(_NOT_SHOWN.search(style)) or not self.hidden.isdisjoint(names), visible


def render(root: Node) -> str:
    """The visible text of a tree."""
    styles, page = _Styles(root), _Lines()
    lines, tables, exact = page, [], 0
    stack: list = [(root, False, True)]
    while stack:
        node, ended, visible = stack.pop()
        if isinstance(node, str):
            if visible:
                lines.exact(node) if exact else lines.flowing.append(node)
            continue
        tag = node.tag
        if not ended:
            if tag == "br":
                if not lines.end_line() and lines.lines:
                    lines.gap += 1
                continue
            hidden, own = styles.of(node)
            if hidden:
                continue
            visible = visible if own is None else own
            stack.append((node, True, visible))
            stack += [(child, False, visible) for child in reversed(node.children)]
            if tag in BLOCKS:
                lines.block(2 if tag in SPACED and not (lines.lists and tag in ("ul", "ol", "menu")) else 1)
            if tag in ("ul", "ol", "menu"):
                start = node.attribute("start") or ""
                lines.lists.append([tag == "ol", int(start) if re.fullmatch(r"-?\d{1,9}", start, re.A) else 1])
            elif tag == "li":
                lines.marker = "- "
                if lines.lists and lines.lists[-1][0]:
                    lines.marker = f"{lines.lists[-1][1]}. "
                    lines.lists[-1][1] += 1
            elif tag in ("pre", "textarea"):
                exact += 1
            elif tag == "table":
                tables.append(_Table(lines))
            elif tables and tag == "tr":
                tables[-1].start_row()
            elif tables and tag in _CELLS:
                if not tables[-1].rows:
                    tables[-1].start_row()
                lines = _Lines()
        else:
            if tag in BLOCKS and tag != "table":
                lines.block(2 if tag in SPACED and not (len(lines.lists) > 1 and tag in ("ul", "ol", "menu")) else 1)
            if tag in ("ul", "ol", "menu"):
                lines.lists.pop()
                lines.marker = ""
            elif tag == "li":
                lines.marker = ""
            elif tag in ("pre", "textarea"):
                exact -= 1
            elif tag == "table":
                table = tables.pop()
                for line in table.laid_out():
                    lines.exact(line + "\n")
                lines.block(2)
            elif tables and tag in _CELLS:
                tables[-1].add(node, lines.finished())
                lines = tables[-1].outside
    return "\n".join(page.finished())


def visible_text(html: Column) -> Column:
    """The visible text of each whole page; empty for null and empty pages."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([render(build_tree(page.as_py() or "")) for page in batch], pa.string())

    return extract(html)
