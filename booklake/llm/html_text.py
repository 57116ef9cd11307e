"""The visible text of web pages, laid out as a reader sees it.

A page's tags become a tree, with the end tags that HTML lets authors leave
out. The tree is then rendered: hidden parts vanish, blocks get lines of their
own, list items their marks, and table cells line up in columns.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]+)))?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
#: Tables nested deeper than this are laid out as plain text, and wider cells do not push columns apart.
MAX_TABLES = 20
MAX_WIDTH = 60
BLANKS = re.compile(r"[ \t\n\r\f]+")

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object math canvas audio video datalist title".split())
#: Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("defs symbol desc metadata clippath mask pattern marker".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table ul caption".split())
#: Blocks that stand apart from their neighbours by an empty line.
APART = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())

#: For each start tag, the open elements that it ends, and those beyond which it ends none.
ROWS, CELLS, LISTS = frozenset(["tr"]), frozenset(["td", "th"]), frozenset(["ul", "ol", "menu"])
PARTS = frozenset(["thead", "tbody", "tfoot"])
ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "optgroup": (frozenset(["option"]), frozenset(["select"])),
    "td": (CELLS, frozenset(["tr", "table"])),
    "th": (CELLS, frozenset(["tr", "table"])),
    "tr": (ROWS | frozenset(["caption"]), frozenset(["table"])),
    **{part: (PARTS | frozenset(["caption"]), frozenset(["table"])) for part in PARTS},
    "body": (frozenset(["head"]), frozenset(["html"])),
}
ENDS |= {tag: (frozenset(["p"]), frozenset(["td", "th", "table", "button", "caption"])) for tag in BLOCK - ENDS.keys() - {"html", "legend", "caption", "summary"}}


class Element:
    """A tag with its attributes and what it holds: elements and texts in order."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def get(self, name: str) -> str | None:
        """An attribute's value, empty if it has none, or None if it is missing."""
        if name not in self.attributes.lower():
            return None
        for key, *values in ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape("".join(values))
        return None

    def hidden(self) -> bool:
        if self.tag in UNSEEN or self.get("hidden") is not None:
            return True
        return bool(HIDDEN_STYLE.search(self.get("style") or "")) or (self.tag == "dialog" and self.get("open") is None)


def parse(html: str) -> Element:
    """The tree of a page; end tags without a start are ignored, and open elements end with their parent."""
    root = Element("html")
    stack, at = [root], 0
    while at < len(html):
        found = TOKEN.search(html, at)
        if (end := found.start() if found else len(html)) > at:
            stack[-1].children.append(unescape(html[at:end]))
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in CELLS | {"table"} and tag not in CELLS | ROWS | PARTS | {"table"}:
                    break  # a stray end tag in a cell closes nothing around it
            continue
        ends, stop = ENDS.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                del stack[i:]
                break
            if stack[i].tag in stop:
                break
        if tag in ("html", "body") and any(e.tag == tag for e in stack[1:] or [root]):
            continue
        element = Element(tag, found[3] or "")
        stack[-1].children.append(element)
        if element.attributes.endswith("/") and next((e.tag for e in reversed([*stack, element]) if e.tag in ("svg", "foreignobject")), "") == "svg":
            continue  # only in drawings does a slash end an element
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>", re.I).search(html, at)
            if tag == "textarea":
                element.children.append(re.sub(r"\A\r?\n", "", unescape(html[at : close.start() if close else len(html)])))
            at = close.end() if close else len(html)
        elif tag not in EMPTY:
            stack.append(element)
    return root


def chosen(select: Element) -> list:
    """What a selection shows: its chosen option, or all options if it is a list."""
    options, work = [], select.children[::-1]
    while work:
        node = work.pop()
        if isinstance(node, Element):
            if node.tag == "option":
                options.append(node)
            else:
                work += reversed(node.children)
    if select.get("multiple") is not None or re.fullmatch("0*([2-9]|[1-9][0-9]+)", select.get("size") or ""):
        options = [o for o in options if not o.hidden()]
    else:
        options = [o for o in options if o.get("selected") is not None][-1:] or [o for o in options if o.get("disabled") is None][:1]
    return [part for o in options for part in (" ", *([o.get("label")] if o.get("label") else o.children))]


def drawn(svg: Element) -> list:
    """The texts of a drawing, and the page parts in it."""
    out, work = [], svg.children[::-1]
    while work:
        node = work.pop()
        if isinstance(node, str) or node.hidden() or node.tag in UNDRAWN or node.get("display") == "none":
            continue
        if node.tag in ("text", "foreignobject"):
            out += [" ", node]
        else:
            work += reversed(node.children)
    return out


class Lines:
    """Text being laid out: finished lines, the one being written, and the indent of list items."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now: list[str] = []
        self.indent = ""
        self.first: str | None = None  # what the next line begins with, if it is the first of a list item

    def write(self, text: str, exact: bool) -> None:
        if exact:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.now.append(first)
            for line in rest:
                self.end(keep=True)
                self.now.append(line)
        else:
            text = BLANKS.sub(" ", text)
            if text.startswith(" ") and (not self.now or self.now[-1].endswith(" ")):
                text = text[1:]
            if text:
                self.now.append(text)

    def end(self, keep: bool = False) -> None:
        """End the line; an empty one only stays if asked for."""
        line = "".join(self.now).rstrip()
        if line or keep:
            self.done.append(((self.indent if self.first is None else self.first) + line).rstrip())
            self.first = None
        self.now = []

    def gap(self) -> None:
        """An empty line before what follows, except in lists; never two, nor one at the top."""
        self.end()
        if self.done and self.done[-1] and not self.indent:
            self.done.append("")


def rendered(root: Element, depth: int = 0) -> list[str]:
    """Lines of an element's visible text. Tables in tables call this again, down to MAX_TABLES levels."""
    out = Lines()
    # an entry is a text or element, whether white space counts, and the mark of a list item; elements close with "/"
    work: list[tuple] = [(child, False, "") for child in reversed(root.children)]
    while work:
        node, exact, mark = work.pop()
        if isinstance(node, str):
            out.write(node, exact)
        elif mark.startswith("/"):
            out.gap() if node.tag in APART else out.end()
            if len(mark) > 1:
                out.indent, out.first = out.indent[: 1 - len(mark)], None
        elif node.hidden():
            continue
        elif node.tag == "br":
            out.end(keep=True)
        elif node.tag == "img":
            out.write(node.get("alt") or "", False)
        elif node.tag in ("select", "svg", "textarea"):
            parts = chosen(node) if node.tag == "select" else drawn(node) if node.tag == "svg" else node.children
            work += [(part, node.tag == "textarea", "") for part in reversed(parts)]
            if parts:  # apart from the words around it
                work.insert(len(work) - len(parts), (" ", False, ""))
                work.append((" ", False, ""))
        elif node.tag == "tspan" and any(node.get(a) for a in ("x", "y", "dy")):
            work += [(child, exact, "") for child in reversed(node.children)] + [(" ", False, "")]
        elif node.tag == "table" and depth < MAX_TABLES:
            out.gap()
            for line in table_lines(node, depth + 1):
                out.now = [line]
                out.end(keep=True)
            out.gap()
        else:
            if node.tag in BLOCK:
                out.gap() if node.tag in APART else out.end()
                work.append((node, exact, "/" + mark))
            if mark:
                out.first = (out.indent if out.first is None else out.first) + mark
                out.indent += " " * len(mark)
            inner, marks = exact or node.tag == "pre", [""] * len(node.children)
            if node.tag in LISTS:
                start = node.get("start") or "" if node.tag == "ol" else ""
                number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
                for i, child in enumerate(node.children):
                    if isinstance(child, Element) and child.tag == "li" and not child.hidden():
                        marks[i] = f"{number}. " if node.tag == "ol" else "- "
                        number += 1
            work += [(child, inner, m) for child, m in zip(reversed(node.children), reversed(marks))]
    out.end()
    while out.done and not out.done[-1]:
        out.done.pop()
    return out.done


def table_lines(table: Element, depth: int) -> list[str]:
    """A table's caption and rows; the cells of a column begin at the same place, unless one before is very wide."""
    before: list[str] = []
    rows: list[list[tuple[int, list[str]]]] = []
    parts = list(reversed(table.children))
    while parts:
        node = parts.pop()
        if isinstance(node, str):
            before += [BLANKS.sub(" ", node).strip()] if node.strip() else []
        elif node.hidden():
            continue
        elif node.tag in PARTS:
            parts += reversed(node.children)
        elif node.tag == "tr":
            row, column = [], 0
            for cell in node.children:
                if isinstance(cell, str) or cell.tag not in CELLS:
                    inner = Element("td")
                    inner.children.append(cell)
                    if lines := rendered(inner, depth):
                        row.append((column, lines))
                        column += 1
                elif not cell.hidden():
                    row.append((column, rendered(cell, depth)))
                    span = cell.get("colspan") or ""
                    column += max(1, min(int(span), 1000)) if re.fullmatch("[0-9]{1,9}", span) else 1
            rows.append(row)
        else:
            inner = Element("td")
            inner.children.append(node)
            before += rendered(inner, depth)
    width: dict[int, int] = {}
    for row in rows:
        for column, lines in row:
            width[column] = max([width.get(column, 0), *(len(line) for line in lines if len(line) <= MAX_WIDTH)])
    begin, at = {}, 0
    for column in sorted(width):
        begin[column] = at
        at += width[column] + 2 if width[column] else 0
    for row in rows:
        for i in range(max((len(lines) for _, lines in row), default=0)):
            line = ""
            for column, lines in row:
                if i < len(lines) and lines[i]:
                    line = (line + "  " if len(line) + 2 > begin[column] and line else line.ljust(begin[column])) + lines[i]
            before.append(line)
    return before


def page_text(html: str | None) -> str:
    """All visible text of a page; NULL and empty pages have none."""
    return "\n".join(rendered(parse(html or "")))


def visible_text(html: str = "html") -> Column:
    """The visible text of each page of a column."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(page_text)

    return text(html)
