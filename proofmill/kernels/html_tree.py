"""Build an HTML element tree with the standard library tokenizer or a caller-supplied parser.

The standard library does not build a tree, so this module implements the subset of browser rules that affect text
placement: omitted and unmatched end tags, misnested formatting elements, and foster parenting of text in tables.
"""

import re
from bisect import bisect
from collections.abc import Callable, Set
from html import unescape
from html.parser import HTMLParser
from typing import Any, NamedTuple

PageParser = Callable[[str], Any]
"""Parses HTML into an ElementTree-compatible root, e.g. `html5lib.parse` or `lxml.html.fromstring`."""


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tags("h1 h2 h3 h4 h5 h6")
HIDDEN_TAGS = tags("script style noscript template")
VOID_TAGS = tags("area base br col embed hr img input link meta param source track wbr")
CELL_TAGS = tags("caption td th")
TABLE_STRUCTURE_TAGS = tags("table tbody tfoot thead tr colgroup")
PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | tags(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp"
)
_RAW_TEXT_TAGS = tags(
    "script style noscript title textarea xmp iframe noembed noframes"
)
_FORMATTING_TAGS = tags("a b big code em font i nobr s small strike strong tt u")
_FOREIGN_TAGS = tags("svg math")
_SCOPE_TAGS = CELL_TAGS | tags("applet marquee object table template")
_SPECIAL_TAGS = (
    PARAGRAPH_CLOSING_TAGS | _SCOPE_TAGS | TABLE_STRUCTURE_TAGS | tags("button select")
)
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - tags("address div p")

# The HTML standard leaves a misnested formatting element open if it contains at least this many open blocks.
_MAX_MISNESTED_BLOCKS = 8

_URL_PARAMETER = re.compile(r"&(?=[A-Za-z0-9]+=)")


class Element(NamedTuple):
    """An HTML element whose children are elements or decoded text. Comments are empty elements tagged `comment`."""

    tag: str
    attributes: dict[str, str | None]
    children: list


class _TreeBuilder:
    """Builds an element tree from start tag, end tag and text events."""

    def __init__(self):
        self.open = [Element("", {}, [])]
        self.depths: dict[str, list[int]] = {}
        self.has_doctype = False
        self._interrupted: list[str] = []

    def text(self, text: str) -> None:
        self._resume_formatting()
        self.add(text)

    def start(self, element: Element, empty: bool) -> None:
        tag = element.tag
        if tag in CELL_TAGS or (tag in TABLE_STRUCTURE_TAGS and tag != "table"):
            if not (
                parent_depth := self._innermost(
                    TABLE_STRUCTURE_TAGS if tag in ("td", "th") else {"table"}
                )
            ):
                return
            self._close_from(parent_depth + 1)
        elif tag in PARAGRAPH_CLOSING_TAGS:
            if tag in ("li", "dd", "dt"):
                self._close_from(
                    self._find(
                        {"li"} if tag == "li" else {"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS
                    )
                )
            if tag != "table" or self.has_doctype:
                self._close_from(self._find({"p"}, _SCOPE_TAGS | {"button"}))
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self._pop()
        elif not empty and tag not in _RAW_TEXT_TAGS:
            self._resume_formatting()
        (self.add if empty else self._enter)(element)

    def end(self, tag: str) -> None:
        if tag in self._interrupted:
            self._interrupted.remove(tag)
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag in CELL_TAGS or tag in TABLE_STRUCTURE_TAGS or tag == "template":
            self._close_from(self._find({tag}, {tag if tag == "template" else "table"}))
        else:
            scope = (
                _SCOPE_TAGS | {"ol", "ul"}
                if tag == "li"
                else _SCOPE_TAGS if tag in _SPECIAL_TAGS else _SPECIAL_TAGS
            )
            depth = self._find(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
            self._close_from(depth)
            if not depth and tag in ("p", "br"):
                self.add(Element(tag, {}, []))

    def add(self, node: str | Element) -> None:
        siblings = self.open[-1].children
        position = len(siblings)
        if self.open[-1].tag in TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in TABLE_STRUCTURE_TAGS | CELL_TAGS
        ):
            siblings = self.open[self._innermost({"table"}) - 1].children
            position = len(siblings) - 1
        if (
            isinstance(node, str)
            and position > 0
            and isinstance(siblings[position - 1], str)
        ):
            siblings[position - 1] += node
        else:
            siblings.insert(position, node)

    def _innermost(self, names: Set[str]) -> int:
        return max(
            (self.depths[name][-1] for name in names.intersection(self.depths)),
            default=0,
        )

    def _find(self, names: Set[str], scope: Set[str]) -> int:
        """Return the depth of the innermost open element in `names` up to the nearest `scope` tag, or 0 if none."""
        if self.open[-1].tag in names:
            return len(self.open) - 1
        depth = self._innermost(names)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _enter(self, element: Element) -> None:
        self.add(element)
        self.depths.setdefault(element.tag, []).append(len(self.open))
        self.open.append(element)

    def _pop(self) -> Element:
        element = self.open.pop()
        self.depths[element.tag].pop()
        if not self.depths[element.tag]:
            del self.depths[element.tag]
        return element

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self.open):
            tag = self._pop().tag
            if tag in _SCOPE_TAGS:
                self._interrupted.clear()
            elif (
                tag in _FORMATTING_TAGS
                and len(self.open) > depth
                and self._interrupted.count(tag) < 3
            ):
                self._interrupted.insert(0, tag)

    def _resume_formatting(self) -> None:
        while self._interrupted:
            self._enter(Element(self._interrupted.pop(0), {}, []))

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element. Open blocks inside it are reparented and remain open."""
        depth, blocks = self._find({tag}, _SCOPE_TAGS), []
        if len(self.open) > depth + _MAX_MISNESTED_BLOCKS:
            block_depths = (
                self.depths[name] for name in _SPECIAL_TAGS if name in self.depths
            )
            if (
                sum(len(depths) - bisect(depths, depth) for depths in block_depths)
                >= _MAX_MISNESTED_BLOCKS
            ):
                return
        while 0 < depth < len(self.open):
            element = self._pop()
            if (
                element.tag in _SPECIAL_TAGS
                and self.open[-1].children
                and self.open[-1].children[-1] is element
            ):
                blocks.append(self.open[-1].children.pop())
        for block in reversed(blocks):
            self._enter(block._replace(children=[Element(tag, {}, block.children)]))


class _AttributeParser(HTMLParser):
    """Parses start tag attributes, treating text like "&copy=1" as a URL parameter, not a character reference."""

    def __init__(self, source: str):
        super().__init__()
        self.feed(_URL_PARAMETER.sub("&amp;", source))

    def handle_starttag(self, tag, attrs):
        self.pairs = attrs


class _HtmlTreeParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = tuple(_RAW_TEXT_TAGS)
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html: str):
        super().__init__()
        self.tree, self._text = _TreeBuilder(), []
        self.feed(html)
        # Keep trailing text, but discard an unterminated tag or comment.
        if self.cdata_elem or not re.match("<.", self.rawdata):
            self.handle_data(
                self.rawdata if self.cdata_elem else unescape(self.rawdata)
            )
        self._flush()

    def _flush(self) -> None:
        if text := "".join(self._text):
            parent_tag = self.tree.open[-1].tag
            (self.tree.add if parent_tag in _RAW_TEXT_TAGS else self.tree.text)(
                unescape(text) if parent_tag in ("title", "textarea") else text
            )
        self._text.clear()

    def handle_data(self, data):
        self._text.append(data)

    def handle_starttag(self, tag, attrs, empty=False):
        self._flush()
        if tag not in ("html", "head", "body"):
            if attrs and _URL_PARAMETER.search(source := self.get_starttag_text()):
                attrs = _AttributeParser(source).pairs
            self.tree.start(
                Element(tag, dict(reversed(attrs)), []), empty or tag in VOID_TAGS
            )

    def handle_startendtag(self, tag, attrs):
        """Honour self-closing syntax only in SVG and MathML. Elsewhere, even `<script/>` stays open until its end tag."""
        is_foreign = tag in _FOREIGN_TAGS or not _FOREIGN_TAGS.isdisjoint(
            self.tree.depths
        )
        self.handle_starttag(tag, attrs, empty=is_foreign)
        if tag in _RAW_TEXT_TAGS and not is_foreign:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        self._flush()
        self.tree.end(tag)

    def handle_comment(self, data):
        self._flush()
        self.tree.add(Element("comment", {}, []))

    handle_pi = handle_comment

    def parse_html_declaration(self, i):
        """Parse CDATA sections inside SVG and MathML as text, and all other declarations as comments."""
        self.tree.has_doctype |= self.rawdata[i : i + 9].lower() == "<!doctype"
        if not self.rawdata.startswith("<![CDATA[", i) or _FOREIGN_TAGS.isdisjoint(
            self.tree.depths
        ):
            return self.parse_bogus_comment(i)
        if (end := self.rawdata.find("]]>", i)) < 0:
            return end
        self.handle_data(self.rawdata[i + len("<![CDATA[") : end])
        return end + len("]]>")


def _from_element_tree(root) -> Element:
    document = Element("", {}, [])
    stack = [(root, document.children)]
    while stack:
        node, siblings = stack.pop()
        if isinstance(node.tag, str):
            element = Element(
                node.tag.rpartition("}")[2].lower(),
                dict(node.attrib),
                [node.text] if node.text else [],
            )
            stack += [(child, element.children) for child in reversed(node)]
        else:
            element = Element("comment", {}, [])
        siblings += [element, node.tail] if node.tail else [element]
    return document


def parse_html(html: str, parser: PageParser | None = None) -> Element:
    """Parse HTML into a tree under a synthetic root with an empty tag. Nesting depth is unlimited."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    return (
        _from_element_tree(parser(html))
        if parser and html
        else _HtmlTreeParser(html).tree.open[0]
    )
