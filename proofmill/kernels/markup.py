"""Flatten HTML pages into text plus one row per element, for block selection in Spark."""

import re

import pyarrow as pa

from proofmill.functions.text import WHITE_SPACE
from proofmill.kernels.html_tree import HIDDEN_TAGS, Element, PageParser, parse_html

_NODE_TYPE = pa.struct(
    {
        "tag": pa.string(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "own_text": pa.string(),
    }
    | dict.fromkeys(("number", "last_inside", "start", "stop", "chars"), pa.int32())
)
PAGE_TYPE = pa.struct({"text": pa.binary(), "nodes": pa.list_(_NODE_TYPE)})

_SEPARATOR_CONTROL = re.compile(r"[\x1c-\x1f]")
_WORD = re.compile(f"[^{WHITE_SPACE}]+")


def collapse_whitespace(text: str) -> str:
    """Trim the text and replace each run of whitespace with a single space."""
    # str.split() also splits on four control characters that are not Unicode whitespace.
    return " ".join(
        _WORD.findall(text) if _SEPARATOR_CONTROL.search(text) else text.split()
    )


def _flatten(root: Element) -> tuple[bytearray, list[tuple]]:
    text = bytearray()
    char_count = 0
    nodes = [()]
    stack = [(root, iter(root.children), [], 0, 0, 0)]
    while stack:
        element, children, own_text, node_index, start_byte, start_char = stack[-1]
        if isinstance(child := next(children, None), str):
            own_text.append(child)
            if collapsed := collapse_whitespace(child):
                text += f"{collapsed} ".encode()
                char_count += len(collapsed) + 1
        elif child is None:
            stack.pop()
            span = (
                node_index,
                len(nodes) - 1,
                start_byte,
                len(text) - 1,
                char_count - start_char - 1,
            )
            nodes[node_index] = (
                element.tag,
                None if element.children else element.attributes,
                " ".join(own_text),
                *span,
            )
        elif child.tag not in HIDDEN_TAGS:
            stack.append(
                (child, iter(child.children), [], len(nodes), len(text), char_count)
            )
            nodes.append(())
    return text, nodes


def flatten_pages(pages: pa.Array, parser: PageParser | None = None) -> pa.StructArray:
    """Return each page's visible `text` (UTF-8, whitespace collapsed) and its `nodes`, numbered in document order.

    A node's text, including descendants, spans byte offsets `start` to `stop` and has `chars` code points. `own_text`
    is its uncollapsed direct text. Attributes are included only for elements without children, such as images.
    """
    return pa.array(
        (
            _flatten(parse_html(html, parser))
            for html in pages.fill_null("").to_pylist()
        ),
        PAGE_TYPE,
    )
