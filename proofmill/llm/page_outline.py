"""Convert a page to a tree of block elements and text blocks, and extract features for the content model."""

import re
import zlib
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from operator import attrgetter, eq
from typing import NamedTuple

import numpy as np

from proofmill.kernels.html_tree import (
    CELL_TAGS,
    PARAGRAPH_CLOSING_TAGS,
    HEADING_TAGS,
    HIDDEN_TAGS,
    TABLE_STRUCTURE_TAGS,
    Element,
    tags,
)
from proofmill.kernels.markup import collapse_whitespace
from proofmill.llm.tree_model import Forest

NUM_FEATURES = 1 << 15

_LONG_TEXT_CHARS = 80
_EMPTY_SELECTOR = "", None
_BLOCK_TAGS = PARAGRAPH_CLOSING_TAGS | CELL_TAGS | TABLE_STRUCTURE_TAGS
_FORM_CONTROL_TAGS = tags("button input label select textarea")
_NON_TEXT_TAGS = (
    HIDDEN_TAGS
    | _FORM_CONTROL_TAGS
    | tags("title svg iframe object canvas audio video noembed noframes")
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags grouped by node kind; "furniture" means boilerplate. All other tags are generic containers.
_TAGS_BY_KIND = {
    "page": tags("html"),
    "article": tags("article main"),
    "section": tags("section"),
    "title": tags("h1"),
    "heading": HEADING_TAGS - {"h1"},
    "prose": tags("p blockquote pre figcaption"),
    "list": tags("ul ol dl table tbody thead tfoot tr figure"),
    "item": CELL_TAGS | tags("li dd dt"),
    "header": tags("header"),
    "furniture": tags("nav footer aside form dialog menu search"),
}
_CONTAINER_KINDS = ("page", "article", "section", "container", "item")
_KIND_BY_TAG = {tag: kind for kind, names in _TAGS_BY_KIND.items() for tag in names}

# Keywords in class, id and role attributes that indicate an element's role. The first matching group takes precedence.
KEYWORDS_BY_ROLE = {
    "furniture": tags(
        "ad ads advert adverts advertisement advertising adsbygoogle alert aside banner breadcrumb breadcrumbs comment "
        "comments complementary consent contentinfo cookie cookies copyright crumbs cta dialog discussion disqus foot "
        "footer gdpr legal login menu modal nav navbar navigation newsletter notice overlay pager pagination paywall "
        "popular popup promo rail recommended related replies reply respond responses search share sharing side "
        "sidebar signup skip social sponsor sponsored subscribe tags teaser thread toolbar trending widget"
    ),
    "header": tags("author byline date head header logo masthead meta top topbar"),
    "content": tags("article body content entry main post prose story text"),
}

# Boilerplate keywords that are also common topics, keywords that only describe layout, and advert keywords.
TOPIC_KEYWORDS = tags(
    "advertising alert consent copyright discussion foot legal notice popular rail recommended related responses "
    "search share sharing side social thread trending"
)
LAYOUT_KEYWORDS = tags(
    "area bar block bottom box container left list main page right section site slot top wrap wrapper"
)
_AD_KEYWORDS = tags("ad ads advert adverts advertisement adsbygoogle sponsored")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Node:
    """A block element or, if `text` is set, a run of inline content.

    `look` is its (tag, class) selector, and `opener` is the kind of its leading heading. Counts include descendants.
    """

    parent: int
    depth: int
    kind: str
    named_for: str = ""
    look: tuple = _EMPTY_SELECTOR
    text: str = ""
    chars: int = 0
    linked: int = 0
    blocks: int = 0
    controls: int = 0
    own_prose: int = 0
    furniture_depth: int = 0
    opener: str = ""


def _words(attributes: dict, *names: str) -> set[str]:
    return {
        word.lower()
        for name in names
        for word in _NAME_WORD.findall(attributes.get(name) or "")
    }


def _infer_role(element: Element) -> str:
    """Infer an element's role from keywords in its attributes.

    An id is often just the anchor of a section on that topic, and `aria-hidden` may cover an entire page behind a
    dialog. Both signals are ambiguous, so they get their own roles for the model to weigh.
    """
    words, id_words = _words(element.attributes, "class", "role", "itemprop"), _words(
        element.attributes, "id"
    )
    if element.tag in HEADING_TAGS:
        id_words = set()
    elif matches := id_words & KEYWORDS_BY_ROLE["furniture"]:
        if words.isdisjoint(KEYWORDS_BY_ROLE["furniture"]) and (
            matches <= TOPIC_KEYWORDS or id_words - matches - LAYOUT_KEYWORDS
        ):
            return "topic"
    roles = (
        role
        for role, keywords in KEYWORDS_BY_ROLE.items()
        if not keywords.isdisjoint(words | id_words)
    )
    return next(
        roles, "muted" if element.attributes.get("aria-hidden") == "true" else ""
    )


def _is_excluded(element: Element) -> bool:
    """Return whether an element is hidden, or is an inline icon or advert."""
    attributes = element.attributes
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return True
    if element.tag in _BLOCK_TAGS or any(
        not isinstance(child, str) and child.tag in _BLOCK_TAGS
        for child in element.children
    ):
        return False
    return attributes.get("aria-hidden") == "true" or not _AD_KEYWORDS.isdisjoint(
        _words(attributes, "class")
    )


def build_outline(root: Element) -> list[Node]:
    """Return the nodes in document order, skipping hidden and non-text elements such as scripts and form controls."""
    nodes, fragments = [Node(-1, 0, "page")], []

    def flush_text(parent: int) -> None:
        if fragments and (
            text := collapse_whitespace("".join(part for part, _, _ in fragments))
        ):
            link_chars = min(
                sum(len(part.strip()) for part, in_link, _ in fragments if in_link),
                len(text),
            )
            role = (
                "furniture"
                if all(
                    is_boilerplate or not part.strip()
                    for part, _, is_boilerplate in fragments
                )
                else ""
            )
            counts = {"chars": len(text), "linked": link_chars, "blocks": 1}
            nodes.append(
                Node(parent, nodes[parent].depth + 1, "text", role, text=text, **counts)
            )
        fragments.clear()

    stack = [(iter(root.children), 0, True, False, False)]
    while stack:
        children, parent, is_block, in_link, in_boilerplate = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if is_block:
                flush_text(parent)
        elif isinstance(child, str) or child.tag == "br":
            fragments.append(
                (child if isinstance(child, str) else " ", in_link, in_boilerplate)
            )
        elif child.tag in _NON_TEXT_TAGS or (child.attributes and _is_excluded(child)):
            nodes[parent].controls += child.tag in _FORM_CONTROL_TAGS
        else:
            role = _infer_role(child) if child.attributes else ""
            if child.tag in _BLOCK_TAGS:
                flush_text(parent)
                kind = _KIND_BY_TAG.get(child.tag, "container")
                selector = child.tag, child.attributes.get("class")
                stack.append((iter(child.children), len(nodes), True, in_link, False))
                nodes.append(
                    Node(parent, nodes[parent].depth + 1, kind, role, selector)
                )
            else:
                flags = (
                    in_link or child.tag == "a",
                    in_boilerplate or role == "furniture",
                )
                stack.append((iter(child.children), parent, False, *flags))
    _aggregate_node_counts(nodes)
    return nodes


def _aggregate_node_counts(nodes: list[Node]) -> None:
    for node in nodes[:0:-1]:
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.linked += node.linked
        parent.blocks += node.blocks
        parent.controls += node.controls
        if node.chars:
            parent.opener = (
                node.kind if node.kind in ("title", "heading") else node.opener
            )
        if node.blocks == 1 and "furniture" not in (node.kind, node.named_for):
            parent.own_prose += node.chars - node.linked
    # A section continues its parent's prose, so add its prose count to the parent's.
    for node in nodes[:0:-1]:
        if (
            node.kind == "section"
            and node.named_for != "furniture"
            and nodes[node.parent].own_prose
        ):
            nodes[node.parent].own_prose += node.own_prose


def _path_to(nodes: list[Node], index: int) -> set[int]:
    path = set()
    while index >= 0:
        path.add(index)
        index = nodes[index].parent
    return path


def _find_landmarks(nodes: list[Node]) -> tuple[int, int, int]:
    """Return the indices of three nodes that help locate the article, each -1 if absent.

    They are the most likely headline, the element that directly contains the most non-boilerplate prose, and the
    lowest common ancestor of the headline and the first long text block after it.
    """
    for node in nodes[1:]:
        node.furniture_depth = nodes[node.parent].furniture_depth + (
            "furniture" in (node.kind, node.named_for)
        )
    containers = (
        index for index, node in enumerate(nodes) if node.kind in _CONTAINER_KINDS
    )
    body = max(
        containers,
        key=lambda index: (
            nodes[index].own_prose * 0.05 ** nodes[index].furniture_depth,
            index,
        ),
    )
    titles = (
        index for index, node in enumerate(nodes) if node.kind == "title" and node.chars
    )
    title = min(
        titles,
        key=lambda index: (nodes[index].parent != body, abs(index - body)),
        default=-1,
    )
    long_texts = (
        index
        for index, node in enumerate(nodes)
        if index > title and len(node.text) - node.linked >= _LONG_TEXT_CHARS
    )
    lead = next(
        (
            index
            for index in long_texts
            if nodes[index].furniture_depth <= nodes[body].furniture_depth
        ),
        -1,
    )
    ancestors = (
        index
        for index in _path_to(nodes, lead)
        if nodes[index].blocks > 1 and (title < 0 or index < title)
    )
    return title, body, max(ancestors, default=-1)


def _compute_relative_positions(nodes: list[Node], landmark: int) -> list[str]:
    """Return each node's position relative to the landmark node."""
    if landmark < 0:
        return ["absent"] * len(nodes)
    path, positions = _path_to(nodes, landmark), []
    for index, node in enumerate(nodes):
        if index in path:
            positions.append("itself" if index == landmark else "around")
        elif positions[node.parent] in ("itself", "child", "inside"):
            is_child = landmark in (
                node.parent,
                nodes[node.parent].parent if node.text else None,
            )
            positions.append("child" if is_child else "inside")
        else:
            sibling_prefix = "just " if node.parent == nodes[landmark].parent else ""
            positions.append(
                sibling_prefix + ("before" if index < landmark else "after")
            )
    return positions


def _compute_sibling_features(nodes: list[Node]) -> list[tuple]:
    """Return flags comparing each node with its siblings.

    The flags indicate whether it is the first content block, whether its selector is repeated, and whether its tag
    and class match those of the most common selector.
    """
    blocks = [
        node
        for node in nodes
        if node.chars and node.kind not in ("title", "heading", "header")
    ]
    selector_counts = Counter((node.parent, node.look) for node in blocks)
    top_selectors = dict(key for key, _ in reversed(selector_counts.most_common()))
    first_blocks = {node.parent: node for node in reversed(blocks)}
    return [
        (
            first_blocks.get(node.parent) is node,
            selector_counts[node.parent, node.look] > 1,
            *map(eq, node.look, top_selector),
        )
        for node in nodes
        for top_selector in [top_selectors.get(node.parent, node.look)]
    ]


class _NodeFeatures(NamedTuple):
    kind: str
    is_text: bool
    named_for: str
    opener: str
    in_furniture: tuple
    to_title: str
    to_body: str
    to_lead: str
    standing: tuple
    length: int
    links: int
    share: int
    blocks: int
    has_controls: bool
    has_class: bool
    page_has_names: bool


# Each template is a single `_NodeFeatures` field or a feature cross of several fields.
_FEATURE_TEMPLATES = """kind, named_for, in_furniture, links, kind named_for, kind length, kind links, kind opener,
    kind in_furniture, kind to_title, kind to_body, kind to_lead, kind opener to_lead, named_for to_title,
    is_text share, is_text to_title to_body, is_text to_title to_body to_lead, has_class to_body,
    kind blocks has_controls, kind blocks has_class standing, has_class standing,
    page_has_names kind named_for, page_has_names named_for to_title, kind links standing, named_for to_lead,
    kind opener to_title to_body to_lead, kind blocks to_title to_lead"""


class Featurizer:
    """Hashes node features into `NUM_FEATURES` buckets."""

    def __init__(self):
        self._features = [
            attrgetter(*template.split()) for template in _FEATURE_TEMPLATES.split(",")
        ]
        self._slots: dict[_NodeFeatures, list[int]] = {}

    def forest(self, nodes: list[Node]) -> Forest:
        rows = []
        landmarks = _find_landmarks(nodes)
        has_roles = any(node.named_for in KEYWORDS_BY_ROLE for node in nodes)
        non_link_chars = max(nodes[0].chars - nodes[0].linked, 1)
        body_boilerplate_depth = nodes[landmarks[1]].furniture_depth
        for node, *context in zip(
            nodes,
            *(_compute_relative_positions(nodes, landmark) for landmark in landmarks),
            _compute_sibling_features(nodes),
        ):
            features = _NodeFeatures(
                node.kind,
                bool(node.text),
                node.named_for,
                node.opener,
                (
                    node.furniture_depth > 0,
                    node.furniture_depth > body_boilerplate_depth,
                ),
                *context,
                length=bisect((1, 25, _LONG_TEXT_CHARS, 300), node.chars),
                links=bisect((0.3, 0.6, 0.9), node.linked / max(node.chars, 1)),
                share=bisect(
                    (0.1, 0.4, 0.8), (node.chars - node.linked) / non_link_chars
                ),
                blocks=min(node.blocks, 2),
                has_controls=node.controls > 0,
                has_class=bool(node.look[1]),
                page_has_names=has_roles,
            )
            rows.append(
                self._slots.get(features)
                or self._slots.setdefault(features, self._hash(features))
            )
        parents, depths = np.array([(node.parent, node.depth) for node in nodes]).T
        return Forest(parents, depths, np.array(rows, np.int16))

    def _hash(self, features: _NodeFeatures) -> list[int]:
        """Return one hash bucket per template. Elements without text carry no signal, so their values are zeroed."""
        values = (features.length and getter(features) for getter in self._features)
        return [
            zlib.crc32(repr(indexed_value).encode()) % NUM_FEATURES
            for indexed_value in enumerate(values)
        ]
