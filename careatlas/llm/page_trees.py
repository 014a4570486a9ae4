"""Parse a web page into a tree of visible text blocks, used for page alignment."""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML tags grouped by role.
LAYOUT_TAGS = _word_set("article center div form main section table tbody td tr")
PROSE_TAGS = _word_set("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre")
BLOCK_TAGS = (
    LAYOUT_TAGS
    | PROSE_TAGS
    | _word_set(
        "address aside caption details dialog dl fieldset figcaption figure footer header hgroup menu nav ol summary "
        "tfoot th thead ul"
    )
)
VOID_TAGS = _word_set(
    "area base body br col embed head hr html img input link meta param source track wbr"
)
NON_CONTENT_TAGS = _word_set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video"
)

# Each start tag implicitly closes an open element in the first set, unless one in the second set lies between them.
IMPLIED_END_TAGS = {
    "li": (_word_set("li"), _word_set("menu ol ul")),
    **dict.fromkeys(("dd", "dt"), (_word_set("dd dt"), _word_set("dl"))),
    **dict.fromkeys(("td", "th"), (_word_set("td th"), _word_set("table"))),
    "tr": (_word_set("tr"), _word_set("table")),
}

# Words in a class, id or role attribute that mark an element as boilerplate rather than main content.
BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar social sponsor sponsored subscribe"
)
MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Limits on alignment cost. Deeper elements are merged into their ancestor. Longer sibling lists are collapsed into
# group nodes: a group is aligned as one node, but retains its members so that each is still classified separately.
MAX_DEPTH = 100
MAX_CHILDREN = 32
MAX_NODES_PER_PATH = 128


class Block(NamedTuple):
    """A text block with its position in the page (``place``) and its number of link characters (``linked``)."""

    place: int
    text: str
    linked: int


@dataclass(eq=False)
class Node:
    """An element, or a group of similar siblings (``members``). ``label`` combines the tag, id and first class."""

    label: str
    blocks: list[Block] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)
    members: list[Node] = field(default_factory=list)
    suspect: bool = False

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(" ")[0]

    def elements(self) -> list[Node]:
        """Return the children, with each group node expanded into its members."""
        return [
            element for child in self.children for element in child.members or [child]
        ]

    def walk(self, unfolded: bool = False) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order, expanding group nodes if ``unfolded`` is true."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.elements() if unfolded else node.children)


class Page(NamedTuple):
    """A page's title and its tree of text blocks."""

    title: str
    root: Node


def serialize_page(html: str) -> bytes:
    """Parse possibly malformed HTML and serialize it as compressed JSON for :func:`deserialize_page`."""
    builder = _TreeBuilder()
    # A character reference with thousands of digits would exceed Python's int conversion limit and fail to decode.
    builder.feed(re.sub("&#[0-9]{1000,};?", "\ufffd", html))
    # If the page is truncated inside a tag or comment, close() would emit the remaining markup as text.
    if not re.match("<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    builder.end_block()
    _simplify_tree(builder.root)
    _limit_nodes_per_path([builder.root])
    page_json = json.dumps(
        [builder.title, builder.root], default=_serialize_node, ensure_ascii=False
    )
    return zlib.compress(page_json.encode(), level=1)


def deserialize_page(serialized: bytes) -> Page:
    """Rebuild a page from the output of :func:`serialize_page`."""
    title, root = json.loads(zlib.decompress(serialized))
    return Page(title, _deserialize_node(*root))


def _serialize_node(node: Node) -> list:
    return [node.label, node.blocks, node.children, node.members]


def _deserialize_node(label: str, blocks: list, children: list, members: list) -> Node:
    subtrees = [_deserialize_node(*child) for child in children], [
        _deserialize_node(*member) for member in members
    ]
    return Node(label, [Block(*block) for block in blocks], *subtrees)


class _OpenElement(NamedTuple):
    """An open element, the node that receives its text, and whether that text is suppressed."""

    tag: str
    node: Node
    silent: bool


class _TreeBuilder(HTMLParser):
    """Builds the tree of block elements, handling unclosed tags as a browser would."""

    def __init__(self) -> None:
        super().__init__()
        self.title, self.root = "", Node("body")
        self._open = [_OpenElement("body", self.root, False)]
        self._parts: list[str] = []
        self._in_link = False
        self._linked = 0
        self._places = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1].silent:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close(("p",), BLOCK_TAGS | NON_CONTENT_TAGS)
            if tag in IMPLIED_END_TAGS:
                self._close(*IMPLIED_END_TAGS[tag])

        attributes = {name: value or "" for name, value in attrs}
        self._in_link |= tag == "a" and "href" in attributes
        is_boilerplate = _is_boilerplate(attributes) and not self._inside("code", "pre")
        excluded = (
            tag in NON_CONTENT_TAGS
            or _is_hidden(attributes)
            or tag == "header"
            and not self._inside("article", "main")
        )
        _, node, parent_suppressed = self._open[-1]
        suppressed = (
            parent_suppressed or excluded or is_boilerplate and tag not in BLOCK_TAGS
        )
        if len(self._open) >= MAX_DEPTH and suppressed == parent_suppressed:
            return
        if tag in BLOCK_TAGS and not suppressed:
            node.children.append(
                node := Node(
                    _node_label(tag, attributes),
                    suspect=is_boilerplate or tag == "form",
                )
            )
        self._open.append(_OpenElement(tag, node, suppressed))

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag not in VOID_TAGS:
            self._close(
                (tag,),
                () if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS else BLOCK_TAGS,
            )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._in_link else 0
        elif self._open[-1].tag == "title" and not self.title:
            self.title = data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary to the innermost open block."""
        if text := " ".join("".join(self._parts).split()):
            self._open[-1].node.blocks.append(
                Block(self._places, text, min(self._linked, len(text)))
            )
            self._places += 1
        self._parts, self._linked = [], 0

    def _inside(self, *tags: str) -> bool:
        return any(element.tag in tags for element in self._open)

    def _close(
        self,
        tags: frozenset[str] | tuple[str, ...],
        stop_tags: frozenset[str] | tuple[()],
    ) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                self._in_link = self._in_link and self._inside("a")
                return
            if self._open[depth].tag in stop_tags:
                return


def _node_label(tag: str, attributes: dict[str, str]) -> str:
    """Build a label from the tag, id and first class. Id and class digits are page-specific, so they are stripped."""
    names = [attributes.get("id", ""), *attributes.get("class", "").split()[:1]]
    return f"{tag} {re.sub('[0-9]+', '', '.'.join(names))}" if any(names) else tag


def _is_boilerplate(attributes: dict[str, str]) -> bool:
    names = (
        name
        for key in ("class", "id", "role")
        for name in attributes.get(key, "").split()
    )
    base_names = (
        name for name in names if not name.startswith(MODIFIER_CLASS_PREFIXES)
    )
    return any(
        word.lower() in BOILERPLATE_WORDS
        for name in base_names
        for word in re.findall("[A-Za-z][a-z0-9]+", name)
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _simplify_tree(node: Node) -> set[str]:
    """Prune empty and boilerplate descendants, collapse similar siblings, and return the remaining tags."""
    retained, tags = [], {node.tag}
    for child in node.children:
        subtree_tags = _simplify_tree(child)
        # Some sites wrap the whole page in a form, or in a container with a name such as "sidebar-left".
        has_main_content = (
            subtree_tags & {"h1", "main"}
            or child.tag == "form"
            and "article" in subtree_tags
        )
        if (child.blocks or child.children) and (has_main_content or not child.suspect):
            retained.append(child)
            tags |= subtree_tags
    node.children = _collapse_siblings(retained)
    return tags


def _collapse_siblings(siblings: list[Node]) -> list[Node]:
    """Merge consecutive paragraphs and group similar items in long lists, so their count does not affect alignment."""
    runs: list[Node] = []
    for node in siblings:
        if (
            runs
            and runs[-1].label == node.label
            and node.tag in PROSE_TAGS
            and not (node.children or runs[-1].children)
        ):
            runs[-1].blocks += node.blocks
        else:
            runs.append(node)
    for key_fn in (lambda node: node.label, lambda node: node.tag):
        if len(runs) > MAX_CHILDREN:
            runs = _merged(runs, key_fn)
    return runs


def _limit_nodes_per_path(parents: list[Node]) -> None:
    """Collapse the longest sibling lists under ``parents`` until no label path exceeds ``MAX_NODES_PER_PATH`` nodes.

    Alignment compares all nodes with the same path pairwise, and even short lists multiply that count when nested.
    """
    children_by_label: dict[str, dict[Node, list[Node]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for parent in parents:
        for child in parent.children:
            children_by_label[child.label][parent].append(child)
    for label, by_parent in children_by_label.items():
        excess = sum(map(len, by_parent.values())) - MAX_NODES_PER_PATH
        for parent, siblings in sorted(
            by_parent.items(), key=lambda entry: -len(entry[1])
        ):
            if excess > 0:
                start = parent.children.index(siblings[0])
                others = [
                    child for child in parent.children[start:] if child.label != label
                ]
                parent.children[start:] = (
                    _merged(siblings, lambda node: node.label) + others
                )
                excess -= len(siblings) - 1
        _limit_nodes_per_path(
            [
                child
                for parent in by_parent
                for child in parent.children
                if child.label == label
            ]
        )


def _merged(siblings: list[Node], key_fn: Callable[[Node], str]) -> list[Node]:
    """Merge siblings that share a key into a group node, labelled distinctly so it never aligns with an element."""
    groups: dict[str, list[Node]] = defaultdict(list)
    for node in siblings:
        groups[key_fn(node)] += node.members or [node]
    return [
        Node(f"{key} *", members=members) if len(members) > 1 else members[0]
        for key, members in groups.items()
    ]
