"""Wrapper induction: classify the nodes of a site's pages as template or content.

Each page is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched nodes are added to the
wrapper. Every node therefore maps to exactly one slot, which is classified from its values across pages.

Matching is quadratic, so the members of a folded list are aligned by position instead. Each is compared with its peers:
the elements on all pages, folded or not, with the same label path and the same index from the start or from the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from itertools import compress

from careatlas.llm.page_trees import LAYOUT_TAGS, Block, Node, Page

# A slot is template if this fraction of its values repeats, provided it meets the minimum support across pages.
CONSTANT_SHARE = 0.8
MIN_SUPPORT = 0.25

# Minimum number of distinct pages a line must appear on to count as template in a slot that otherwise varies.
MIN_PAGES_FOR_A_LINE = 3

# The article search descends into the child with this fraction of the varying text. Landmark tags boost its weight.
DOMINANT_SHARE = 2 / 3
LANDMARKS = frozenset({"article", "h1", "main"})
LANDMARK_WEIGHT = 4

# Maps the index of each matched child to its slot index and the matching of its subtree.
Matching = dict[int, tuple[int, "Matching"]]


@dataclass(eq=False)
class Slot:
    """A position in a site's layout, with text statistics for the nodes aligned to it."""

    label: str
    children: list[Slot] = field(default_factory=list)
    values: Counter[tuple[str, ...]] = field(default_factory=Counter)
    pages: int = 0
    characters: int = 0
    linked: int = 0
    varying_below: int = 0

    def enter(self, node: Node, is_canonical: bool) -> None:
        """Record a node's own text. Only canonical (non-duplicate) pages count towards template detection."""
        self.pages += 1
        self.characters += sum(len(block.text) for block in node.blocks)
        self.linked += sum(block.linked for block in node.blocks)
        if is_canonical and node.blocks:
            self.values[_node_texts(node)] += 1

    @property
    def mostly_links(self) -> bool:
        """Whether more than half of this slot's text is link text."""
        return 2 * self.linked > self.characters

    @property
    def weight(self) -> float:
        """The average length of varying text per page in this slot's subtree."""
        return self.varying_below / self.pages

    @cached_property
    def constant_lines(self) -> set[str]:
        """The lines found in this slot on nearly every page. Cached, so read only after all pages are aligned."""
        page_counts = Counter(
            line for value in self.values.elements() for line in set(value)
        )
        min_pages = max(MIN_PAGES_FOR_A_LINE, CONSTANT_SHARE * self.values.total())
        return {line for line, count in page_counts.items() if count >= min_pages}


def match_trees(slot: Slot, node: Node) -> tuple[int, Matching]:
    """Return ``(score, matching)`` for the maximum matching that preserves labels, order and ancestry.

    A node whose text is already recorded in the slot scores double, which disambiguates unnamed siblings.
    """
    prev_row: list[tuple[int, Matching]] = [(0, {})] * (len(node.children) + 1)
    for row, candidate in enumerate(slot.children):
        curr_row = [prev_row[0]]
        for column, child in enumerate(node.children):
            best = (
                prev_row[column + 1]
                if prev_row[column + 1][0] >= curr_row[column][0]
                else curr_row[column]
            )
            if candidate.label == child.label:
                score, child_matching = match_trees(candidate, child)
                if prev_row[column][0] + score > best[0]:
                    best = prev_row[column][0] + score, {
                        **prev_row[column][1],
                        column: (row, child_matching),
                    }
            curr_row.append(best)
        prev_row = curr_row
    score, matching = prev_row[-1]
    return score + 1 + (_node_texts(node) in slot.values), matching


class Wrapper:
    """A tree of slots induced by aligning pages from one site."""

    def __init__(self, pages: list[Page]) -> None:
        self._root = Slot("body")
        self._slot_of: dict[Node, Slot] = {}
        canonical_roots = _deduplicate_articles(pages)
        self._witnesses = len(canonical_roots)
        for page in pages:
            self._absorb(
                self._root,
                page.root,
                match_trees(self._root, page.root)[1],
                page.root in canonical_roots,
            )
        self._peers: dict[Node, list[Slot]] = {}
        self._list_template: dict[Node, set[str]] = {}
        if any(node.members for node in self._slot_of):
            self._line_up(
                [[page.root] for page in pages],
                [page.root in canonical_roots for page in pages],
                False,
            )
        self._varying = {node: self._varying_blocks(node) for node in self._slot_of}
        for page in pages:
            self._weigh(page.root)

    def main_text(self, page: Page) -> str:
        """Return the varying text in an aligned page's content slot, in document order and with its headline."""
        content = self._content(page.root)
        blocks = [
            block
            for node in content.walk(unfolded=True)
            for block in self._varying[node]
        ]
        if blocks and not self._headlines(content):
            first_block = min(blocks)
            blocks += [
                headline
                for headline in self._headlines(page.root)
                if headline < first_block
            ][-1:]
        return "\n".join(block.text for block in sorted(blocks))

    def _absorb(
        self, slot: Slot, node: Node, matching: Matching, is_canonical: bool
    ) -> None:
        """Merge a node's subtree into its slot. An unmatched child gets a new slot after its last matched sibling."""
        self._slot_of[node] = slot
        slot.enter(node, is_canonical)
        for member in node.members:
            self._absorb(Slot(member.label), member, {}, False)
        existing_slots, slot.children, next_idx = slot.children, [], 0
        for child_idx, child in enumerate(node.children):
            slot_idx, child_matching = matching.get(child_idx, (next_idx - 1, {}))
            slot.children += existing_slots[next_idx : slot_idx + 1] or [
                Slot(child.label)
            ]
            next_idx = slot_idx + 1
            self._absorb(slot.children[-1], child, child_matching, is_canonical)
        slot.children += existing_slots[next_idx:]

    def _line_up(
        self, lists: list[list[Node]], canonical_mask: list[bool], is_folded: bool
    ) -> None:
        """Assign peers across the per-page ``lists`` of one label path if it is folded on any page, then recurse."""
        position_slots = defaultdict(lambda: Slot(""))
        template = (
            self._steady_lines(list(compress(lists, canonical_mask)))
            if is_folded
            else set()
        )
        children_by_label = defaultdict(lambda: [[] for _ in lists])
        folded_labels = set()
        for page_idx, nodes in enumerate(lists):
            for i, node in enumerate(nodes):
                if is_folded:
                    self._peers[node], self._list_template[node] = [
                        position_slots[i],
                        position_slots[i - len(nodes)],
                    ], template
                    for peer_slot in self._peers[node]:
                        peer_slot.enter(node, canonical_mask[page_idx])
                folded_labels.update(
                    member.label for child in node.children for member in child.members
                )
                for element in node.elements():
                    children_by_label[element.label][page_idx].append(element)
        for label, child_lists in children_by_label.items():
            self._line_up(
                child_lists, canonical_mask, is_folded or label in folded_labels
            )

    def _steady_lines(self, lists: list[list[Node]]) -> set[str]:
        """Return lines with the same count in nearly all lists, at any position. Being frequent is not enough."""
        counts = [
            lines
            for nodes in lists
            if (lines := Counter(line for node in nodes for line in _node_texts(node)))
        ]
        page_counts = Counter(entry for lines in counts for entry in lines.items())
        min_pages = max(
            MIN_PAGES_FOR_A_LINE,
            CONSTANT_SHARE * len(counts),
            MIN_SUPPORT * self._witnesses,
        )
        return {
            line
            for (line, _), num_pages in page_counts.items()
            if num_pages >= min_pages
        }

    def _varying_blocks(self, node: Node) -> list[Block]:
        """Return the node's own blocks, excluding those its slot or peers identify as template or a link list."""
        own_slot, peers, blocks = (
            self._slot_of[node],
            self._peers.get(node, []),
            node.blocks,
        )
        if (
            own_slot.mostly_links
            and node.tag not in ("h1", "h2")
            and any(slot.mostly_links for slot in self._company(node))
        ):
            return []
        for slot in filter(self._is_supported, [own_slot, *peers]):
            if (
                sum(count for count in slot.values.values() if count > 1)
                < CONSTANT_SHARE * slot.values.total()
            ):
                blocks = [
                    block for block in blocks if block.text not in slot.constant_lines
                ]
            elif slot.values[_node_texts(node)] > 1:
                return []
        return (
            [block for block in blocks if block.text not in self._list_template[node]]
            if peers
            else blocks
        )

    def _is_supported(self, slot: Slot) -> bool:
        return slot.values.total() >= MIN_SUPPORT * self._witnesses

    def _company(self, node: Node) -> list[Slot]:
        """Return a node's reference slots: its own slot, or its peer slots if no other page shares that slot."""
        own_slot = self._slot_of[node]
        return self._peers.get(node, [own_slot]) if own_slot.pages == 1 else [own_slot]

    def _weigh(self, node: Node) -> int:
        own_weight = sum(
            len(block.text) - block.linked for block in self._varying[node]
        )
        weight = own_weight + sum(map(self._weigh, node.members or node.children))
        for slot in (self._slot_of[node], *self._peers.get(node, [])):
            slot.varying_below += weight
        return weight

    def _content(self, root: Node) -> Node:
        """Find the content node by descending along site-wide varying text weights, which excludes rotating ads."""
        node = root
        while node.children and (node is root or not self._is_article(node)):
            elements = node.elements()
            weights = [self._usual_weight(child) for child in elements]
            best_child = elements[weights.index(max(weights))]
            if best_child.tag not in LAYOUT_TAGS or max(weights) <= DOMINANT_SHARE * (
                sum(weights) + self._own_weight(node)
            ):
                break
            node = best_child
        return node

    def _usual_weight(self, node: Node) -> float:
        """Return the reference slot weight closest to that of the node's own slot, boosted for landmark tags."""
        slot_weight = self._slot_of[node].weight
        closest_weight = min(
            (slot.weight for slot in self._company(node)),
            key=lambda weight: abs(weight - slot_weight),
        )
        subtree = node.walk(unfolded=True)
        has_landmark = any(
            element.tag in LANDMARKS and self._slot_of[element].varying_below
            for element in subtree
        )
        return closest_weight * (LANDMARK_WEIGHT if has_landmark else 1)

    def _own_weight(self, node: Node) -> float:
        slot = self._slot_of[node]
        return (
            slot.varying_below - sum(child.varying_below for child in slot.children)
        ) / slot.pages

    def _is_article(self, node: Node) -> bool:
        has_prose = any(
            child.tag in ("h1", "p") and self._varying[child]
            for child in node.elements()
        )
        return has_prose or node.tag == "article"

    def _headlines(self, node: Node) -> list[Block]:
        subtree = node.walk(unfolded=True)
        return sorted(
            block
            for element in subtree
            if element.tag == "h1"
            for block in self._varying[element]
        )


def _node_texts(node: Node) -> tuple[str, ...]:
    return tuple(block.text for block in node.blocks)


def _deduplicate_articles(pages: list[Page]) -> set[Node]:
    """Return the page roots, dropping duplicates of earlier pages so that articles are not mistaken for template.

    A duplicate has the same text as another page, or shares its title, headline and more than half of its text.
    """
    seen: dict[tuple[str, ...], list[set[str]]] = {}
    roots = set()
    for title, root in pages:
        lines = {
            block.text for node in root.walk(unfolded=True) for block in node.blocks
        }
        headlines = [
            block.text
            for node in root.walk(unfolded=True)
            if node.tag == "h1"
            for block in node.blocks
        ]
        candidates = seen.setdefault((title, *headlines) if headlines else (), [])
        size = sum(map(len, lines))
        if not any(
            lines == other or headlines and 2 * sum(map(len, lines & other)) > size
            for other in candidates
        ):
            candidates.append(lines)
            roots.add(root)
    return roots
