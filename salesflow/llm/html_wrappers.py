"""Infer a site's template as a union-free regular expression over its pages' tags and text nodes.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large
Web Sites", 2001. A wrapper is initialised from one page and aligned with the others one at a time.
Mismatched text becomes a slot, tags present on only one side become optional, and recurring tags
become a repeated group. Wrappers are merged with the same alignment, so the pages of a large site
can be distributed across many tasks.

Keys are unique among a node's children. Wrapper size therefore depends on the variety of a site's
markup rather than its page count, and pages can be matched without backtracking.
"""

import json
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

import xxhash

from salesflow.llm.html_tree import TEXT_TAG, Element

# Sentinel digest for a text node whose value varies between occurrences.
SLOT = 0
# These tags are ambiguous without a class or id, so they are disambiguated by their first child.
_GENERIC_TAGS = frozenset({"div", "section", "td", "tr"})

# A subtree stored separately from its wrapper: (key path from the root to its parent, subtree).
Branch = tuple[list[str], "Node"]


@dataclass(slots=True)
class Node:
    """A tag or text node in a wrapper, with totals over the ``count`` elements it has matched.

    Adjacent siblings with the same ``loop`` form a repeated group. ``repeats`` is set if the node itself
    occurred more than once under one parent. A text node's ``digest`` is its hash, or ``SLOT`` if it varies.

    ``is_partial`` is set on a root whose descendants have been pruned. ``branch_totals`` summarises the
    children stored separately as branches.
    """

    key: str
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int = SLOT
    optional: bool = False
    repeats: bool = False
    loop: str | None = None
    is_partial: bool = False
    branch_totals: list[float] | None = None
    children: list["Node"] = field(default_factory=list)

    def absorb(self, other: "Node") -> None:
        """Merge ``other`` into this node so it matches whatever either did. ``other`` must not be reused."""
        self.count += other.count
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.optional |= other.optional
        self.repeats |= other.repeats
        self.is_partial |= other.is_partial
        if self.digest != other.digest:
            self.digest = SLOT
        if self.children or other.children:
            self.children = _align(self.children, other.children)

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children)

    def forget_rare(self, max_nodes: int) -> None:
        """Prune the least frequently matched nodes until the wrapper has at most ``max_nodes``."""
        min_count = 1
        while self.size() > max_nodes:
            min_count *= 2
            self.is_partial = True
            self._keep_from(min_count)

    def _keep_from(self, min_count: int) -> None:
        self.children = [child for child in self.children if child.count >= min_count]
        for child in self.children:
            child._keep_from(min_count)

    def outline(self) -> dict[str, dict]:
        """Return the keys of this node's descendants as a nested dict."""
        return {child.key: child.outline() for child in self.children}

    def cut_back(self, outline: dict[str, dict]) -> list[Branch]:
        """Detach and return the subtrees that are not in ``outline``."""
        branches = [([], child) for child in self.children if child.key not in outline]
        self.children = [child for child in self.children if child.key in outline]
        for child in self.children:
            branches += [
                ([child.key, *path], branch)
                for path, branch in child.cut_back(outline[child.key])
            ]
        return branches

    def expression(self) -> str:
        """Render the wrapper in regex notation, with ``#slot`` for variable text and ``#fixed`` for constant text."""
        if self.key == TEXT_TAG:
            expr = "#slot" if self.digest == SLOT else "#fixed"
        else:
            groups = (
                (loop, "".join(map(Node.expression, nodes)))
                for loop, nodes in groupby(self.children, _get_loop)
            )
            expr = f"<{self.key}>{''.join(f'({inner})+' if loop else inner for loop, inner in groups)}</>"
        return f"({expr})?" if self.optional else expr

    def to_json(self) -> str:
        return json.dumps(
            self, default=lambda node: [getattr(node, name) for name in Node.__slots__]
        )

    @staticmethod
    def from_json(text: str) -> "Node":
        def build_node(values: list) -> Node:
            return Node(
                *values[:-1], children=[build_node(child) for child in values[-1]]
            )

        return build_node(json.loads(text))


def alignment_key(element: Element, depth: int = 2) -> str:
    """Return the key two elements must share to align to the same template node."""
    if depth and element.label in _GENERIC_TAGS and element.children:
        return f"{element.label}/{alignment_key(element.children[0], depth - 1)}"
    return element.label


def build_wrapper(element: Element) -> Node:
    """Build the wrapper for a single page."""
    if element.tag == TEXT_TAG:
        digest = xxhash.xxh3_64_intdigest(element.text.encode(errors="replace")) | 1
        return Node(
            TEXT_TAG,
            chars=len(element.text),
            link_chars=element.link_chars,
            digest=digest,
        )
    children = [build_wrapper(child) for child in element.children]
    seen: dict[str, Node] = {}
    for child in children:
        child.repeats = seen.setdefault(child.key, child) is not child
    return Node(
        alignment_key(element),
        children=_fold_repeats(children, []) if len(seen) < len(children) else children,
    )


def _get_loop(node: Node) -> str | None:
    return node.loop


def _align(left: list[Node], right: list[Node]) -> list[Node]:
    """Align two node sequences into one that matches everything either input matches."""
    left_keys = [node.key for node in left]
    right_keys = [node.key for node in right]
    if left_keys == right_keys and all(
        other.loop in (None, node.loop) for node, other in zip(left, right)
    ):
        for node, other in zip(left, right):
            node.absorb(other)
        return left

    loops = [
        [node.key for node in nodes]
        for side in (left, right)
        for loop, nodes in groupby(side, _get_loop)
        if loop
    ]
    aligned: list[Node] = []
    for op, start, end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys, False
    ).get_opcodes():
        left_nodes = left[start:end]
        right_nodes = right[right_start:right_end]
        if op == "equal":
            for node, other in zip(left_nodes, right_nodes, strict=True):
                node.absorb(other)
            aligned += left_nodes
        else:
            for node in left_nodes + right_nodes:
                node.optional = True
            aligned += left_nodes + right_nodes
    return _fold_repeats(aligned, loops)


def _fold_repeats(nodes: list[Node], loops: list[list[str]]) -> list[Node]:
    """Collapse each span from a key's first to last occurrence into a repeated group.

    ``loops`` lists keys that are known to repeat together. Overlapping spans are merged into one group.
    """
    span_ends = {node.key: index for index, node in enumerate(nodes)}
    loop_keys = set()
    for keys in loops:
        span_ends |= dict.fromkeys(keys, max(span_ends[key] for key in keys))
        loop_keys.update(keys)

    folded: list[Node] = []
    start = end = 0
    for index, node in enumerate(nodes):
        end = max(end, span_ends[node.key])
        if index == end:
            folded += (
                _build_repeated_group(nodes[start : end + 1], loops)
                if start < end or node.key in loop_keys
                else [node]
            )
            start = end + 1
    return folded


def _build_repeated_group(span: list[Node], loops: list[list[str]]) -> list[Node]:
    """Merge a span into one node per key. A key is optional unless it occurs in every repetition."""
    members: dict[str, Node] = {}
    positions: dict[str, int] = {}
    occurrences: dict[str, int] = {}
    repetitions, last_position = 1, -1
    for node in span:
        if members.setdefault(node.key, node) is not node:
            members[node.key].absorb(node)
        position = positions.setdefault(node.key, len(positions))
        occurrences[node.key] = occurrences.get(node.key, 0) + 1
        repetitions = repetitions + (position <= last_position)
        last_position = position
    inner_loops = [set(keys) for keys in loops if keys[0] in members]
    for key, node in members.items():
        node.loop = span[0].key
        node.optional |= occurrences[key] < repetitions or any(
            key not in keys for keys in inner_loops
        )
    return list(members.values())
