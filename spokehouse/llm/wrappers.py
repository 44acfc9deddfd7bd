"""Infer a site's template as a union-free regular expression.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), each page starts as its own wrapper, and
aligning two wrappers generalizes them at each mismatch:

* differing texts turn a constant into a *slot*;
* elements present on only one side become an *optional* group;
* elements that recur among their siblings become a *repeated* group, with everything between them.

Labels are therefore unique among siblings. As a result, a page matches a wrapper unambiguously,
and wrapper size depends on the variety of a site's markup rather than on its page count.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from spokehouse.llm.html_blocks import TEXT, TextBlock, Element


@dataclass(slots=True, eq=False)
class TemplateNode:
    """An element or text node in the template, with totals aggregated over all its matches.

    ``text`` is a hash of the matched text and ``article`` is a hash of the page's main paragraph.
    Each becomes ``None`` once it differs between two matches.
    """

    label: str
    tag: str = TEXT
    furniture: bool = False
    matches: int = 1
    chars: int = 0
    link_chars: int = 0
    text: int | None = None
    article: int | None = None
    groups: list[SiblingGroup] = field(default_factory=list)

    @property
    def is_constant(self) -> bool:
        """Whether this node's text is identical across different articles."""
        return self.text is not None and self.article is None

    def absorb(self, other: TemplateNode) -> None:
        """Generalize this node in place by merging in ``other``, which must not be reused."""
        self.matches += other.matches
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.text = self.text if self.text == other.text else None
        self.article = self.article if self.article == other.article else None
        if self.groups or other.groups:
            self.groups = _align_groups(self.groups, other.groups)

    def pattern(self) -> str:
        """Format the node as a readable pattern, such as ``article[h1[#slot] (p[#slot])+]``."""
        if self.label == TEXT:
            return "#slot" if self.text is None else "#fixed"
        return f"{self.label}[{' '.join(group.pattern() for group in self.groups)}]"


@dataclass(slots=True, eq=False)
class SiblingGroup:
    """Sibling nodes by label. Only repeated groups have several; a repetition may omit any."""

    terms: dict[str, TemplateNode]
    optional: bool = False
    repeated: bool = False

    def absorb(self, other: SiblingGroup) -> None:
        """Merge the nodes of ``other`` into this group by label."""
        for label, node in other.terms.items():
            if label in self.terms:
                self.terms[label].absorb(node)
            else:
                self.terms[label] = node

    def pattern(self) -> str:
        """Format the group as a readable pattern."""
        parts = [node.pattern() for node in self.terms.values()]
        body = parts[0] if len(parts) == 1 else " ".join(f"{part}?" for part in parts)
        if self.repeated:
            return f"({body}){'*' if self.optional else '+'}"
        return f"{body}?" if self.optional else body


def infer_page_wrapper(page: Element) -> TemplateNode:
    """Return the most specific wrapper that matches a single page."""
    *_, main_paragraph = max(_iter_scored_texts(page), default=("",))
    return _build_template_node(page, _hash(main_paragraph))


def to_json(wrapper: TemplateNode) -> str:
    """Serialize a wrapper to JSON for storage in a table."""

    def get_field_values(obj: TemplateNode | SiblingGroup) -> list:
        return [getattr(obj, name) for name in obj.__slots__]

    return json.dumps(wrapper, default=get_field_values, separators=(",", ":"))


def from_json(text: str) -> TemplateNode:
    """Deserialize a wrapper produced by :func:`to_json`."""

    def parse_node(values: list) -> TemplateNode:
        return TemplateNode(*values[:-1], [parse_group(*group) for group in values[-1]])

    def parse_group(nodes: dict, optional: bool, repeated: bool) -> SiblingGroup:
        return SiblingGroup(
            {label: parse_node(values) for label, values in nodes.items()},
            optional,
            repeated,
        )

    return parse_node(json.loads(text))


def _hash(text: str) -> int:
    return zlib.crc32(text.encode())


def _iter_scored_texts(
    element: Element, is_content: bool = True
) -> Iterator[tuple[bool, int, str]]:
    """Yield ``(is_content, length, text)`` so the longest non-boilerplate text ranks highest."""
    for child in element.children:
        if isinstance(child, TextBlock):
            yield is_content, len(child.text), child.text
        else:
            yield from _iter_scored_texts(child, is_content and not child.furniture)


def _build_template_node(node: Element | TextBlock, article_hash: int) -> TemplateNode:
    if isinstance(node, TextBlock):
        char_counts = {"chars": len(node.text), "link_chars": node.link_chars}
        return TemplateNode(
            TEXT, text=_hash(node.text), article=article_hash, **char_counts
        )
    children = [_build_template_node(child, article_hash) for child in node.children]
    return TemplateNode(
        node.label,
        node.tag,
        node.furniture,
        chars=sum(child.chars for child in children),
        link_chars=sum(child.link_chars for child in children),
        groups=_merge_repeated_groups(
            [SiblingGroup({child.label: child}) for child in children]
        ),
    )


def _align_groups(
    left: list[SiblingGroup], right: list[SiblingGroup]
) -> list[SiblingGroup]:
    """Align two group sequences, merging matching groups and marking the rest optional."""
    left_labels, right_labels = (
        [min(group.terms) for group in side] for side in (left, right)
    )
    if left_labels == right_labels:
        opcodes = [("equal", 0, len(left), 0, len(right))]
    else:
        opcodes = SequenceMatcher(
            None, left_labels, right_labels, autojunk=False
        ).get_opcodes()
    aligned = []
    for op, left_start, left_end, right_start, right_end in opcodes:
        left_slice = left[left_start:left_end]
        right_slice = right[right_start:right_end]
        if op == "equal":
            for group, match in zip(left_slice, right_slice):
                group.absorb(match)
                group.optional |= match.optional
                group.repeated |= match.repeated
            aligned += left_slice
        else:
            for group in left_slice + right_slice:
                group.optional = True
            aligned += left_slice + right_slice
    return _merge_repeated_groups(aligned)


def _merge_repeated_groups(groups: list[SiblingGroup]) -> list[SiblingGroup]:
    """Merge all groups from a label's first to its last occurrence into one repeated group."""
    if len(groups) < 2:
        return groups
    last_index = {
        label: index for index, group in enumerate(groups) for label in group.terms
    }
    merged: list[SiblingGroup] = []
    span_end = -1
    for index, group in enumerate(groups):
        if index > span_end:
            merged.append(group)
        else:
            merged[-1].absorb(group)
            merged[-1].optional &= group.optional
            merged[-1].repeated = True
        span_end = max(span_end, *map(last_index.get, group.terms))
    return merged
