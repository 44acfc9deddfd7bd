"""Extract a page's article using the per-node statistics in its site's wrapper (template)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from spokehouse.llm.html_blocks import HEADINGS, TEXT, TextBlock, Element
from spokehouse.llm.wrappers import SiblingGroup, TemplateNode

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LANDMARK_TAGS = frozenset(["article", "main"])
_CAPTION_TAGS = (HEADINGS - {"h1"}) | {"caption", "dt", "summary", "th"}

# Prose score multipliers for a container inside a landmark, and directly under a headline.
_LANDMARK_WEIGHT = 4
_HEADLINE_WEIGHT = 4


class TemplateContext:
    """A template node annotated with its context in the wrapper.

    A *content slot* is a text node outside boilerplate that is neither constant nor mostly links.
    A *caption* (e.g. a subheading) may be either, and is kept or dropped with the text it labels.
    A *container* (``is_box``) is a layout element; its ``prose`` score is the mean length of its
    direct content, weighted by the container's position.
    """

    def __init__(
        self,
        node: TemplateNode,
        group: SiblingGroup | None = None,
        parent: TemplateContext | None = None,
    ):
        self.term, self.prose = node, 0.0
        self.repeated = bool(group and group.repeated)
        self.lineage: tuple[TemplateContext, ...] = (
            (*parent.lineage, self) if parent else (self,)
        )
        self.on_every_page = (
            not parent or parent.on_every_page and not _is_optional(group)
        )
        self.in_landmark = node.tag in _LANDMARK_TAGS or bool(
            parent and parent.in_landmark
        )
        self.follows_headline = bool(parent) and _follows_headline(group, parent.term)
        self.is_box = not parent or _is_container(node)
        self.in_furniture = bool(parent and parent.in_furniture) or (
            node.furniture and not _wraps_article(node, self.lineage[0].term)
        )
        self.is_headline = self.is_caption = self.is_content = False
        if node.tag == TEXT:
            self._classify_text()
        self.children = {
            label: TemplateContext(child, child_group, self)
            for child_group in node.groups
            for label, child in child_group.terms.items()
        }
        candidates = (child.richest for child in self.children.values())
        self.richest: TemplateContext = max(
            [self, *candidates], key=lambda context: context.prose
        )

    def _classify_text(self) -> None:
        node = self.term
        ancestor_tags = [context.term.tag for context in self.lineage[-3:-1]]
        self.is_headline = (
            ancestor_tags[-1] == "h1"
            or self.in_landmark
            and ancestor_tags == ["header", "h2"]
        )
        is_prose = not node.is_constant and 2 * node.link_chars <= node.chars
        self.is_content = not self.in_furniture and (self.is_headline or is_prose)
        if ancestor_tags[-1] in _CAPTION_TAGS:
            *ancestors, caption, _ = self.lineage
            enclosing = next(
                context
                for context in reversed(ancestors)
                if context.term.tag != "header"
            )
            self.is_caption = not (caption.term.furniture or enclosing.in_furniture)
        if self.is_content:
            container = next(
                context for context in reversed(self.lineage) if context.is_box
            )
            has_headline = container.follows_headline or any(
                map(_has_headline, container.term.groups)
            )
            weight = (
                _LANDMARK_WEIGHT**container.in_landmark * _HEADLINE_WEIGHT**has_headline
            )
            container.prose += (
                node.chars
                / container.term.matches
                * (1 if self.is_headline else weight)
            )


class _BlockMatch(NamedTuple):
    """A text block, its template slot, and its ancestor elements paired with their contexts."""

    block: TextBlock
    slot: TemplateContext
    path: tuple[tuple[Element, TemplateContext], ...]
    box: tuple[Element, TemplateContext]


def extract_article_blocks(page: Element, template: TemplateContext) -> list[str]:
    """Return the article's text blocks in page order. ``template`` must be inferred from the page.

    The body is the container with the highest site-wide prose score. It expands to the enclosing
    ``article`` element, or otherwise includes the preceding headline and the paragraphs in between.
    """
    matches = list(_match(page, template, (), (page, template)))
    content_matches = [match for match in matches if match.slot.is_content]
    if (body := _find_article_body(content_matches, template)) is None:
        return []
    body_indices = [index for index, match in enumerate(matches) if match.box == body]
    article_root = _find_article_root(matches[body_indices[0]].path, body)
    selected_indices = [
        index
        for index, match in enumerate(matches)
        if match.slot.is_content
        and article_root in match.path
        and not (
            index > body_indices[-1]
            and _is_in_repeated_record(match, article_root, body)
        )
    ]
    intro_indices = _opening(
        matches[: selected_indices[0]], matches[selected_indices[0]]
    )
    return [
        matches[index].block.text
        for index in _with_captions(matches, [*intro_indices, *selected_indices])
    ]


def _is_optional(group: SiblingGroup) -> bool:
    return group.optional or len(group.terms) > 1


def _has_headline(group: SiblingGroup) -> bool:
    return any(node.tag == "h1" for node in group.terms.values())


def _follows_headline(group: SiblingGroup, parent: TemplateNode) -> bool:
    position = parent.groups.index(group)
    return position > 0 and _has_headline(parent.groups[position - 1])


def _is_container(node: TemplateNode) -> bool:
    """Return whether a node is a layout container. A text-only ``div`` counts as a paragraph."""
    labels = {label for group in node.groups for label in group.terms}
    return node.tag in _CONTAINER_TAGS and (node.tag != "div" or labels != {TEXT})


def _wraps_article(node: TemplateNode, root: TemplateNode) -> bool:
    """Return whether apparent boilerplate (e.g. ``sidebar-left`` or a form) wraps the article."""
    has_most_text = 2 * (node.chars - node.link_chars) > root.chars - root.link_chars
    return (
        (has_most_text or node.tag in _LANDMARK_TAGS)
        and _contains_tag(node, "h1")
        and _contains_tag(node, "p")
    )


def _contains_tag(node: TemplateNode, tag: str) -> bool:
    children = (child for group in node.groups for child in group.terms.values())
    return node.tag == tag or any(_contains_tag(child, tag) for child in children)


def _match(
    element: Element, context: TemplateContext, path: tuple, container: tuple
) -> Iterator[_BlockMatch]:
    path += ((element, context),)
    container = path[-1] if context.is_box else container
    for child in element.children:
        if isinstance(child, TextBlock):
            yield _BlockMatch(child, context.children[TEXT], path, container)
        else:
            yield from _match(child, context.children[child.label], path, container)


def _find_article_body(
    content_matches: list[_BlockMatch], template: TemplateContext
) -> tuple[Element, TemplateContext] | None:
    """Return the top-scoring container, skipping site-wide ones off the path to the site's best."""
    lengths: Counter = Counter()
    for match in content_matches:
        context = match.box[1]
        if not context.on_every_page or context in template.richest.lineage:
            lengths[match.box] += len(match.block.text)
    return max(
        lengths,
        key=lambda container: (container[1].prose, lengths[container]),
        default=None,
    )


def _find_article_root(
    path: tuple, body: tuple[Element, TemplateContext]
) -> tuple[Element, TemplateContext]:
    """Return the element containing the whole article, of which the body may be one section."""
    path_to_root = path[: path.index(body) + 1][::-1]
    for element, context in path_to_root:
        if element.tag == "article":
            return element, context
    for element, context in path_to_root:
        has_siblings = context.repeated and (
            "." in element.label or context.follows_headline
        )
        is_section = element.tag == "section" or has_siblings
        if not is_section or _contains_tag(context.term, "h1"):
            return element, context
    return path_to_root[-1]


def _is_in_repeated_record(
    match: _BlockMatch, article_root: tuple, body: tuple[Element, TemplateContext]
) -> bool:
    """Return whether a block is in a repeated container unlike the body's, such as a comment."""
    subpath = match.path[match.path.index(article_root) + 1 :]
    return any(
        element.tag == "article"
        or element.tag == "div"
        and context.is_box
        and context.repeated
        for element, context in subpath
        if context not in body[1].lineage
    )


def _opening(preceding: list[_BlockMatch], first_match: _BlockMatch) -> list[int]:
    """Return the indices of the headline and lead paragraphs that precede the article root."""
    headline_indices = [
        index for index, match in enumerate(preceding) if match.slot.is_headline
    ]
    if first_match.slot.is_headline or not headline_indices:
        return []
    headline_index, *rest = range(headline_indices[-1], len(preceding))
    slot = preceding[headline_index].slot
    is_site_title = (
        slot.in_furniture and not slot.in_landmark and slot.term.text is not None
    )
    if slot.term.is_constant or is_site_title:
        return []
    lead_indices = (
        i
        for i in rest
        if preceding[i].slot.is_content and preceding[i].box in first_match.path
    )
    return [headline_index, *lead_indices]


def _with_captions(
    matches: list[_BlockMatch], selected_indices: list[int]
) -> list[int]:
    """Add the indices of captions that directly precede a selected block in their container."""
    indices = selected_indices[:1]
    for previous, index in pairwise(selected_indices):
        start = index
        while start - 1 > previous and _is_caption_for(
            matches[start - 1], matches[index]
        ):
            start -= 1
        indices.extend(range(start, index + 1))
    return indices


def _is_caption_for(caption: _BlockMatch, match: _BlockMatch) -> bool:
    return caption.slot.is_caption and caption.box in match.path
