"""Parse malformed HTML into a tree of block elements and text blocks, stripping inline markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre search section summary
    table td th tr ul""".split()
)

# Elements whose content is always excluded from the extracted text.
_SKIPPED_TAGS = (
    "audio|button|canvas|iframe|noscript|object|script|select|style|svg|template|textarea|title"
    "|video"
)

# Inline elements whose content is skipped when they are hidden or marked as adverts.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sup".split())

# Tags and class, id or role keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog discussion footer header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup related replies reply search share sidebar
    signup social subscribe topbar widget""".split()
)

# Names with these prefixes (e.g. "has-sidebar") describe an element's content, not its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")

# Start tag -> (open tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Elements beyond this depth are flattened, but still split text blocks.
_MAX_DEPTH = 64

_TOKEN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (?P<opaque>{_SKIPPED_TAGS})(?=[\s>])(?![^>]*/>) .*? (?:</(?P=opaque)\s*>|\Z)
        | (?P<end>/?) (?P<tag>[a-z][^\s/>]*)
          (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class TextBlock:
    """Text between block tags or double line breaks, unescaped and with whitespace collapsed."""

    text: str
    link_chars: int
    label: str = TEXT


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Elements from different pages can align only if their ``label`` matches."""

    tag: str
    label: str
    furniture: bool = False
    children: list[Element | TextBlock] = field(default_factory=list)


def parse_page(html: str | None) -> Element:
    """Parse HTML into a tree, dropping empty elements. Tolerates missing or unmatched end tags."""
    html = html or ""
    builder = _TreeBuilder()
    position = 0
    for token in _TOKEN.finditer(html):
        start, end = token.span()
        if start > position:
            builder.add_text(html[position:start])
        position = end
        is_end, tag, attributes = token.group("end", "tag", "attributes")
        if is_end:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element("body", "body")]
        self._fragments: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        # Stack of the inline element being skipped and any nested open elements with the same tag.
        self._skipped: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if not self._skipped:
            self._fragments.append(unescape(raw_text))
            self._after_break = self._after_break and self._fragments[-1].isspace()
            if self._in_link:
                self._link_chars += len(self._fragments[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag == "p" or self._open[-1].tag in HEADINGS:
                self._close_to(len(self._open) - 1)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
            if len(self._open) < _MAX_DEPTH:
                self._open.append(Element(tag, *_classify_element(tag, attributes)))
        elif (
            self._skipped[:1] == [tag]
            or not self._skipped
            and _is_hidden_or_advert(tag, attributes)
        ):
            self._skipped.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._fragments.append(" ")
            self._after_break = True

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_nearest(HEADINGS if tag in HEADINGS else (tag,), ())
        elif self._skipped[:1] == [tag]:
            self._skipped.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Element:
        self._end_block()
        self._close_to(1)
        return self._open[0]

    def _end_block(self) -> None:
        self._skipped.clear()
        if self._fragments:
            if text := " ".join("".join(self._fragments).split()):
                self._open[-1].children.append(TextBlock(text, self._link_chars))
            self._fragments, self._link_chars = [], 0

    def _close_nearest(self, tags, boundary_tags) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self._open[depth].tag) in tags:
                self._close_to(depth)
            if tag in tags or tag in boundary_tags:
                return

    def _close_to(self, depth: int) -> None:
        """Close all elements at ``depth`` or deeper, along with any unclosed link."""
        self._in_link = False
        while len(self._open) > depth:
            element = self._open.pop()
            if element.children:
                # Containers without class names can only be distinguished by their first child.
                if element.label in ("div", "td"):
                    element.label += f">{getattr(element.children[0], 'tag', TEXT)}"
                self._open[-1].children.append(element)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and boilerplate flag. The label omits classes containing digits."""
    attrs = _parse_attributes(attributes)
    name_parts = _extract_name_parts(attrs, with_id=tag not in HEADINGS)
    if tag in HEADINGS:
        name_parts.discard("header")
    is_flagged = _is_hidden(attrs) or bool(_BOILERPLATE_WORDS & name_parts)
    class_names = _QUALIFIER.sub("", attrs.get("class", "")).split()
    classes = [name for name in class_names if not re.search(r"\d", name)]
    return (
        ".".join([tag, *classes[:2]]) + "!" * is_flagged,
        is_flagged or tag in _BOILERPLATE_TAGS,
    )


@lru_cache(maxsize=4096)
def _is_hidden_or_advert(tag: str, attributes: str) -> bool:
    if tag not in _INLINE_TAGS:
        return False
    attrs = _parse_attributes(attributes)
    return _is_hidden(attrs) or bool(_ADVERT_WORDS & _extract_name_parts(attrs))


def _is_hidden(attrs: dict[str, str]) -> bool:
    style = attrs.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }


def _extract_name_parts(attrs: dict[str, str], with_id: bool = True) -> set[str]:
    names = " ".join(attrs.get(name, "") for name in ("class", "role", "id" * with_id))
    return {part.lower() for part in _NAME_PART.findall(_QUALIFIER.sub("", names))}
