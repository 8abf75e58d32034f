"""Parse an HTML page into a tree of block elements and text nodes.

Inline markup is flattened into the surrounding text. Scripts, styles, comments and controls are dropped.
As in a browser, missing end tags are inferred and unmatched ones are ignored, so any string parses.
"""

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

TEXT_TAG = "#text"

# Tags grouped by parsing behaviour, based on the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr", "body"})
_INVISIBLE_TAGS = (
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "textarea",
    "iframe",
)
_EMBEDDED_TAGS = frozenset(
    {"button", "canvas", "object", "select", "svg", "video", "audio"}
)
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}
_TEXT_ONLY_TAGS = _HEADING_TAGS | {"p"}
# Tags nested deeper than this still split the text into blocks, but do not create elements.
_MAX_DEPTH = 100

# Unterminated markup matches to the end of the page, which avoids rescanning the same input.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        ({"|".join(_INVISIBLE_TAGS)})(?![\w-]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
        | (/?[a-z][^\s/>]*+{_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"(/?)([^\s/]+)")
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Element:
    """A block element, or a text node if the tag is ``TEXT_TAG``.

    ``label`` is the tag followed by the words in its class, id and role attributes, with digits removed.
    """

    tag: str
    label: str
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_page(page: str | None) -> Element:
    """Parse a page and return its body element, with HTML entities decoded and whitespace collapsed."""
    stack = [Element("body", "body")]
    text_buffer: list[str] = []
    link_chars, in_link, embedded_tag = 0, False, None

    def flush_text() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            stack[-1].children.append(
                Element(
                    TEXT_TAG, TEXT_TAG, text=text, link_chars=min(link_chars, len(text))
                )
            )
        text_buffer.clear()
        link_chars = 0

    tokens = _MARKUP_PATTERN.split(page or "")
    for text, markup in zip(tokens[::3], [*tokens[2::3], None], strict=True):
        if text and not embedded_tag:
            text_buffer.append(_decode_entities(text) if "&" in text else text)
            link_chars += len(text.strip()) if in_link else 0
        if not markup:
            continue
        is_end_tag, tag, label = _parse_tag(markup)
        if tag == "a":
            in_link = not is_end_tag and "href" in markup.lower()
        elif tag in _EMBEDDED_TAGS and embedded_tag in (None, tag):
            embedded_tag = None if is_end_tag or markup.endswith("/") else tag
        elif tag in _BREAK_TAGS:
            flush_text()
        elif tag in _BLOCK_TAGS:
            flush_text()
            if is_end_tag:
                in_link, embedded_tag = False, None
                _close_element(stack, tag)
            else:
                _open_element(stack, Element(tag, label))
    flush_text()
    return stack[0]


def _open_element(stack: list[Element], element: Element) -> None:
    while stack[-1].tag in _TEXT_ONLY_TAGS or stack[-1].tag in _IMPLIED_END_TAGS.get(
        element.tag, ()
    ):
        stack.pop()
    if len(stack) < _MAX_DEPTH:
        stack[-1].children.append(element)
        stack.append(element)


def _close_element(stack: list[Element], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return


def _decode_entities(text: str) -> str:
    # Python refuses to parse integers with thousands of digits, and no valid code point needs even nine.
    return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


@lru_cache(maxsize=4096)
def _parse_tag(markup: str) -> tuple[bool, str, str]:
    """Parse the markup between ``<`` and ``>`` into ``(is_end_tag, tag, label)``."""
    name_match = _TAG_NAME_PATTERN.match(markup)
    tag, words = name_match[2].lower(), []
    for attribute, value in (
        _ATTRIBUTE_PATTERN.findall(markup[name_match.end() :].lower())
        if tag in _BLOCK_TAGS
        else ()
    ):
        # Heading and paragraph ids are anchors generated from their text, so they are not part of the template.
        if attribute in ("class", "role") or (
            attribute == "id" and tag not in _TEXT_ONLY_TAGS
        ):
            words += re.findall(r"[a-z]+(?:[-_]+[a-z]+)*", value)
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            words.append("hidden")
    return bool(name_match[1]), tag, " ".join([tag, *sorted(set(words))])
