"""A lenient HTML parser that produces a tree of block elements and the text blocks inside them."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from convolytics.llm.naming import BoilerplateHint, hint_of

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|textarea|noscript|iframe|title)(?=[\s>])(?![^<>]*/>).*?(?:</\1[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s="'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A decimal character reference. Truncating to eight significant digits is safe, since longer values
# are outside the Unicode range anyway.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Standard HTML tag names, grouped by their effect on page structure.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}


@dataclass(slots=True, eq=False)
class Element:
    """A block element. The fields after ``hint`` are populated during scoring.

    Totals include the text of all descendants. ``weight`` is the score multiplier from the element's
    own hint, and ``standing`` is the combined multiplier from its own and its ancestors' hints.
    """

    tag: str
    parent: "Element | None"
    first_block: int = 0
    hint: BoilerplateHint = BoilerplateHint.NONE
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    prose: float = 0.0
    weight: float = 1.0
    standing: float = 1.0
    points: float = 0.0


class Block(NamedTuple):
    """A run of text between block boundaries, with the number of its characters inside links."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    muted: bool
    block_depth: int


def _inspect_element(tag: str, attributes: str) -> tuple[BoilerplateHint, bool, bool]:
    """Return an element's boilerplate hint, whether it is hidden, and whether it has an ``href``."""
    if not attributes:
        return hint_of(tag, "", ""), False, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    role, classes, element_id = (
        attrs.get(name, "") for name in ("role", "class", "id")
    )
    hint = hint_of(tag, role, f"{classes} {element_id}")
    if tag in HEADING_TAGS or tag == "pre":
        hint = BoilerplateHint.NONE
    elif tag == "section" and hint == BoilerplateHint.FURNITURE:
        # A section's id is often just its title, so it is only weak evidence of boilerplate.
        hint = max(hint_of(tag, role, classes), BoilerplateHint.DOUBTFUL)
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return (
        hint,
        hidden or bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
        "href" in attrs,
    )


def parse_page(page: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into block elements (parents first) and visible text blocks in document order."""
    elements, blocks = [Element("body", None)], []
    stack = [_OpenElement("", elements[0], False, False, 0)]
    depths_by_tag = defaultdict(list)
    parts = []
    link_parts = []
    position = 0
    after_break = False

    def flush_block() -> None:
        if text := " ".join("".join(parts).split()):
            link_chars = min(len(" ".join("".join(link_parts).split())), len(text))
            blocks.append(Block(stack[-1].element, text, link_chars))
        parts.clear()
        link_parts.clear()

    def close_elements_from(depth: int) -> None:
        if stack[-1].block_depth >= depth:
            flush_block()
        for entry in stack[depth:]:
            del depths_by_tag[entry.tag][-1:]
        del stack[depth:]

    for token in _TOKEN.finditer(page + "<!>"):
        text, position = page[position : token.start()], token.end()
        if text and not stack[-1].muted:
            parts.append(html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)))
            link_parts.extend(parts[-1:] * stack[-1].in_link)
            after_break = after_break and text.isspace()
        _, is_end_tag, tag, attributes = token.groups("")
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            if after_break:
                flush_block()
            after_break = True
        elif is_end_tag and depths_by_tag[tag]:
            depth = depths_by_tag[tag][-1]
            if (
                tag in _BLOCK_TAGS
                or tag == "a"
                or stack[depth].muted
                or depth > stack[-1].block_depth
            ):
                close_elements_from(depth)
            else:
                # A misnested inline end tag does not close the blocks opened after its start tag.
                depths_by_tag[tag].pop()
                stack[depth] = stack[depth]._replace(tag="")
        elif tag and not is_end_tag:
            while tag in _CLOSED_BY.get(stack[-1].element.tag, ()):
                close_elements_from(stack[-1].block_depth)
            if tag in _BLOCK_TAGS:
                flush_block()
            is_self_closing = (
                attributes.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS
            )
            if tag in _VOID_TAGS or is_self_closing:
                continue
            _, element, in_link, skip_text, block_depth = stack[-1]
            hint, hidden, has_href = _inspect_element(tag, attributes)
            if tag in _BLOCK_TAGS:
                element = Element(tag, element, len(blocks), hint)
                block_depth = len(stack)
                elements.append(element)
            skip_text = skip_text or hidden or tag in _NON_TEXT_TAGS
            depths_by_tag[tag].append(len(stack))
            stack.append(
                _OpenElement(tag, element, in_link or has_href, skip_text, block_depth)
            )
    flush_block()
    return elements, blocks
