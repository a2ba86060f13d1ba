"""Parse arbitrary HTML into an element tree, using browser rules for implied tags and visibility."""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements nested deeper than this limit become siblings. No text is lost.
MAX_DEPTH = 128


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard and its default stylesheet.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
PREFORMATTED = _tag_set("listing pre textarea xmp")
SPACED_BLOCKS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCKS = SPACED_BLOCKS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_NON_RENDERED = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
# These tags need no element: all head content is hidden anyway, and the rest belongs to the body.
_STRUCTURAL_TAGS = _tag_set("body colgroup head html")

# Scope boundaries: an explicit or implied end tag cannot close elements outside of these.
_SCOPE = CELLS | _tag_set("button caption object table template")
_TABLE_SCOPE = _tag_set("table template")

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _SCOPE | BLOCKS),
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "option": (_tag_set("option"), _SCOPE | _tag_set("select")),
    "optgroup": (_tag_set("optgroup option"), _SCOPE | _tag_set("select")),
    "tr": (CELLS | _tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _SCOPE | _tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _SCOPE | _tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | _tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | _tag_set("caption"), (_TABLE_PARTS, _TABLE_SCOPE)),
}
_NO_TEXT_TAGS = ROW_GROUPS | _tag_set("table tr")
_LINE_BREAKING_TAGS = BLOCKS | _TABLE_PARTS | _tag_set("option")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
       (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I | re.A) for tag in _RAW_TEXT
}
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its computed style.

    If ``displayed`` is false, all descendants are hidden too. Descendants also inherit ``visible``
    and ``preformatted``, but can override them.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    block: bool = False
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False
    children: list[Element | str] = field(default_factory=list)

    @property
    def folded(self) -> bool:
        return self.tag in ("details", "dialog") and "open" not in self.attributes


def build_tree(html: str) -> Element:
    """Parse a page and return its body with only the visible content. Accepts malformed HTML."""
    builder, position = _TreeBuilder(), 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(html, position):
        builder.text(_decode_char_refs(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _STRUCTURAL_TAGS:
            continue
        if markup["end"]:
            builder.end(tag)
            continue
        builder.start(tag, markup["attributes"])
        if tag in PREFORMATTED and html.startswith("\n", position):
            position += 1
        if tag in _RAW_TEXT:
            content = html[
                position : _RAW_TEXT_ENDS[tag].search(html, position).start()
            ]
            builder.text(_decode_char_refs(content) if tag == "textarea" else content)
            position += len(content)
    builder.text(_decode_char_refs(html[position:]))
    return builder.body


class _TreeBuilder:
    def __init__(self) -> None:
        self.body = Element("body")
        self._open = [self.body]

    def text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.displayed and parent.visible and not parent.folded:
            parent.children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _IMPLIED_END_TAGS:
            while index := self._find(*_IMPLIED_END_TAGS[tag]):
                del self._open[index:]
        if tag in BLOCKS and (index := self._find(("p",), _SCOPE)):
            del self._open[index:]
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._open.pop()
        if tag == "table" and self._open[-1].tag in _NO_TEXT_TAGS:
            self.end("table")
        if tag in _TABLE_PARTS:
            if not self._find(("table",), _TABLE_SCOPE):
                return
            while self._open[-1].tag not in _NO_TEXT_TAGS:
                self._open.pop()
            if tag in CELLS and self._open[-1].tag != "tr":
                self.start("tr")

        element = _create_styled_element(
            tag, _parse_attributes(attributes), self._open[-1]
        )
        if tag not in _TABLE_PARTS:
            del self._open[MAX_DEPTH:]
        if element.displayed:
            self._open[-1].children.append(element)
        is_self_closing = attributes.endswith("/") and (
            tag in ("math", "svg") or self._find(("math", "svg"), _SCOPE)
        )
        if tag not in _VOID and not is_self_closing:
            self._open.append(element)

    def end(self, tag: str) -> None:
        is_table_tag = tag == "table" or tag in _TABLE_PARTS
        scope = () if tag == "template" else _TABLE_SCOPE if is_table_tag else _SCOPE
        index = self._find(HEADINGS if tag in HEADINGS else (tag,), scope)
        if not index:
            if tag in ("br", "p") and self._open[-1].displayed:
                self._open[-1].children.append(Element(tag, block=tag == "p"))
        elif tag in BLOCKS or tag in _SCOPE or tag in _NON_RENDERED or is_table_tag:
            del self._open[index:]
        else:
            # Close a misnested inline element but leave the block elements inside it open.
            self._open[index:] = [
                node for node in self._open[index:] if node.tag in BLOCKS
            ]

    def _find(self, tags: Container[str], scope: Container[str]) -> int:
        """Return the stack index of the innermost open element in scope matching ``tags``, or 0."""
        for index in range(len(self._open) - 1, 0, -1):
            if self._open[index].tag in tags:
                return index
            if self._open[index].tag in scope:
                break
        return 0


def _create_styled_element(
    tag: str, attributes: dict[str, str], parent: Element
) -> Element:
    """Create an element, applying the default stylesheet, ``hidden`` and its inline ``style``."""
    style = _parse_style(attributes["style"]) if "style" in attributes else {}
    display = style.get("display", "none" if "hidden" in attributes else None)
    is_expanded = not parent.folded or (parent.tag, tag) == ("details", "summary")
    element = Element(
        tag,
        attributes,
        block=(
            not display.startswith(("inline", "contents"))
            if display
            else tag in _LINE_BREAKING_TAGS
        ),
        displayed=parent.displayed
        and is_expanded
        and display != "none"
        and tag not in _NON_RENDERED,
        visible=parent.visible,
        preformatted=parent.preformatted or tag in PREFORMATTED,
    )
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        element.visible = style["visibility"] == "visible"
    if "white-space" in style:
        element.preformatted = style["white-space"].startswith(("pre", "break-spaces"))
    return element


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    matches = _ATTRIBUTE.findall(source) if source else ()
    return {name.lower(): "".join(value) for name, *value in reversed(matches)}


def _parse_style(source: str) -> dict[str, str]:
    declarations = (part.partition(":") for part in source.lower().split(";"))
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating overlong numbers that ``int`` would reject."""
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
