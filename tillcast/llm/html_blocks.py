"""Parse HTML into leaf blocks: the runs of text between block-level tags, each linked to its ancestor elements.

The parser is non-recursive and, like browsers, tolerates malformed markup such as unclosed paragraphs and unmatched
end tags.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose content is not rendered as text.
_RAW_TEXT_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|noframes|noembed|iframe|template"
)
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({_RAW_TEXT_TAGS_PATTERN})(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*+>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements that start a new block.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside audio blockquote button canvas caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup label legend li main menu nav object ol p pre section select summary "
    "svg table td th tr ul video".split()
)
# The subset of BLOCK_TAGS allowed inside a paragraph.
_PHRASING_TAGS = frozenset(
    {"audio", "button", "canvas", "label", "object", "select", "svg", "video"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords in class names, ids and role attributes that indicate an element's role.
ROLE_KEYWORDS = {
    "content": "article blog body content entry main post story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar topnav",
    "header": "hdr head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget widgets",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement adverts promo promoted sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "cmt comment commentlist comments discussion feedback replies reply respond responses thread",
    "sharing": "byline follow meta share sharing social tags",
}
_ROLE_BY_KEYWORD = {
    keyword: role
    for role, keywords in ROLE_KEYWORDS.items()
    for keyword in keywords.split()
}
# Annotators set this attribute to "yes" or "no" on elements of a training page. The innermost value takes precedence.
LABEL_ATTRIBUTE = "data-main-text"


@dataclass(eq=False)
class Element:
    """An HTML element that spans the blocks from index ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None" = None
    purposes: frozenset[str] = frozenset()
    is_named: bool = False
    label: bool | None = None
    first: int = 0
    end: int = 0


@dataclass
class TextBlock:
    """Text with character references decoded and whitespace collapsed, and its number of characters inside links."""

    text: str
    link_chars: int
    element: Element


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool, bool | None]:
    """Return an element's roles, whether it is named (by class, id, role or itemprop), and its label."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    roles = {
        _ROLE_BY_KEYWORD.get(word.lower()) for word in _NAME_WORD_PATTERN.findall(names)
    } - {None}
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        roles.add("hidden")
    # Other roles take precedence over "content": a "comment-body" is a comment and a "post-footer" is a footer.
    roles = roles - {"content"} or roles
    return (
        frozenset(roles),
        not names.isspace(),
        {"yes": True, "no": False}.get(values.get(LABEL_ATTRIBUTE)),
    )


class ParsedPage:
    """A page's ``title``, ``blocks`` and ``elements``, in document order. The first element is the root."""

    def __init__(self, source: str):
        self.title = ""
        self.blocks = []
        self.elements = [Element("body")]
        self._current = self.elements[0]
        self._n_open = Counter()
        self._link_holder = None
        self._pieces = []
        self._link_chars = 0
        position = 0
        for markup in _MARKUP_PATTERN.finditer(source := source.removeprefix("\ufeff")):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            raw_tag, raw_text, is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(_unescape(raw_text).split())
        self._add_text(source[position:])
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(_unescape(text))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._link_holder else 0
            )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(text, min(self._link_chars, len(text)), self._current)
            )
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        self._end_block()
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.blocks)
        self._n_open[closed.tag] -= 1
        if closed is self._link_holder:
            self._link_holder = None
        return closed.tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            self._add_text(" " if tag in ("br", "hr") else "")
            return
        skip_attributes = not attributes or (
            tag == "a" and attributes.count("=") == 1 and "href" in attributes
        )
        roles, is_named, label = (
            (frozenset(), False, None)
            if skip_attributes
            else _parse_attributes(attributes)
        )
        if tag in BLOCK_TAGS and tag not in _PHRASING_TAGS:
            self._end("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if tag in BLOCK_TAGS or (
            roles & {"advert", "hidden"} and not attributes.endswith("/")
        ):
            self._end_block()
            label = self._current.label if label is None else label
            self._current = Element(
                tag, self._current, roles, is_named, label, len(self.blocks)
            )
            self.elements.append(self._current)
            self._n_open[tag] += 1
        if tag == "a":
            self._link_holder = self._current

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        if self._n_open[tag] > 0:
            while self._close() != tag:
                pass
        elif tag in BLOCK_TAGS or tag == "br":
            self._end_block()


def _unescape(text: str) -> str:
    """Decode character references. Numeric ones too long for Python to parse are invalid anyway and become U+FFFD."""
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(re.sub("&#[0-9]{100,};?", "\ufffd", text))
