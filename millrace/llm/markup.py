"""Parse an HTML page into blocks of text, each linked to its containing element.

Like a browser, the parser tolerates unclosed, doubly closed and truncated tags. It runs in time
linear in the page size, regardless of nesting depth.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text. All others are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not treated as visible text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Keep generated ids such as 1ad2xk as one token to avoid spurious word matches. Sizes such as 300x250 are excluded.
_GENERATED_ID_PATTERN = r"(?<![^\W_])(?=[^\W_]*?\d(?!x\d)[a-zA-Z])[^\W_]+"
_NAME_PART = re.compile(
    rf"{_GENERATED_ID_PATTERN}|[A-Z]?[a-z]+|[A-Z]+(?![a-z])", re.ASCII
)
# The suffix in a name such as page-with-sidebar describes what the element contains, not what it is.
_FEATURE_MODIFIER = re.compile(r"(?<![a-zA-Z])(?:has|no|with|without)[-_A-Z]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings. Truncating is safe because eight digits are already out of range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` contains the lower-case tokens of each of its classes, its id and its role.

    ``holds`` contains the tags of all block-level descendants.
    """

    tag: str
    names: tuple[tuple[str, ...], ...] = ()
    parent: "Element | None" = None
    is_block: bool = True
    unseen: bool = False
    in_link: bool = False
    has_class: bool = False
    holds: set[str] = field(default_factory=set)


class Run(NamedTuple):
    """The text between two tags, with character references decoded, plus its element and block number."""

    text: str
    element: Element
    block: int


def _make_element(tag: str, attributes: str, parent: Element) -> Element:
    names = ()
    is_hidden = parent.unseen or tag in _HIDDEN_TAGS
    in_link = parent.in_link
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if attrs:
        # Ignore heading ids, which are anchors generated from the heading text.
        name_attrs = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        name_text = _FEATURE_MODIFIER.sub(
            "", " ".join(attrs.get(name, "") for name in name_attrs)
        )
        names = tuple(
            tuple(part.lower() for part in _NAME_PART.findall(name))
            for name in name_text.split()
        )
        is_hidden = (
            is_hidden
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )
        in_link = in_link or tag == "a" and "href" in attrs
    return Element(
        tag, names, parent, tag in _BLOCK_TAGS, is_hidden, in_link, "class" in attrs
    )


class Page:
    """A parsed page: its ``elements`` (parents before children) and visible text ``runs`` in document order."""

    def __init__(self, source: str):
        self.elements = [Element("")]
        self.runs: list[Run] = []
        self._current = self.elements[0]
        self._open_blocks = [""]
        self._open_tags: Counter[str] = Counter()
        self._block = 0

        parts = _MARKUP.split(source)
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            self._text(text)
            if tag:
                self._tag(tag.lower(), bool(closing_slash), attributes)
        self._text(parts[-1])
        for element in reversed(self.elements[1:]):
            element.parent.holds |= (
                element.holds | {element.tag} if element.is_block else element.holds
            )

    def _text(self, text: str) -> None:
        if text and not self._current.unseen:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            self.runs.append(Run(text, self._current, self._block))

    def _tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        self._block += tag in _BLOCK_TAGS
        if is_end_tag:
            if self._open_tags[tag]:
                self._close(tag)
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            if tag in _BLOCK_TAGS:
                while self._open_blocks[-1] == "p" or self._open_blocks[
                    -1
                ] in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close(self._open_blocks[-1])
                self._open_blocks.append(tag)
            self._current = _make_element(tag, attributes, self._current)
            self._open_tags[tag] += 1
            self.elements.append(self._current)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.is_block:
                self._open_blocks.pop()
                self._block += 1
            if closed.tag == tag:
                return
