"""Parse possibly malformed HTML into text blocks with their root-to-leaf tag paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags grouped by their role in text extraction. All others are treated as inline and omitted from tag paths.
PROSE_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table tbody "
    "tfoot thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
LAYOUT_TAGS = frozenset("article center div fieldset main section td th".split())
NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Words in an id, class or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe "
    "widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NON_CONTENT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in NON_CONTENT_TAGS
}
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS


@dataclass(eq=False)
class TagPath:
    """A tree node representing all elements of a page that share the same path of tags and classes."""

    parent: "TagPath | None"
    tag: str
    furniture: bool
    children: dict = field(default_factory=dict)


@dataclass(frozen=True)
class TextBlock:
    """Text between block tags, with whitespace collapsed. ``linked`` is the total length of its anchor text."""

    path: TagPath
    text: str
    linked: int


class Page:
    """A parsed HTML page, with ``blocks`` in document order and ``paths`` ordered parents before children."""

    def __init__(self, source: str):
        self.paths = [TagPath(None, "body", False)]
        self.blocks = []
        self._open = self.paths[0]
        self._open_tags = Counter()
        self._pending = []
        self._linked = 0
        self._in_link = False
        pos = 0
        while match := _MARKUP_PATTERN.search(source, pos):
            self._add_text(source[pos : match.start()])
            pos, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS or tag == "hr":
                self._end_block()
                if closing:
                    self._close(tag)
                elif tag != "hr":
                    self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not closing
            elif tag == "br":
                self._add_text(" ")
            elif (
                tag in NON_CONTENT_TAGS and not closing and not attributes.endswith("/")
            ):
                pos = _NON_CONTENT_END_PATTERNS[tag].search(source, pos).end()
        self._add_text(source[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._pending.append(
                html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._linked += len(self._pending[-1]) * self._in_link

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    TextBlock(self._open, text, min(self._linked, len(text)))
                )
                self._in_link = False
            self._pending, self._linked = [], 0

    def _leave(self) -> str:
        closed_tag, self._open = self._open.tag, self._open.parent
        self._open_tags[closed_tag] -= 1
        return closed_tag

    def _close(self, tag: str) -> None:
        while self._open_tags[tag] and self._leave() != tag:
            pass

    def _start(self, tag: str, attributes: str) -> None:
        while (
            self._open.tag == "p"
            or self._open.tag in IMPLIED_END_TAGS.get(tag, "").split()
        ):
            self._leave()
        classes, has_boilerplate_attrs = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        is_boilerplate = tag != "main" and (
            has_boilerplate_attrs or tag in BOILERPLATE_TAGS
        )
        child_key = (tag, "" if tag in PROSE_TAGS else classes, is_boilerplate)
        if child_key not in self._open.children:
            self._open.children[child_key] = TagPath(self._open, tag, is_boilerplate)
            self.paths.append(self._open.children[child_key])
        self._open = self._open.children[child_key]
        self._open_tags[tag] += 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's classes and whether its attributes mark it as hidden or boilerplate."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = re.findall(
        r"[A-Z]?[a-z]+|[A-Z]+",
        " ".join(values.get(name, "") for name in ("id", "class", "role")),
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return values.get("class", ""), is_hidden or not BOILERPLATE_NAMES.isdisjoint(
        map(str.lower, names)
    )
