"""Parse an HTML page into leaf blocks: the runs of text between block-level tags.

An inline element is merged into the surrounding run unless its names suggest boilerplate. In that
case it becomes a separate block, so the model can drop it, and records how it joins its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

from orderloom.llm.page_parts import ARTICLE, Hints, infer_hints

# In a labelled page, the nearest ancestor with this attribute says whether a block is main text.
LABEL_ATTRIBUTE = "data-main-text"

# Element categories from the HTML standard.
_BLOCK_LEVEL_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html label legend "
    "li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# A misnested formatting end tag never closes a block-level element.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_MAX_CACHED_NAME_CHARS = 256
_TRUNCATED_MARKUP_PATTERN = re.compile("<[a-zA-Z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element that contains blocks.

    ``marks`` holds the tag and page-part features of the element and its ancestors; only a few
    dozen distinct marks exist. ``names`` holds the element's own name features. ``furniture`` is
    the nearest element, itself or an ancestor, that looks like boilerplate.
    """

    tag: str
    parent: Element | None = None
    marks: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    furniture: Element | None = None
    is_inline: bool = False
    is_shown: bool = True
    label: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A leaf block of visible text.

    ``continues`` means it belongs to the same text run as the previous block. ``is_glued`` means
    that, in addition, no whitespace separates the two.
    """

    text: str
    link_chars: int
    element: Element
    continues: bool
    is_glued: bool


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed.

    Tolerates unclosed, unmatched and truncated tags, and any nesting depth.
    """
    parser = _BlockParser()
    parser.feed(html)
    if not _TRUNCATED_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


def join_block_text(blocks: Iterable[Block], mask: Iterable[bool]) -> str:
    """Join the selected blocks' text, with one space wherever the page has a space or a break."""
    fragments, is_contiguous = [], False
    for block, is_selected in zip(blocks, mask):
        is_contiguous &= block.is_glued
        if is_selected:
            fragments += (
                [block.text] if is_contiguous or not fragments else [" ", block.text]
            )
            is_contiguous = True
    return "".join(fragments)


def _hints_and_names(tag: str, names: str) -> tuple[Hints, frozenset[str]]:
    hints = infer_hints(tag, f"{tag} {names}" if "-" in tag else names)
    return hints, frozenset(f"name:{word}" for word in hints.words)


_cached_hints_and_names = lru_cache(maxsize=2**14)(_hints_and_names)


@lru_cache(maxsize=2**14)
def _merge_marks(
    inherited: frozenset[str], tag: str, part: str | None, doubt: bool
) -> frozenset[str]:
    own_marks = [f"in:{tag}", *(["may_be:furniture"] * doubt)]
    if part:
        inherited = frozenset(
            mark for mark in inherited if not mark.startswith("nearest:")
        )
        own_marks += [
            f"part:{part}",
            f"nearest:{part}",
            *(["nearest:furniture"] * (part != ARTICLE)),
        ]
    return inherited.union(own_marks)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._element = Element("")
        # Open tags paired with their enclosing element. Plain inline tags don't create an Element.
        self._stack: list[tuple[str, Element]] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._continues = self._is_glued = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._in_link |= tag == "a"
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if not self._open[tag]:
            if tag == "p":
                self.end_block()
            return
        while (
            tag not in _FORMATTING_TAGS or self._stack[-1][0] not in _BLOCK_LEVEL_TAGS
        ):
            if self._leave() == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._element.is_shown:
            self._parts.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; the base implementation may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self, is_inline: bool = False) -> None:
        if raw := "".join(self._parts):
            if text := " ".join(raw.split()):
                join_flags = self._continues, self._is_glued and not raw[0].isspace()
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(text, link_chars, self._element, *join_flags))
                self._continues = True
            self._parts, self._link_chars, self._is_glued = [], 0, not raw[-1].isspace()
        if not is_inline:
            self._continues = self._is_glued = False

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        is_inline = tag not in _BLOCK_LEVEL_TAGS
        label = attributes.get(LABEL_ATTRIBUTE)
        is_visible = not (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        # Ignore names on <html> and <body>: they describe the whole page, not a part of it.
        name_attrs = (
            () if tag in ("html", "body") else ("class", "id", "role", "itemprop")
        )
        raw_names = " ".join(filter(None, map(attributes.get, name_attrs)))
        is_cacheable = len(tag) + len(raw_names) <= _MAX_CACHED_NAME_CHARS
        hints, names = (_cached_hints_and_names if is_cacheable else _hints_and_names)(
            tag, raw_names
        )
        is_boilerplate = hints.part not in (None, ARTICLE)
        is_plain_inline = is_inline and is_visible and not is_boilerplate
        if is_visible and self._element.is_shown and not is_plain_inline:
            self.end_block(is_inline)
            while not is_inline and self._element.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._leave()
        if tag == "body" and self._open["head"]:
            self.handle_endtag("head")
        parent = self._element
        self._stack.append((tag, parent))
        self._open[tag] += 1
        if not is_plain_inline:
            kind = "inline" if is_inline else tag
            marks = _merge_marks(parent.marks, kind, hints.part, hints.may_be_furniture)
            element = Element(
                tag,
                parent,
                marks,
                names,
                None,
                is_inline,
                is_visible and parent.is_shown,
            )
            element.furniture = element if is_boilerplate else parent.furniture
            element.label = parent.label if label is None else label == "yes"
            self._element = element

    def _leave(self) -> str:
        tag, parent = self._stack.pop()
        if parent is not self._element and self._element.is_shown:
            self.end_block(self._element.is_inline)
        self._element = parent
        self._open[tag] -= 1
        if tag in ("li", "p", "td"):
            self._in_link = False
        return tag
