"""Parse a web page into an outline of block-level elements and their text. Tolerates malformed HTML."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Element roles inferred from the markup: page chrome (boilerplate), unclassified, or main content.
CHROME, PLAIN, MAIN = range(3)

# Matches a comment, a declaration, an element whose content is not rendered as text, or a tag.
_TOKEN_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
           | (script|style|title|textarea|iframe|noscript|noframes)(?=[\s>])(?![^>]*/>) .*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|without|no|is|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by how they affect text flow.
_TRANSPARENT_TAGS = frozenset(
    """a abbr acronym b base bdi bdo big body cite code data del dfn em font head html i img ins kbd link mark meta
    nobr picture q ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_IGNORED_TAGS = frozenset("base body head html img link meta source wbr".split())
_SEPARATOR_TAGS = frozenset("area br col embed hr input param track".split())
_TEXT_BLOCK_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre tr".split())
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe""".split()
)


@dataclass(slots=True)
class Node:
    """The elements of a page that share a DOM path. The same path has the same id across a host.

    Nodes whose paths differ only in sibling position, such as the sections of an article, share a ``kind``.
    """

    id: int
    parent: int | None
    role: int
    tag: str = ""
    kind: int = 0
    child_labels: list[str] = field(default_factory=list)
    link_chars_by_text: dict[str, int] = field(default_factory=dict)


class PageOutline:
    """A parsed page: ``nodes`` with parents before children, and ``blocks`` of (node index, text) in page order."""

    def __init__(self, host: str, html: str):
        self.nodes = [Node(hash_text(host), None, PLAIN)]
        self.blocks: list[tuple[int, str]] = []
        self._indexes: dict[tuple[int, str], int] = {}
        self._open: list[tuple[str, int, dict]] = [("", 0, {})]
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = 0
        self._content_found = False

        parts = _TOKEN_PATTERN.split(html)
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._text(text)
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(parts[-1])
        self._end_block()

    def _text(self, text: str) -> None:
        self._pieces.append(text := unescape(text))
        if self._link_depth:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                index = self._open[-1][1]
                self.blocks.append((index, text))
                self.nodes[index].link_chars_by_text[text] = min(
                    self._link_chars, len(text)
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _SEPARATOR_TAGS:
            self._pieces.append(" ")
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag not in _IGNORED_TAGS:
            in_content = self._open_tags.get("article") or self._open_tags.get("main")
            label, role = _classify_element(tag, attributes, bool(in_content))
            if (role == CHROME or tag not in _TRANSPARENT_TAGS) and not (
                tag == "svg" and attributes.endswith("/")
            ):
                self._end_block()
                while self._open[-1][0] in _IMPLIED_END_TAGS.get(
                    tag, () if tag in _TRANSPARENT_TAGS else ("p",)
                ):
                    self._close()
                self._enter(tag, label, role)

    def _enter(self, tag: str, label: str, role: int) -> None:
        _, parent_index, sibling_counts = self._open[-1]
        parent, segment = self.nodes[parent_index], label
        parent.child_labels.append(label)
        # Sibling text blocks with the same label share a node; other elements are distinguished by position.
        if tag not in _TEXT_BLOCK_TAGS:
            sibling_counts[label] = sibling_counts.get(label, 0) + 1
            segment = f"{label} {sibling_counts[label]}"
        index = self._indexes.setdefault((parent_index, segment), len(self.nodes))
        if index == len(self.nodes):
            self.nodes.append(
                Node(
                    hash_text(segment, parent.id),
                    parent_index,
                    role,
                    tag,
                    hash_text(label, parent.kind),
                )
            )
        self._open.append((tag, index, {}))
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        if not self._content_found and (
            tag == "main" or tag == "h1" and self._open_tags.get("article")
        ):
            self._clear_wrappers()

    def _clear_wrappers(self) -> None:
        """Reset the roles of the elements enclosing the main content, even if their names suggest boilerplate."""
        self._content_found = True
        for tag, index, _ in self._open:
            self.nodes[index].role = MAIN if tag in ("article", "main") else PLAIN
            if self.nodes[index].role == MAIN:
                break

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags.get(tag):
            self._end_block()
            while self._close() != tag:
                pass
        elif tag not in _TRANSPARENT_TAGS:
            self._pieces.append(" ")

    def _close(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag


def hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _classify_element(tag: str, attributes: str, in_content: bool) -> tuple[str, int]:
    """Return an element's label (its tag plus the words in its class, id and role attributes) and its role."""
    words, is_hidden = [], False
    if attributes:
        values = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = _STATE_CLASS_PATTERN.sub(
            "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
        )
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]
        is_hidden = "hidden" in values or bool(
            _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
    is_page_header = not in_content and (tag == "header" or "header" in words)
    if (
        is_hidden
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return " ".join([tag, *words, "-"]), CHROME
    return " ".join([tag, *words]), MAIN if tag in ("article", "main") else PLAIN
