"""Parse HTML, including malformed markup, into a flattened DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from tallyhouse.llm.html.hints import CueStrength, Hint, described, is_block
from tallyhouse.llm.html.markup import START, TEXT, VOID_TAGS, tokens

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes and the scope boundaries at which the search stops.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
} | dict.fromkeys([*HEADING_TAGS, "p"], ({"h1"}, ()))

_ANY_BLOCK = "*"
_CODE = int(Hint.CODE)
_ECHOED = int(Hint.ECHOED)
_UNCLOSED = int(Hint.UNCLOSED)
_LETTERS = re.compile("[a-z]+")


class Page:
    """A parsed page with its nodes in document order, so parents precede their children. Node 0 is the root.

    A node is a block element, an inline element with a boilerplate cue, or a text run. Runs with the same id in
    ``blocks`` form one line of output, and ``marked`` holds the nodes that have a ``data-main`` attribute.
    ``tags`` holds an integer id for each node's tag name.
    """

    def __init__(self, html: str | None):
        self.parents = [0]
        self.hints = [0]
        self.cues = [0]
        self.tags = [0]
        self.depths = [0]
        self.runs: dict[int, list[str]] = {}
        self.blocks: dict[int, int] = {}
        self.link_lengths: Counter[int] = Counter()
        self.marked: dict[int, bool] = {}
        # Stack of open elements as (tag, node) pairs, and an index from each tag to its stack positions.
        self._open: list[tuple[str, int]] = [("", 0)]
        self._places: dict[str, list[int]] = {}
        self._tag_numbers = {"": 0}
        # Nodes that have not been followed by any text yet, paired with the words in their names.
        self._named: list[tuple[int, frozenset[str]]] = []
        self._block = 0
        self._filled_block = None
        self._run = None
        self._in_link = False
        for token_type, content, raw_attrs in tokens(html or ""):
            if token_type == TEXT:
                self._add_text(content)
            elif token_type == START:
                self._start(content, raw_attrs)
            else:
                self._end(content)

    def text(self, keep_mask: np.ndarray) -> str:
        """Join the selected text runs into one line per block, collapsing whitespace within each block."""
        blocks: dict[int, list[str]] = {}
        for node, parts in self.runs.items():
            if keep_mask[node]:
                blocks.setdefault(self.blocks[node], []).extend(parts)
        return "\n".join(
            filter(
                None, (" ".join("".join(parts).split()) for parts in blocks.values())
            )
        )

    def _start(self, tag: str, raw_attrs: str) -> None:
        element = described(tag, raw_attrs)
        is_block_tag = is_block(tag)
        if tag == "a":
            self._in_link = element.is_link
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "body" and element.mark is not None:
            self.marked[0] = element.mark != "no"
        elif element.is_field and (parent := self._open[-1][1]):
            self.cues[parent] = self.cues[parent] or int(CueStrength.HOLDS_FIELD)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if is_block_tag:
            self._end_implied(tag)
            self._end_block()
        node = self._open[-1][1]
        if is_block_tag or element.cue:
            in_code = bool(self._places.get("code") or self._places.get("pre"))
            hints = element.hints | _CODE * in_code | _UNCLOSED
            node, self._run = self._add(tag, hints, element.cue), None
            if element.words:
                self._named.append((node, element.words))
            if element.mark is not None:
                self.marked[node] = element.mark != "no"
        for key in _get_lookup_keys(tag):
            self._places.setdefault(key, []).append(len(self._open))
        self._open.append((tag, node))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        stack_index = self._innermost(_get_lookup_keys(tag)[:1])
        # An inline end tag never closes a block that was opened inside the inline element.
        if stack_index and (
            is_block(tag) or stack_index > self._innermost([_ANY_BLOCK])
        ):
            if (node := self._open[stack_index][1]) != self._open[stack_index - 1][1]:
                self.hints[node] &= ~_UNCLOSED
            self._close_from(stack_index)
        elif tag == "p":
            self._end_block()
        elif tag == "br":
            self._add_text(" ")

    def _add_text(self, text: str) -> None:
        if self._run is None:
            if text.isspace() and self._filled_block != self._block:
                return
            self._run, self._filled_block = self._add("", 0, 0), self._block
            self.runs[self._run], self.blocks[self._run] = [], self._block
        self.runs[self._run].append(text)
        if self._in_link:
            self.link_lengths[self._run] += len(text.strip())
        if self._named and not text.isspace():
            text_words = set(_LETTERS.findall(text.lower()))
            for node, name_words in self._named:
                self.hints[node] |= _ECHOED * (name_words <= text_words)
            self._named.clear()

    def _add(self, tag: str, hints: int, cue: int) -> int:
        parent = self._open[-1][1]
        self.parents.append(parent)
        self.hints.append(hints)
        self.cues.append(cue)
        self.tags.append(self._tag_numbers.setdefault(tag, len(self._tag_numbers)))
        self.depths.append(self.depths[parent] + 1)
        return len(self.parents) - 1

    def _end_block(self) -> None:
        self._block, self._run = self._block + 1, None

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._places[tag][-1] for tag in tags if self._places.get(tag)], default=0
        )

    def _end_implied(self, tag: str) -> None:
        if paragraph_index := self._innermost(["p"]):
            self._close_from(paragraph_index)
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if (
            tags_to_close
            and (stack_index := self._innermost(tags_to_close))
            and stack_index > self._innermost(scope_tags)
        ):
            self._close_from(stack_index)

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, node = self._open.pop()
            for key in _get_lookup_keys(tag):
                self._places[key].pop()
            self._in_link &= tag != "a"
            if is_block(tag):
                self._end_block()
            elif node != self._open[-1][1]:
                self._run = None


def _get_lookup_keys(tag: str) -> tuple[str, ...]:
    """Return an open element's lookup keys. Headings share a key, so any heading end tag closes any heading."""
    return (
        ("h1" if tag in HEADING_TAGS else tag, _ANY_BLOCK) if is_block(tag) else (tag,)
    )
