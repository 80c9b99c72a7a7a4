"""Tokenize arbitrary text into HTML tags and character data, in linear time and without raising errors.

Well-formed markup is parsed as in a browser. Where malformed markup would make a browser hide the rest of the page,
the text is preserved instead: an unclosed comment, attribute value or non-rendered element ends at the next
plausible tag, and a ``<`` with no matching ``>`` is treated as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# HTML elements grouped by how they are parsed: block, void, raw text and non-rendered.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary"
    " table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("script style textarea title".split())
NON_RENDERED_TAGS = RAW_TEXT_TAGS | frozenset(
    "audio canvas datalist iframe noframes noscript object select svg template video".split()
)

TEXT, START, END = range(3)

# Match a quoted value only if its closing quote is followed by a separator, the end of the tag or another attribute.
_QUOTED_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')(?=[\s;,]|/?>|[\w-]++=["'])"""
_MARKUP = re.compile(
    rf"<(?:(/?)([A-Za-z][^\s/<>]*+)((?:[^<>=]++|{_QUOTED_VALUE}|=)*+)(>?)|(!--)|[!?][^>]*+>?|/>)"
)
_ATTRIBUTE = re.compile(r"""([^\s/="']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_COMMENT_END = re.compile("--!?>")
_NEXT_BLOCK = re.compile(
    rf"</?(?:{'|'.join(sorted(BLOCK_TAGS))})[\s/>]|\Z", re.IGNORECASE
)
_LONG_NUMERIC_ENTITY = re.compile("&#([0-9]{8,})")


def tokens(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``TEXT`` tokens with entities decoded, ``START`` tokens with a tag and raw attributes, and ``END`` tokens.

    Comments, declarations and ``NON_RENDERED_TAGS`` elements, including their content, are skipped.
    """
    pos = 0
    ends_by_tag = {}
    last_comment_end = max(html.rfind("-->"), html.rfind("--!>"))
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(html[pos : match.start()]), ""
        slash, tag, raw_attrs, bracket, comment = match.groups()
        pos, tag = match.end(), tag and tag.lower()
        if comment:
            is_closed = pos - 2 <= last_comment_end
            pos = (
                _COMMENT_END.search(html, pos - 2).end()
                if is_closed
                else _NEXT_BLOCK.search(html, pos).start()
            )
        elif tag is None:
            continue
        elif not (
            bracket
            or '="' in raw_attrs
            or "='" in raw_attrs
            or not raw_attrs.strip()
            and (slash or tag in BLOCK_TAGS)
        ):
            yield TEXT, _decode_entities(match[0]), ""
        elif slash:
            yield END, tag, ""
        elif tag not in NON_RENDERED_TAGS:
            yield START, tag, raw_attrs
        elif not raw_attrs.endswith("/"):
            if tag not in ends_by_tag:
                ends_by_tag[tag] = _find_element_ends(html, tag)
            pos = max(
                pos,
                ends_by_tag[tag].get(match.start())
                or _NEXT_BLOCK.search(html, pos).start(),
            )
    if pos < len(html):
        yield TEXT, _decode_entities(html[pos:]), ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value of any duplicate name."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
    return unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _find_element_ends(html: str, tag: str) -> dict[int, int]:
    """Map the start offset of each closed ``tag`` element to its end offset. Raw text elements do not nest."""
    ends, open_starts = {}, []
    for match in re.finditer(
        rf"<(/?){tag}(?![^\s/<>])[^<>]*+>?", html, re.IGNORECASE | re.ASCII
    ):
        if match[1]:
            to_close = slice(0 if tag in RAW_TEXT_TAGS else -1, None)
            ends |= dict.fromkeys(open_starts[to_close], match.end())
            del open_starts[to_close]
        elif not match[0].endswith("/>"):
            open_starts.append(match.start())
    return ends
