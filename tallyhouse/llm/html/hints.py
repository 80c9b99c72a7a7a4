"""Derive layout hints, and their strength, from an element's tag and attributes.

"sidebar" identifies a sidebar, whereas "side-effects" only shares a word with one. Each boilerplate hint therefore
has a ``CueStrength`` that records how it was matched, and the classifier learns how to weight each level in context.
"""

from __future__ import annotations

import re
from enum import IntEnum, IntFlag, auto
from functools import lru_cache
from typing import NamedTuple

from tallyhouse.llm.html.markup import BLOCK_TAGS, parse_attributes


class Hint(IntFlag):
    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    MENU = auto()
    HEADER = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    NOTICE = auto()
    ADVERT = auto()
    FORM = auto()
    COMMENTS = auto()
    HIDDEN = auto()
    HEADLINE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST = auto()
    TABLE = auto()
    SECTION = auto()
    CODE = auto()
    INLINE = auto()
    # The element has no matching end tag, so it may contain more than the author intended.
    UNCLOSED = auto()
    # BY_ID: the cue is in the id, often generated from a heading. ECHOED: the first text repeats the name's words.
    BY_ID = auto()
    ECHOED = auto()


class CueStrength(IntEnum):
    """How a boilerplate hint was matched, ordered from weakest to strongest evidence."""

    NONE = 0
    # No name matches, but the element contains a text input, which suggests a form.
    HOLDS_FIELD = auto()
    EVERYDAY_WORD_IN_NAME = auto()
    TERM_IN_NAME = auto()
    EVERYDAY_WORD_AS_NAME = auto()
    WHOLE_NAME = auto()
    DECLARED = auto()


BOILERPLATE_HINTS = (
    Hint.MENU
    | Hint.FOOTER
    | Hint.SIDEBAR
    | Hint.NOTICE
    | Hint.ADVERT
    | Hint.FORM
    | Hint.COMMENTS
    | Hint.HIDDEN
)

# The tags, and the keywords in class, id and role attributes, that map to each hint.
TAG_HINTS = {
    Hint.ARTICLE: "article",
    Hint.MAIN: "main",
    Hint.MENU: "menu nav",
    Hint.HEADER: "header",
    Hint.FOOTER: "footer",
    Hint.SIDEBAR: "aside",
    Hint.NOTICE: "dialog",
    Hint.FORM: "button fieldset label search form",
    Hint.HEADLINE: "h1",
    Hint.HEADING: "h2 h3 h4 h5 h6",
    Hint.PARAGRAPH: "blockquote figcaption p",
    Hint.LIST: "dd dl dt li ol ul",
    Hint.TABLE: "caption table tbody td tfoot th thead tr",
    Hint.SECTION: "section",
    Hint.CODE: "code kbd pre samp",
}
NAME_HINTS = {
    Hint.CONTENT: "article body content entry main post prose story text",
    Hint.MENU: "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination share sharing skip"
    " social tags toolbar",
    Hint.HEADER: "head header masthead top topbar",
    Hint.FOOTER: "bottom colophon contentinfo copyright foot footer legal",
    Hint.SIDEBAR: "aside complementary popular rail recommended related side sidebar teaser trending widget",
    Hint.NOTICE: "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    Hint.ADVERT: "ad ads adsbygoogle advert advertisement advertising adverts banner promo promoted sponsor sponsored",
    Hint.FORM: "form login newsletter search signup subscribe",
    Hint.COMMENTS: "comment comments discussion disqus replies reply respond responses",
}
# French, German and Spanish equivalents, plus the ARIA roles not covered above.
EXTRA_HINT_TERMS = {
    Hint.MENU: "menubar navegacion tablist",
    Hint.FOOTER: "fusszeile",
    Hint.SIDEBAR: "seitenleiste",
    Hint.NOTICE: "alertdialog",
    Hint.ADVERT: "publicidad publicite werbung",
    Hint.FORM: "formulaire formular formulario",
    Hint.COMMENTS: "comentarios commentaires kommentare",
}
# Keywords above that can also be the topic of an article.
AMBIGUOUS_WORDS = frozenset(
    "advertising alert banner bottom complementary consent cookie cookies copyright dialog discussion foot form legal"
    " links login menu modal navigation notice overlay popular promoted rail recommended related replies reply respond"
    " responses search share sharing side skip social sponsor tags trending".split()
)
# Generic words that carry no hint but often accompany the keywords above in element names.
LAYOUT_WORDS = (
    "area articles bar block box btn button buttons card col column container global holder icons inline inner item"
    " items left link list module outer page panel posts primary reader right row secondary section site slot stories"
    " thread title tools unit user wrap wrapper"
)
# Classes that documentation generators use in place of a section tag.
SECTION_CLASSES = frozenset("chapter sect1 sect2 sect3 section subsection".split())
# Classes that common stylesheets use for screen-reader-only text.
OFF_SCREEN_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)
# Attributes that name an element. Sites with generated class names keep the descriptive ones in data attributes.
NAMING_ATTRIBUTES = "class itemprop data-component data-module data-qa data-role data-test-id data-testid".split()
# Text input types. Checkboxes are excluded because they also appear in task lists.
FIELD_TYPES = frozenset("email password search tel text url".split())
# Attributes that ad servers use to locate their slots.
ADVERT_ATTRIBUTES = frozenset(
    "data-ad data-ad-client data-ad-slot data-ad-unit".split()
)

_BOILERPLATE_MASK = int(BOILERPLATE_HINTS)
_HINTS_BY_TAG = {
    tag: int(hint) for hint, tags in TAG_HINTS.items() for tag in tags.split()
}
_HINTS_BY_WORD = dict.fromkeys(LAYOUT_WORDS.split(), 0)
_HINTS_BY_WORD |= {
    word: int(hint)
    for hint, words in [*NAME_HINTS.items(), *EXTRA_HINT_TERMS.items()]
    for word in words.split()
}
# Two known words may be concatenated, as in "cookiebar".
_COMPOUND_WORD_PARTS = {
    first + last: (first, last)
    for first in _HINTS_BY_WORD
    for last in _HINTS_BY_WORD
    if first + last not in _HINTS_BY_WORD
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" or "category-social" describe an element's context or topic, not its role.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:category|has|no|tag|with|without)[-_]")


class Element(NamedTuple):
    hints: int
    cue: int
    # The words of the name that produced the cue.
    words: frozenset[str]
    is_link: bool
    is_field: bool
    # The ``data-main`` attribute of a labelled page.
    mark: str | None


def is_block(tag: str) -> bool:
    """Return True for block tags and custom elements (usually containers). Other tags are inline, as in a browser."""
    return tag in BLOCK_TAGS or "-" in tag


@lru_cache(maxsize=4096)
def described(tag: str, written: str) -> Element:
    """Build an ``Element`` from a start tag's name and its raw attribute string, ``written``."""
    attrs = parse_attributes(written)
    classes = _get_class_names(tag, attrs)
    hints = _HINTS_BY_TAG.get(tag, 0) | _HINTS_BY_WORD.get(
        attrs.get("role", "").lower(), 0
    )
    if (
        "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        or OFF_SCREEN_CLASSES.intersection(classes)
    ):
        hints |= int(Hint.HIDDEN)
    cue = CueStrength.DECLARED if hints & _BOILERPLATE_MASK else CueStrength.NONE
    words = ()
    by_id = False
    for index, name in enumerate([*classes, *_get_id_names(tag, attrs)]):
        name_hints, name_cue, name_words = _parse_name_hints(name)
        hints |= name_hints
        if name_cue > cue:
            cue = name_cue
            words = name_words
            by_id = index >= len(classes)
    hints |= int(Hint.BY_ID) * by_id | int(Hint.INLINE) * (not is_block(tag))
    hints |= int(Hint.SECTION) * (not SECTION_CLASSES.isdisjoint(classes))
    is_link = tag == "a" and "href" in attrs
    is_field = tag == "input" and attrs.get("type", "text").lower() in FIELD_TYPES
    return Element(
        hints, int(cue), frozenset(words), is_link, is_field, attrs.get("data-main")
    )


def _get_class_names(tag: str, attrs: dict[str, str]) -> list[str]:
    """Return the names that describe an element's role, including custom tag names and microdata types."""
    names = [
        name
        for attribute in NAMING_ATTRIBUTES
        for name in attrs.get(attribute, "").split()
    ]
    names += [url.rpartition("/")[2] for url in attrs.get("itemtype", "").split()]
    return (
        names
        + [tag] * ("-" in tag)
        + ["advert"] * (not ADVERT_ATTRIBUTES.isdisjoint(attrs))
    )


def _get_id_names(tag: str, attrs: dict[str, str]) -> list[str]:
    """Return names that may describe a topic instead. An ARIA label is free text, so all its words must be known."""
    label = attrs.get("aria-label", "").lower().split()
    use_label = (
        label and is_block(tag) and all(word in _HINTS_BY_WORD for word in label)
    )
    return attrs.get("id", "").split() + (["-".join(label)] if use_label else [])


def _parse_name_hints(name: str) -> tuple[int, CueStrength, list[str]]:
    tokens = (
        []
        if _MODIFIER_PREFIX_PATTERN.match(name)
        else map(str.lower, _NAME_WORD.findall(name))
    )
    words = [part for word in tokens for part in _COMPOUND_WORD_PARTS.get(word, [word])]
    hints = 0
    for word in words:
        hints |= _HINTS_BY_WORD.get(word, 0)
    if not hints & _BOILERPLATE_MASK:
        return hints, CueStrength.NONE, words
    has_term = any(
        _HINTS_BY_WORD.get(word, 0) & _BOILERPLATE_MASK and word not in AMBIGUOUS_WORDS
        for word in words
    )
    if not all(word in _HINTS_BY_WORD for word in words):
        return (
            hints,
            CueStrength.TERM_IN_NAME if has_term else CueStrength.EVERYDAY_WORD_IN_NAME,
            words,
        )
    return (
        hints,
        (
            CueStrength.WHOLE_NAME
            if has_term or len(words) > 1
            else CueStrength.EVERYDAY_WORD_AS_NAME
        ),
        words,
    )
