"""Generate synthetic training pages: an article with or without random boilerplate.

Tags and names are informative on some pages and meaningless on others. Some are misleading, as on real sites:
sections and headings are named after their topic, links after their purpose, and code spans after their syntax.
"""

from __future__ import annotations

import random

from tallyhouse.llm.html.hints import (
    AMBIGUOUS_WORDS,
    BOILERPLATE_HINTS,
    LAYOUT_WORDS,
    NAME_HINTS,
    TAG_HINTS,
    Hint,
)

# Filler words and their sampling weights. Only their length and punctuation affect the features.
FILLER_WORD_WEIGHTS = {
    "of": 5,
    "word": 5,
    "longer": 4,
    "syllables": 3,
    "pause,": 1,
    "end.": 1,
}
# Placeholder for any word outside the hint vocabulary.
NEUTRAL_WORD = "topic"

_SORTED_AMBIGUOUS_WORDS = sorted(AMBIGUOUS_WORDS)
_BOILERPLATE_WORDS = [
    word
    for hint, words in NAME_HINTS.items()
    if hint & BOILERPLATE_HINTS
    for word in words.split()
]
_NON_ADVERT_WORDS = [
    word for word in _BOILERPLATE_WORDS if word not in NAME_HINTS[Hint.ADVERT].split()
]


class SyntheticLayout:
    """Generate one synthetic page per seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        # Per-page probabilities of a semantic tag, a descriptive name, and a misleading name on main content.
        self.tags, self.names = self.random.choice(
            [(1, 0.3), (1, 1), (0.5, 0.7), (0, 1), (0, 1), (0, 0.6), (0, 0)]
        )
        self.misleading = self.random.choice([0, 0, 0.15, 0.4])

    def page(self) -> str:
        if self._chance(0.2):
            return self._bare_page()
        top = self._some(
            (0.3, self._notice),
            (0.7, self._header),
            (0.7, self._menu),
            (0.4, self._advert),
        )
        bottom = self._some(
            (0.3, self._advert),
            (0.9, self._footer),
            (0.2, self._notice),
            (0.15, self._hidden),
        )
        after_article = self._some(
            (0.3, self._menu),
            (0.5, self._comments),
            (0.3, self._form),
            (0.3, self._sidebar),
        )
        article = self._wrap(
            Hint.ARTICLE, self._article(bool(self.tags or self.names)), mark="data-main"
        )
        main_column = article + after_article if self._chance(0.97) else self._menu()
        if self._chance(0.5):
            main_column = self._wrap(Hint.MAIN, main_column)
        columns = [main_column, self._some((0.6, self._sidebar))]
        self.random.shuffle(columns)
        if not self.tags and self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        return self._nested(top + self._nested("".join(columns)) + bottom)

    def _bare_page(self) -> str:
        """Generate a page with text directly in the body or in generic wrappers. Any boilerplate is explicit."""
        boilerplate_rate = self.random.choice([0, 0.5])
        top = [
            build(explicit=True) * self._chance(boilerplate_rate)
            for build in (self._menu, self._advert)
        ]
        bottom = "".join(
            build(explicit=True) * self._chance(boilerplate_rate)
            for build in (self._sidebar, self._footer)
        )
        paragraphs = "".join(
            self._paragraph() for _ in range(self.random.randint(1, 4))
        )
        plain_text = self._words(1, self.random.choice([6, 60, 400]))
        text = self.random.choice(
            [
                self._article(boilerplate_rate > 0),
                paragraphs,
                paragraphs,
                plain_text,
                plain_text * (not boilerplate_rate),
            ]
        )
        tag = self.random.choice(["", "", "", "main", "article"])
        inner_tag = self.random.choice(["p", "div", "h1" if tag else "p"])
        top.insert(
            0,
            f'<header data-main="no"><{inner_tag}>{self._words(1, 20)}</{inner_tag}></header>'
            * self._chance(boilerplate_rate),
        )
        return f"<body data-main>{''.join(top)}{f'<{tag}>{text}</{tag}>' if tag else self._nested(text)}{bottom}"

    def _article(self, with_boilerplate: bool) -> str:
        tag = "h1" if self._chance(0.85) else "h2"
        headline = self._heading(tag, 12) if self._chance(0.85) else ""
        if headline and self._chance(0.25):
            headline = self._wrap(Hint.HEADER, headline)
        blocks = [
            self._block()
            for _ in range(self.random.choice([0, 1, 1, 2, 3, 4, 6, 9, 14]))
        ]
        if self._chance(0.3 + self.misleading):
            tag, size = self.random.choice(
                ["section", "section", "div"]
            ), self.random.randint(1, 3)
            blocks = [
                self._section(tag, "".join(blocks[start : start + size]))
                for start in range(0, len(blocks), size)
            ]
        elif self._chance(1.5 * self.misleading):
            anchored_section = self._anchored(
                self.random.choice(["section", "div"]), self._paragraph()
            )
            blocks.insert(self.random.randint(0, len(blocks)), anchored_section)
        if with_boilerplate:
            builders = (
                self._advert,
                self._menu,
                self._sidebar,
                self._form,
                self._notice,
                self._hidden,
                self._promo,
            )
            for build in self.random.sample(
                builders, self.random.choice([0, 0, 1, 2, 3])
            ):
                blocks.insert(self.random.randint(0, len(blocks)), build(explicit=True))
            blocks += [self._appendix()] * self._chance(0.12)
            blocks += [
                build_trailer(explicit=True)
                for build_trailer in (self._footer, self._comments)
                if self._chance(0.15)
            ]
        body = self._paragraph() * self._chance(0.9) + "".join(blocks)
        if self._chance(0.1):
            # Site builders put the headline and the body in separate containers.
            return "".join(f"<div><div>{part}</div></div>" for part in (headline, body))
        return headline + (
            self._wrap(Hint.CONTENT, body) if self._chance(0.4) else body
        )

    def _section(self, tag: str, content: str) -> str:
        if not self._chance(1.5 * self.misleading):
            return (
                f"<{tag}>{self._heading('h2', 6) * self._chance(0.6)}{content}</{tag}>"
            )
        if self._chance(0.25):
            return self._anchored(tag, content)
        if self._chance(0.45):
            words = self._topic(_BOILERPLATE_WORDS)
            title = (
                " ".join(words)
                if tag == "div" or self._chance(0.4)
                else self._words(0, 5)
            )
            return f'<{tag} id="{"-".join(words)}"><h2>{title}</h2>{content}</{tag}>'
        heading = self._heading("h2", 6) * self._chance(0.5)
        return f"<{tag} {self._topical_name()}>{heading}{content}</{tag}>"

    def _anchored(self, tag: str, content: str, mark: str = "") -> str:
        """Generate a section whose id is an ambiguous word. A ``div`` has a matching heading or a section class."""
        word = self.random.choice(_SORTED_AMBIGUOUS_WORDS)
        heading_matches_id = self._chance(0.4)
        heading = f"<h2>{word if heading_matches_id else self._words(1, 5)}</h2>" * (
            heading_matches_id or self._chance(0.7)
        )
        name = "section" * (
            tag == "div" and not (heading_matches_id and self._chance(0.7))
        )
        return f'<{tag} class="{name}" id="{word}" {mark}>{heading}{content}</{tag}>'

    def _appendix(self) -> str:
        """Generate boilerplate named like an article section, identifiable only by its links or child classes."""
        name = self.random.choice(
            ["comment", self._name(Hint.COMMENTS), self._name(Hint.SIDEBAR)]
        )
        parts = [
            f'<div class="{name}">{self._words(0, 3)}<p>{self._words(3, 60)}</p></div>'
            for _ in range(4)
        ]
        content = (
            self._links(8)
            if self._chance(0.5)
            else "".join(parts[: self.random.randint(2, 4)])
        )
        return self._anchored(
            self.random.choice(["section", "div"]), content, 'data-main="no"'
        )

    def _heading(self, tag: str, max_words: int) -> str:
        if not self._chance(self.misleading):
            return f"<{tag}>{self._link(max_words) if self._chance(0.12) else self._words(1, max_words)}</{tag}>"
        words = self._topic(_BOILERPLATE_WORDS)[: self.random.choice([1, 3, 3])]
        text = " ".join(words) if self._chance(0.7) else self._words(1, max_words)
        id_attr = f'id="{"-".join(words)}"'
        return (
            f"<{tag} {id_attr}>{text}</{tag}>"
            if self._chance(0.8)
            else f"<{tag}><span {id_attr}>{text}</span></{tag}>"
        )

    def _block(self) -> str:
        def build_items(tag: str, max_words: int, links: float = 0) -> str:
            count = self.random.randint(2, 4)
            texts = [
                self._words(1, max_words) + f" {self._link(5)}" * self._chance(links)
                for _ in range(count)
            ]
            column_class = (
                self.random.choice(_SORTED_AMBIGUOUS_WORDS)
                * (tag != "li")
                * self._chance(self.misleading)
            )
            return "".join(
                f'<{tag} class="{column_class * self._chance(0.5)}">{text}</{tag}>'
                for text in texts
            )

        name_attr = self._topical_name() * self._chance(self.misleading)
        builders = [
            lambda: self._heading("h2", 8) + self._paragraph(),
            lambda: self._heading("h3", 5) + self._paragraph(),
            lambda: f"<ul {name_attr}>{build_items('li', self.random.choice([4, 15]), self.random.choice([0, 0, 0.8]))}</ul>",
            lambda: f"<table {name_attr}><tr>{build_items('th', 2)}</tr><tr>{build_items('td', 4, 0.1)}</tr></table>",
            lambda: f"<blockquote {name_attr}>{self._paragraph()}</blockquote>",
            lambda: f"<figure {name_attr}><figcaption>{self._words(2, 12)}</figcaption></figure>",
            lambda: f"<div {name_attr}>{self._words(10, 90)}</div>",
            lambda: f"<p {name_attr}>{self._words(10, 90)}</p>",
            lambda: self._words(10, 90) + "<hr>",
            self._code,
            self._exercise,
            lambda: f"<p>{self._link(9)}</p>{self._paragraph()}",
            lambda: f"<ul><li>{'<li>'.join(self._link(10) for _ in range(3))}</ul>{self._paragraph()}",
        ]
        return (
            self.random.choice(builders)() if self._chance(0.45) else self._paragraph()
        )

    def _code(self) -> str:
        name = self.random.choice(["comment", f"{NEUTRAL_WORD}-comment", NEUTRAL_WORD])
        lines = [
            f'{self._words(0, 6)} <span class="{name}">{self._words(1, 9)}</span>\n'
            for _ in range(3)
        ]
        return f"<pre><code>{''.join(lines[: self.random.randint(1, 3)])}</code></pre>"

    def _exercise(self) -> str:
        """Generate main content with a non-form input: a fill-in-the-blank sentence or an interactive example."""
        fill_in = self.random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<ol><li>{}</ol>", "<table><tr><td>{}</table>"]
        )
        fill_in = fill_in.format(f"{self._words(1, 20)} <input> {self._words(0, 20)}")
        explanation = f"<p>{self._words(60, 120)}</p>" * self.random.randint(1, 3)
        button = f'<button data-main="no">{self._words(1, 2)}</button>' * self._chance(
            0.5
        )
        return self.random.choice(
            [
                fill_in,
                f"<div>{explanation}<input>{button}</div>",
                f"{explanation}<input>{button}",
            ]
        )

    def _paragraph(self) -> str:
        text = self._words(1, self.random.choice([4, 30, 80, 80, 200]))
        if self._chance(self.misleading):
            name = self.random.choice(_NON_ADVERT_WORDS) + self.random.choice(
                ["", "-link", f"-{NEUTRAL_WORD}"]
            )
            tag = self.random.choice(["a", "span"])
            inner = f'<{tag} href=x class="{name}">{self._words(1, 5)}</{tag}>'
            return f"<p>{self._words(0, 30)} {inner} {text}</p>"
        link = f" {self._link(6)} {self._words(0, 10)}" * self._chance(0.25)
        return f"<p>{text}{link}</p>"

    def _header(self) -> str:
        tag = self.random.choice(["div", "div", "p", "h1"])
        site_name = (
            f"<{tag}>{self._words(1, 4)}</{tag}>"
            if self._chance(0.4)
            else f"<{tag}>{self._link(3)}</{tag}>"
        )
        tagline = f"<p>{self._words(3, 12)}</p>" * self._chance(0.4)
        return self._furniture(
            Hint.HEADER,
            site_name + tagline + self._some((0.5, self._menu), (0.2, self._form)),
        )

    def _menu(self, explicit: bool = False) -> str:
        if explicit and self._chance(0.2):
            return f'<div><a href=x class="{self._name(Hint.MENU)}" data-main="no">{self._words(1, 4)}</a></div>'
        if explicit and self._chance(0.25):
            name = "-".join(self._topic(_SORTED_AMBIGUOUS_WORDS))
            return f'<div class="{name}" data-main="no"><h3>{self._words(1, 4)}</h3>{self._links(6)}</div>'
        content = self._words(1, 3) * self._chance(0.2) + self._links(3)
        return self._furniture(
            Hint.MENU, content, explicit, titled=0.4 * explicit, links=True
        )

    def _advert(self, explicit: bool = False) -> str:
        variants = [
            self._words(2, 25),
            self._link(10),
            f"<p>{self._words(5, 40)}</p>{self._link(3)}",
        ]
        return self._furniture(Hint.ADVERT, self.random.choice(variants), explicit)

    def _notice(self, explicit: bool = False) -> str:
        text = self._words(8, 45)
        button = f"<button>{self._words(1, 2)}</button>" * self._chance(0.5)
        return self._furniture(
            Hint.NOTICE, self.random.choice([text, f"<p>{text}</p>"]) + button, explicit
        )

    def _form(self, explicit: bool = False) -> str:
        """Generate a form. Its input and button identify it, so it may be unnamed even when ``explicit`` is set."""
        title = f"<h3>{self._words(1, 4)}</h3>"
        label = f"<label>{self._words(1, 3)}</label>"
        prompt = title * self._chance(
            0.3
        ) + f"<p>{self._words(3, 25)}</p>" * self._chance(0.7)
        content = f"{prompt}{label * self._chance(0.5)}<input><button>{self._words(1, 2)}</button>"
        if self._chance(0.4):
            return f'<div data-main="no">{content}</div>'
        return self._furniture(Hint.FORM, content, explicit)

    def _sidebar(self, explicit: bool = False) -> str:
        about = f"<p>{self._words(8, 70)}</p>" * self.random.choice([0, 0, 1, 2])
        teasers = "".join(
            f"<article><h3>{self._link(8)}</h3><p>{self._words(6, 30)}</p></article>"
            for _ in range(2)
        )
        listing = (
            teasers
            if self._chance(0.25)
            else self._links(9) * (not about or self._chance(0.6))
        )
        return self._furniture(
            Hint.SIDEBAR,
            about + listing,
            explicit,
            titled=0.7,
            links=not about and listing != teasers,
        )

    def _comments(self, explicit: bool = False) -> str:
        def build_comment() -> str:
            byline = self.random.choice(
                [f"<div>{self._link(2)} {self._words(1, 3)}</div>", self._words(1, 3)]
            )
            text = f"{byline * self._chance(0.8)}<p>{self._words(3, self.random.choice([20, 60, 200]))}</p>"
            return self._wrap(Hint.COMMENTS, text) if wrap_each else text

        wrap_each = self._chance(0.8)
        comments = "".join(build_comment() for _ in range(self.random.randint(1, 6)))
        return self._furniture(
            Hint.COMMENTS, comments, explicit or not wrap_each, titled=0.7
        )

    def _footer(self, explicit: bool = False) -> str:
        legal_text = self.random.choice(
            [self._words(3, 25), f"<p>{self._words(3, 50)}</p>"]
        )
        return self._furniture(
            Hint.FOOTER, self._links(3) * self._chance(0.5) + legal_text, explicit
        )

    def _hidden(self, explicit: bool = False) -> str:
        tag = self.random.choice(["div", "p", "span"])
        return f'<{tag} hidden data-main="no">{self._words(2, 60)}</{tag}>'

    def _promo(self, explicit: bool = False) -> str:
        tag, name = self.random.choice(
            [("span", self._name(Hint.ADVERT)), ("span", "promo"), ("button", "")]
        )
        inner = f'<{tag} class="{name}" data-main="no">{self._words(1, 9)}</{tag}>'
        return f"<p>{self._words(5, 60)} {inner} {self._words(1, 20) * self._chance(0.4)}</p>"

    def _furniture(
        self,
        hint: Hint,
        content: str,
        explicit: bool = False,
        titled: float = 0,
        links: bool = False,
    ) -> str:
        return self._wrap(hint, content, 'data-main="no"', explicit, titled, links)

    def _wrap(
        self,
        hint: Hint,
        content: str,
        mark: str = "",
        explicit: bool = False,
        titled: float = 0,
        links: bool = False,
    ) -> str:
        """Wrap content in an element. If ``explicit``, its tag or name states its role, unless ``links`` imply it."""
        is_semantic = hint in TAG_HINTS and self._chance(
            self.tags * (0.5 if hint is Hint.NOTICE else 1)
        )
        generic_tags = [
            "div",
            "div",
            "div",
            "section",
            "p" if hint & BOILERPLATE_HINTS and "<" not in content else "div",
        ]
        tag = (
            TAG_HINTS[hint].split()[-1]
            if is_semantic
            else self.random.choice(generic_tags)
        )
        name = (
            self._name(hint, vague=links or not explicit)
            if self._chance(self.names) or explicit and not is_semantic
            else ""
        )
        if self._chance(titled):
            content = f"<h3>{name.replace('-', ' ') * self._chance(0.5)} {self._words(1, 2)}</h3>{content}"
        # A section's id is treated as an anchor unless it unambiguously names a page region.
        by_id = self._chance(0.3) and not (
            explicit
            and tag == "section"
            and (NEUTRAL_WORD in name or name in AMBIGUOUS_WORDS)
        )
        return f'<{tag} {"id" if by_id else "class"}="{name}" {mark}>{content}</{tag}>'

    def _name(self, hint: Hint, vague: bool = False) -> str:
        word = self.random.choice(
            NAME_HINTS.get(hint, NAME_HINTS[Hint.CONTENT]).split()
        )
        prefixes = [
            self.random.choice(LAYOUT_WORDS.split()),
            "post" if hint & BOILERPLATE_HINTS else "inner",
        ]
        prefixes += [NEUTRAL_WORD] * (vague or word not in AMBIGUOUS_WORDS)
        return f"{self.random.choice(prefixes)}-{word}" if self._chance(0.5) else word

    def _topic(self, words: list[str]) -> list[str]:
        return [self.random.choice(words), *[NEUTRAL_WORD] * self.random.randint(1, 2)]

    def _topical_name(self) -> str:
        return f'{self.random.choice(["id", "id", "class"])}="{"-".join(self._topic(_SORTED_AMBIGUOUS_WORDS))}"'

    def _nested(self, content: str) -> str:
        for _ in range(self.random.choice([0, 0, 1, 2])):
            # A wrapper's class may refer to one of its children, and some sites wrap the whole page in a form.
            has_headline = "<h1" in content
            name = (
                self.random.choice(
                    ["", "", "", "content", "sidebar-layout" * has_headline]
                )
                if self.names
                else ""
            )
            tag = "form" if self._chance(0.05 * has_headline) else "div"
            content = f'<{tag} class="{name}">{"<input>" * self._chance(0.1)}{content}</{tag}>'
        return content

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self.random.randint(2, 7))]
        return (
            f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f"<a href=x>{self._words(1, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                list(FILLER_WORD_WEIGHTS),
                list(FILLER_WORD_WEIGHTS.values()),
                k=self.random.randint(min_words, max_words),
            )
        )

    def _some(self, *parts) -> str:
        return "".join(
            build() for probability, build in parts if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
