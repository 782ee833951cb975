"""Generate synthetic labelled pages by rendering crawled text in many common page layouts.

The same text fills both the article and the surrounding boilerplate, so a model trained on these
pages can't rely on language-specific vocabulary. It has to learn from structure, names and text
statistics. Some layouts use semantic tags, some only class names, and some neither. Some names are
uninformative or misleading, and some pages have no boilerplate at all.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Sequence

from orderloom.llm.html_blocks import LABEL_ATTRIBUTE
from orderloom.llm.page_parts import (
    ARTICLE,
    COMMON_NAMES,
    NAMES_BY_PART,
    NEUTRAL_NAMES,
    QUALIFIERS,
    TAGS_BY_PART,
)

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()


def generate_labelled_page(words: Sequence[str], seed: int) -> str:
    """Generate an HTML page from ``words``, with its article marked by ``LABEL_ATTRIBUTE``."""
    return _LayoutGenerator(words or _FILLER_WORDS, random.Random(seed)).page()


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], chance: random.Random):
        self.words, self.chance = words, chance
        self.style = chance.choice(
            ["semantic", "semantic", "named", "named", "mixed", "bare"]
        )
        self.is_table = self.style in ("named", "bare") and chance.random() < 0.2
        self.is_beside_article = False

    def page(self) -> str:
        if self.maybe(0.08):
            self.is_table = False
            return (
                f'<html><body {LABEL_ATTRIBUTE}="yes">{self.story(0.4)}</body></html>'
            )
        self.is_beside_article = True
        header = self.some(
            self.masthead, self.menu, self.notice, self.advert, self.menu, self.form
        )
        before_article = self.some(self.sidebar, self.advert, self.menu, share=0.25)
        after_article = self.some(
            self.share, self.comments, self.sidebar, self.advert, self.form
        )
        self.is_beside_article = False
        content = self.wrapped(before_article + self.article() + after_article)
        if self.style != "bare" and self.maybe(0.25):
            content = f"<main>{content}</main>"
        footer = self.some(self.footer, share=0.9) + self.some(self.notice, share=0.2)
        body = self.wrapped(header + content + footer)
        if self.is_table:
            body = (
                f"<table><tr>{header}</tr><tr>{content}</tr><tr>{footer}</tr></table>"
            )
        elif self.maybe(0.06):
            # Some sites wrap the whole page in a form, or in an element named after a page part.
            wrapper = self.chance.choice(
                ["form", 'div class="has-sidebar"', 'div id="top"']
            )
            body = f"<{wrapper}>{body}</{wrapper.split()[0]}>"
        return f"<html><body>{body}</body></html>"

    def article(self) -> str:
        return self.part(ARTICLE, self.story(0.85), is_main=True)

    def story(self, title_probability: float) -> str:
        title = f"<h1>{self.text(1, 14)}</h1>" if self.maybe(title_probability) else ""
        if self.style != "bare" and self.maybe(0.15):
            title = (
                f"<header>{title}</header>" if self.maybe(0.5) else self.wrapped(title)
            )
        count = self.chance.choice(
            [0, 1, 1, 2, 3, 3, 5, 8, 14] if title else [1, 2, 2, 3, 4, 6]
        )
        body = [self.passage() for _ in range(count)]
        if self.style != "bare" and not self.is_table:
            for make_boilerplate in (
                self.advert,
                self.share,
                self.form,
                self.sidebar,
                self.notice,
            ):
                if self.maybe(0.15):
                    body.insert(self.chance.randint(0, len(body)), make_boilerplate())
            body.append(self.some(self.footer, self.comments, share=0.15))
        for make_boilerplate in (self.inline_advert, self.bare_form):
            if self.maybe(0.15):
                body.insert(self.chance.randint(0, len(body)), make_boilerplate())
        return title + self.wrapped("".join(body))

    def passage(self) -> str:
        draw = self.chance.random()
        if draw < 0.62:
            return f"<p>{self.prose()}</p>"
        if draw < 0.72:
            return f"<p>{self.text(1, 8)}{self.chance.choice(['.', ''])}</p>"
        if draw < 0.80:
            tag = self.chance.choice(["h2", "h3", "h4"])
            return f"<{tag}>{self.text(1, 8)}</{tag}>"
        if draw < 0.85:
            return self.listed(lambda: self.text(1, 20))
        if draw < 0.88:
            cells = self.repeated(lambda: f"<td>{self.text(1, 5)}</td>", 2, 4)
            return f"<table>{f'<tr>{cells}</tr>' * 2}</table>"
        if draw < 0.95:
            topic = self.unknown_name(self.chance.choice(COMMON_NAMES)) * self.maybe(
                0.6
            )
            inner_html = self.heading() + self.repeated(
                lambda: f"<p>{self.prose()}</p>", 1, 2
            )
            return f'<section id="{topic}">{inner_html}</section>'
        tag = self.chance.choice(["blockquote", "pre", "div", "div"])
        return f"<{tag}>{self.prose()}</{tag}>"

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def masthead(self) -> str:
        tag = self.chance.choice(
            ["div", "p", "h2", "h1" if self.style != "bare" else "div"]
        )
        site_name = self.link(1, 3) if self.maybe(0.5) else self.text(1, 4)
        tagline = f"<p>{self.text(3, 14)}</p>" if self.maybe(0.5) else ""
        links = self.links(1, 2) * self.maybe(0.4)
        return self.part("masthead", f"<{tag}>{site_name}</{tag}>{tagline}{links}")

    def footer(self) -> str:
        line = f"{self.chance.choice(['&copy; ', ''])}{self.text(2, 30)}"
        return self.part(
            "footer", self.loose(line) + (self.links(1, 2) if self.maybe(0.4) else "")
        )

    def sidebar(self) -> str:
        teasers = self.repeated(lambda: f"<p>{self.text(6, 50)}.</p>", 0, 2)
        return self.part(
            "sidebar", self.heading() + teasers + self.links(2, 9) * self.maybe(0.8)
        )

    def notice(self) -> str:
        button = f"<button>{self.text(1, 2)}</button>" if self.maybe(0.6) else ""
        return self.part("notice", self.loose(f"{self.text(6, 45)}.") + button)

    def advert(self) -> str:
        ad_content = self.link(2, 12) if self.maybe(0.3) else f"{self.text(1, 35)}."
        return self.part("advert", self.loose(ad_content))

    def inline_advert(self) -> str:
        tag = self.chance.choice(["span", "ins", "a"])
        name = self.chance.choice(NAMES_BY_PART["advert"])
        ad_content = self.text(1, 35) + "." * self.maybe(0.5)
        advert = f'<{tag} class="{name}" {LABEL_ATTRIBUTE}="no">{ad_content}</{tag}>'
        return (
            f"<p>{self.prose()} {advert} {self.prose()}</p>"
            if self.maybe(0.3)
            else advert
        )

    def form(self) -> str:
        return self.part("form", self.bare_form())

    def bare_form(self) -> str:
        label = f"<label>{self.text(1, 4)}</label>"
        button = f"<button>{self.text(1, 2)}</button>"
        fields = label * self.maybe(0.5) + "<input>" + button * self.maybe(0.5)
        inner_html = self.loose(f"{self.text(3, 45)}.") * self.maybe(0.7) + fields
        return f'<form {LABEL_ATTRIBUTE}="no">{inner_html}</form>'

    def share(self) -> str:
        return self.part("share", self.links(1, 1))

    def comments(self) -> str:
        def make_comment() -> str:
            author = f"<div>{self.text(1, 3)}</div>" if self.maybe(0.6) else ""
            tag = self.chance.choice(
                ["div", "li", "div" if self.style == "bare" else "article"]
            )
            return f"<{tag}>{author}{self.loose(f'{self.text(3, 70)}.')}</{tag}>"

        return self.part("comments", self.heading() + self.repeated(make_comment, 1, 5))

    def heading(self) -> str:
        tag = self.chance.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self.text(1, 3)}</{tag}>" if self.maybe(0.6) else ""

    def part(self, kind: str, inner_html: str, is_main: bool = False) -> str:
        tags = TAGS_BY_PART.get(kind, ["aside"] * (kind != "comments"))
        names = NAMES_BY_PART[kind]
        style = (
            self.chance.choice(["semantic", "named"])
            if self.style == "mixed"
            else self.style
        )
        is_semantic = (
            style == "semantic"
            and tags
            and self.maybe(0.3 if kind == "advert" else 0.95)
        )
        generic_tags = ["td"] if self.is_table else ["div", "div", "div", "section"]
        tag = self.chance.choice(tags if is_semantic else generic_tags)
        is_named = style != "bare" and (not is_semantic or self.maybe(0.3))
        name = self.chance.choice(
            names if is_named else [*NEUTRAL_NAMES, "", "", "", ""]
        )
        if is_named and self.maybe(0.2):
            name += "-" + self.chance.choice(
                [*NEUTRAL_NAMES, "content", "text", "body", "post"]
            )
        elif is_named and self.maybe(0.15):
            name = self.unknown_name(name)
        if is_main and self.maybe(0.2):
            topic = self.chance.choice(self.chance.choice(list(NAMES_BY_PART.values())))
            name += f" {self.chance.choice(QUALIFIERS)}-{topic}"
        elif not is_main and self.is_beside_article and self.maybe(0.2):
            name = self.unknown_name()
        label = "yes" if is_main else "no"
        return f'<{tag} class="{name}" {LABEL_ATTRIBUTE}="{label}">{inner_html}</{tag}>'

    def unknown_name(self, *known_words: str) -> str:
        words = [
            *known_words,
            "".join(self.chance.choices(string.ascii_lowercase, k=7)),
        ]
        return "-".join(self.chance.sample(words, len(words)))

    def wrapped(self, inner_html: str) -> str:
        name = self.chance.choice([*NEUTRAL_NAMES, "content", "main", ""])
        is_wrapped = not self.is_table and self.maybe(0.35)
        return f'<div class="{name}">{inner_html}</div>' if is_wrapped else inner_html

    def loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self.maybe(0.5) else text

    def prose(self) -> str:
        inline_html = (
            f" {self.link(1, 4)} {self.text(1, 20)}" if self.maybe(0.2) else ""
        )
        if self.maybe(0.04):
            name = self.chance.choice(["comment", *COMMON_NAMES])
            inline_html += (
                f' <span class="{name}">{self.text(1, 6)}</span> {self.text(1, 20)}'
            )
        return (
            self.text(4, self.chance.choice([30, 80, 300]))
            + inline_html
            + "." * self.maybe(0.85)
        )

    def links(self, min_words: int, max_words: int) -> str:
        if self.maybe(0.6):
            return self.listed(lambda: self.link(min_words, max_words))
        return self.loose(
            self.repeated(lambda: self.link(min_words, max_words) + " | ", 2, 7)
        )

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.text(min_words, max_words)}</a>'

    def listed(self, make_item) -> str:
        tag = self.chance.choice(["ul", "ul", "ol"])
        return (
            f"<{tag}>{self.repeated(lambda: f'<li>{make_item()}</li>', 1, 7)}</{tag}>"
        )

    def text(self, min_words: int, max_words: int) -> str:
        start = self.chance.randrange(len(self.words))
        count = self.chance.randint(min_words, max_words)
        words = (self.words[(start + i) % len(self.words)] for i in range(count))
        return html.escape(" ".join(words))

    def repeated(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.chance.randint(min_count, max_count))
        )

    def some(self, *factories, share: float = 0.45) -> str:
        return "".join(factory() for factory in factories if self.maybe(share))

    def maybe(self, share: float) -> bool:
        return self.chance.random() < share
