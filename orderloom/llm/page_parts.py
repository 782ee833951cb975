"""Common parts of a web page, and the tags and names that identify them."""

from __future__ import annotations

import re
from typing import NamedTuple

ARTICLE = "article"

# Semantic tags for each page part.
TAGS_BY_PART = {
    ARTICLE: ["article", "main"],
    "menu": ["nav"],
    "masthead": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "notice": ["dialog"],
    "form": ["form"],
}

# Words commonly found in each part's class, id and role attributes.
NAMES_BY_PART = {
    ARTICLE: "article content post entry story main text body".split(),
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs topnav pagination pager".split(),
    "masthead": "header masthead top topbar logo brand".split(),
    "footer": "footer foot bottom legal copyright colophon contentinfo".split(),
    "sidebar": "sidebar side aside widget related rail popular recommended complementary".split(),
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay paywall".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo banner adslot".split(),
    "form": "newsletter subscribe signup search login form".split(),
    "share": "share sharing social tags tools actions".split(),
    "comments": "comments comment replies reply discussion responses feedback".split(),
}

# Words that only describe a layout.
NEUTRAL_NAMES = (
    "wrap wrapper container page row col inner box block section layout grid".split()
)

# Ambiguous names that could also be an article's topic, as in ``legal-history``.
COMMON_NAMES = (
    "menu top brand foot bottom legal copyright side related rail popular recommended consent "
    "notice alert search form share sharing social tools actions discussion responses feedback"
).split()

# Class prefixes that categorize or describe an element, as in ``tag-cookies``.
QUALIFIERS = "tag category topic has with no".split()

_PART_BY_TAG = {tag: part for part, tags in TAGS_BY_PART.items() for tag in tags}
_PART_BY_NAME = {name: part for part, names in NAMES_BY_PART.items() for name in names}
_KNOWN_NAMES = frozenset([*_PART_BY_NAME, *NEUTRAL_NAMES])
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Hints(NamedTuple):
    """An element's inferred ``part``. ``may_be_furniture`` flags an ambiguous boilerplate name."""

    words: tuple[str, ...]
    part: str | None
    may_be_furniture: bool


def infer_hints(tag: str, names: str) -> Hints:
    """Infer an element's page part from its tag and names.

    Boilerplate matches take precedence, so ``post-comments`` is not classified as an article.
    """
    all_words = []
    parts = [_PART_BY_TAG.get(tag)]
    may_be_boilerplate = False
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        all_words += words
        has_only_known_words = _KNOWN_NAMES.issuperset(words)
        for word in filter(_PART_BY_NAME.get, words):
            if words[0] in QUALIFIERS or (
                word in COMMON_NAMES and not has_only_known_words
            ):
                may_be_boilerplate |= _PART_BY_NAME[word] != ARTICLE
            else:
                parts.append(_PART_BY_NAME[word])
    part = min(filter(None, parts), key=lambda part: part == ARTICLE, default=None)
    return Hints(tuple(dict.fromkeys(all_words)), part, may_be_boilerplate)
