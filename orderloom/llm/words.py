"""Word tokenization and shingling for the text matching operators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence

_ASCII_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Punctuation and spaces from Latin-1, the General Punctuation block and CJK.
_UNICODE_PUNCTUATION = r" ¡«·»¿ -⁯　-〃〈-】！-／：-？｡-･"
# Scripts without spaces: Thai, Lao, Myanmar, Khmer, kana and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿" r"豈-﫿ｦ-ﾟ\U00020000-\U0003ffff"
_WORD_BREAK_PATTERN = re.compile(f"[{_UNICODE_PUNCTUATION}{_UNSPACED_SCRIPT_RANGES}]")
_IS_PUNCTUATION = re.compile(f"[{_UNICODE_PUNCTUATION}]").match


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into lowercase words on punctuation and whitespace.

    In scripts written without spaces, each character is treated as a word.
    """
    if not text.isascii():
        text = _WORD_BREAK_PATTERN.sub(
            _replace_word_break, text.decode(errors="replace").lower()
        ).encode()
    return text.lower().translate(_ASCII_PUNCTUATION_TO_SPACE).split()


def generate_shingles(
    words: Sequence[bytes], shingle_size: int
) -> Iterable[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(shingle_size)))


def _replace_word_break(found: re.Match) -> str:
    return " " if _IS_PUNCTUATION(found[0]) else f" {found[0]} "
