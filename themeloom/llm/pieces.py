"""Pre-tokenization for byte-level BPE: split text into the pre-tokens within which merges are applied."""

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Byte-level BPE split pattern: contractions, letters, digits, other symbols and whitespace.
PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Letters and digits added in Unicode 15.1 and 16.0. The tokenizers library splits according to Unicode 16.0.
_ADDED_UP_TO_UNICODE_16 = (
    r"Ᲊ-ᲊꟋ-ꟍꟚ-Ƛ\U000105C0-\U000105F3\U00010D40-\U00010D65\U00010D6F-\U00010D85"
    r"\U00010EC2-\U00010EC4\U00011380-\U00011389\U0001138B\U0001138E\U00011390-\U000113B5\U000113B7\U000113D1"
    r"\U000113D3\U000116D0-\U000116E3\U00011BC0-\U00011BE0\U00011BF0-\U00011BF9\U00013460-\U000143FA"
    r"\U00016100-\U0001611D\U00016130-\U00016139\U00016D40-\U00016D6C\U00016D70-\U00016D79\U00018CFF"
    r"\U0001CCF0-\U0001CCF9\U0001E5D0-\U0001E5ED\U0001E5F0-\U0001E5FA\U0002EBF0-\U0002EE5D"
)

_MAX_BMP_CODE_POINT = 0xFFFF


class PreTokenizer:
    """Splits text with `PRETOKENIZER_PATTERN` using Unicode 16.0 classes, keeping ``special_tokens`` intact.

    Letters and digits assigned in later versions count as other symbols, so upgrading ``regex`` does not change
    the tokens. Most texts use only the Basic Multilingual Plane (BMP), where a character class check is a single
    lookup, so they are matched with a separate pattern.
    """

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._basic = _compile_pattern(_MAX_BMP_CODE_POINT)
        self._full = _compile_pattern(sys.maxunicode)

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text, including special tokens. A null text yields an empty list."""
        texts = texts.fill_null("")
        non_bmp_mask = pc.match_substring_regex(texts, r"[\x{10000}-\x{10FFFF}]")
        for text, has_non_bmp in zip(
            texts.to_pylist(), non_bmp_mask.to_pylist(), strict=True
        ):
            pattern = self._full if has_non_bmp else self._basic
            pretokens = []
            for index, segment in enumerate(self._specials.split(text)):
                pretokens += [segment] if index % 2 else pattern.findall(segment)
            yield pretokens


@cache
def _compile_pattern(last_code_point: int) -> re.Pattern:
    """Compile `PRETOKENIZER_PATTERN` with its character classes expanded to ranges up to ``last_code_point``."""
    alphabet = (
        np.arange(last_code_point + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    added_chars = set(re.findall(f"[{_ADDED_UP_TO_UNICODE_16}]", alphabet))

    def to_ranges(char_class: str) -> str:
        matched_chars = regex.findall(char_class, alphabet)
        assigned_chars = [
            char
            for char in matched_chars
            if char in added_chars or unicodedata.category(char) != "Cn"
        ]
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(assigned_chars), lambda entry: ord(entry[1]) - entry[0]
            )
        ]
        return "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)

    return re.compile(
        PRETOKENIZER_PATTERN.format(
            **{name: to_ranges(expr) for name, expr in _CHAR_CLASSES.items()}
        )
    )
