"""Column expressions for tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. Java's \s covers only a subset of these.
_WHITESPACE_CHARS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\p{Z}"
SEPARATORS = f"[{_WHITESPACE_CHARS}]"

# Matches a token from its first to its last non-punctuation character.
_STRIPPED_TOKEN_PATTERN = (
    rf"(?!\p{{P}})[^{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}\p{{P}}]"
)

# The lookbehind keeps matching time linear for tokens with long internal runs of punctuation.
OUTER_PUNCTUATION = r"\A\p{P}++|(?<!\p{P})\p{P}++\z"


def tokens_of(text: Column | str) -> Column:
    """Lowercase text and split on whitespace, keeping punctuation attached. Null yields an empty array."""
    return split_on_whitespace(F.lower(text))


def tokenize_and_strip_punctuation(text: Column | str) -> Column:
    """Apply the equivalent of `tokens_of` and `strip_punctuation` in a single pass, omitting empty tokens."""
    return F.regexp_extract_all(
        F.coalesce(F.lower(text), F.lit("")), F.lit(_STRIPPED_TOKEN_PATTERN), 0
    )


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on whitespace, preserving case. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def strip_punctuation(token: Column | str) -> Column:
    """Strip leading and trailing punctuation from a token, keeping internal punctuation, symbols and digits."""
    return F.regexp_replace(token, OUTER_PUNCTUATION, "")


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and preserving any byte-order mark."""
    return F.make_valid_utf8(content.cast("string"))


def hash_term(term: Column, n_features: int) -> Column:
    """Hash a term to a feature index: the CRC-32 of its UTF-8 bytes, modulo ``n_features``."""
    return (F.crc32(term.cast("binary")) % n_features).cast("int")
