"""Column expressions for text: the word tokenizer, word normalisation, paths.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the token path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word token: a chain of runs placed back to back. A run is letters (each with
# its combining marks) where a single ' or ’ or . may join two letters; or
# digits where a single ' ’ . , or ; may join two digits; or an underscore.
# Letters in a row are taken in one step, not in one step each. The possessive
# quantifiers keep Java's regex engine from deep backtracking on very long lines.
TOKEN_PATTERN = r"(?:\p{L}[\p{L}\p{M}]*+(?:['’.]\p{L}[\p{L}\p{M}]*+)*+|\p{Nd}++(?:['’.,;]\p{Nd}++)*+|_++)++"

# The same token rule for engines without possessive quantifiers (RE2).
TOKEN_PATTERN_RE2 = r"(?:\p{L}\p{M}*(?:['’.]\p{L}\p{M}*)*|\p{Nd}(?:['’.,;]\p{Nd})*|_)+"

# Normalised word for vocabulary comparison: the first run of ASCII letters
# and ASCII apostrophes.
NORMAL_WORD_PATTERN = r"[a-z']+"


def word_tokens(text: Column) -> Column:
    """Array of lower-case word tokens of ``text`` (null text gives null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def spelled_tokens(text: Column) -> Column:
    """The tokens of ``word_tokens`` as the text spells them, upper case kept."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def normalize_word(word: Column) -> Column:
    """First ASCII letter/apostrophe run of a word, or null when there is none."""
    return F.regexp_substr(word, F.lit(NORMAL_WORD_PATTERN))


def percent_decode(value: Column) -> Column:
    """Decode %XX escapes of a path segment; a literal '+' stays a '+'."""
    return F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def path_segment(path: Column, from_end: int) -> Column:
    """The path segment ``from_end`` places from the end (1 is the file name), null if the path has fewer."""
    parts = F.split(path, "/")
    return F.nullif(F.try_element_at(parts, F.lit(-from_end)), F.lit(""))
