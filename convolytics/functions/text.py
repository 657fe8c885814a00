"""Whitespace stripping, word tokenization and token count estimates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's trim only removes spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTERS = r"\p{L}\p{N}_"
# Words too common to distinguish between groups of conversations.
STOP_WORDS = ("a", "i", "the", "to", "you")
CHARS_PER_TOKEN = 3.3


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and underscores, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def is_content_word(word: Column, stop_words: Sequence[str]) -> Column:
    """Check that a lowercase word is not a stop word. ``stop_words`` may be in any case."""
    return ~word.isin([stop_word.lower() for stop_word in stop_words])


def estimate_token_count(char_count: Column) -> Column:
    """Estimate a text's token count from its length in code points."""
    return F.floor(char_count / CHARS_PER_TOKEN)
