"""Tokenisers and text measures as JVM-side column expressions.

Three word-splitting rules are in use and they give different counts:

* ``white_space_words``: lower-case, split on runs of space, tab, line feed,
  carriage return and form feed; punctuation stays attached to the word.
* ``non_word_tokens``: split on runs of anything but ASCII letters, digits and
  underscore; case is kept, so accented letters and ``ß`` split words.
* ``single_space_tokens``: split on each single space after removing trailing
  spaces; doubled and leading spaces give empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words for the white-space rule.
WHITE_SPACE = r"[ \t\n\r\f]+"
# Anything that is not an ASCII word character.
NON_WORD = r"[^A-Za-z0-9_]+"
# Trailing characters stripped from a hashtag: not a letter, digit or underscore.
HASHTAG_TAIL = r"[^\p{L}\p{N}_]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def white_space_words(line: Column | str) -> Column:
    """Lower-cased tokens split on white space, empty tokens removed."""
    tokens = F.split(F.lower(_col(line)), WHITE_SPACE, -1)
    return F.filter(tokens, lambda t: t != F.lit(""))


def non_word_tokens(line: Column | str) -> Column:
    """Case-kept tokens split on non-word characters, empty tokens removed."""
    tokens = F.split(_col(line), NON_WORD, -1)
    return F.filter(tokens, lambda t: t != F.lit(""))


def single_space_tokens(line: Column | str) -> Column:
    """Tokens split on each single space once trailing spaces are removed.

    Tabs stay inside tokens; an empty line gives one empty token. Lines made
    only of spaces must be dropped by the caller (they would give one token).
    """
    return F.split(F.rtrim(_col(line)), " ", -1)


def only_spaces(line: Column | str) -> Column:
    """True for a non-empty line made only of spaces."""
    return _col(line).rlike("^ +$")


def code_points(text: Column | str) -> Column:
    """Number of Unicode code points (not UTF-16 units)."""
    return F.char_length(_col(text))


def hashtags(text: Column | str) -> Column:
    """Distinct hashtags of a post.

    Tokens split on white space that start with ``#`` and have at least one
    more character, lower-cased, with trailing non-word characters removed.
    """
    tokens = F.split(_col(text), WHITE_SPACE, -1)
    tags = F.filter(tokens, lambda t: t.rlike("^#."))
    cleaned = F.transform(tags, lambda t: F.regexp_replace(F.lower(t), HASHTAG_TAIL, ""))
    return F.array_distinct(cleaned)
