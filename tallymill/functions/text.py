"""Column expressions for tokenizing text and classifying words and characters. A character is a Unicode code point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode general categories of the character classes.
SPACE = r"\p{Z}"
DIGIT = r"\p{Nd}"
LETTER = r"\p{L}"


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines on LF, CRLF or CR. A trailing line terminator doesn't add an empty line."""
    # Most texts only need splitting on LF, and a single literal character bypasses the regex engine.
    lines = F.when(text.contains("\r"), F.split(text, "\r\n?|\n")).otherwise(
        F.split(text, "\n")
    )
    return F.when(
        F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)
    ).otherwise(lines)


def tokens(line: Column) -> Column:
    """Split ``line`` on single spaces, following the semantics of Java's ``String.split(" ")``.

    Leading and interior empty tokens are kept and trailing ones are dropped, so an all-space line has no
    tokens. An empty line has one empty token.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed != "") | (line == ""), F.split(trimmed, " ")).otherwise(
        F.array()
    )


def token_count(line: Column) -> Column:
    """Count the :func:`tokens` in ``line`` without materializing the array."""
    trimmed = F.rtrim(line)
    return F.when(
        (trimmed != "") | (line == ""), _count_ascii_spaces(trimmed) + 1
    ).otherwise(0)


def non_space_count(line: Column) -> Column:
    """Count the characters that aren't Unicode separators. Tabs are counted; no-break spaces are not."""
    # Space is the only ASCII separator, so most lines can skip the regex.
    is_ascii = F.length(line) == F.octet_length(line)
    non_ascii_spaces = F.when(is_ascii, 0).otherwise(
        F.regexp_count(line, F.lit(f"[[^ -~]&&{SPACE}]"))
    )
    return F.length(line) - _count_ascii_spaces(line) - non_ascii_spaces


def digit_count(line: Column) -> Column:
    """Count the decimal digits in ``line``, in any script."""
    return F.regexp_count(line, F.lit(DIGIT))


def character_class(character: Column) -> Column:
    """Classify ``character`` as ``space``, ``digit``, ``letter`` or ``other``."""
    return (
        F.when(character.rlike(SPACE), "space")
        .when(character.rlike(DIGIT), "digit")
        .when(character.rlike(LETTER), "letter")
        .otherwise("other")
    )


def is_word_of_length(token: Column, length: int) -> Column:
    """Return whether ``token`` has ``length`` characters and both starts and ends with a letter."""
    return (F.length(token) == length) & token.rlike(rf"(?s)\A(?={LETTER}).*{LETTER}\z")


def _count_ascii_spaces(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
