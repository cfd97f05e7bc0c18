"""String column expressions: trimming, splitting, word cutting, lengths.

All of these are built-in Spark expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020: what Java's String.trim() removes.
_CONTROL_OR_SPACE = "[\\x{0000}-\\x{0020}]"


def trim_control(col: Column) -> Column:
    """Trim every character up to U+0020 (spaces, tabs, CR, LF) at both ends."""
    return F.regexp_replace(col, f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\\z", "")


def split_all(col: Column, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter, keeping empty and
    trailing pieces: ``c`` delimiters always give ``c + 1`` pieces."""
    return F.split(col, _regex_literal(delimiter), -1)


def split_java(col: Column, delimiter: str) -> Column:
    """Split like Java's ``String.split``: trailing empty pieces are dropped,
    so a string made only of delimiters gives no pieces, while the empty
    string gives one empty piece."""
    pattern = _regex_literal(delimiter)
    stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def words(col: Column) -> Column:
    """Cut text into words at single spaces after removing trailing spaces.

    Adjacent spaces and a leading space give the empty word ''; an empty or
    all-space value gives no words.  Tabs and punctuation stay inside words.
    """
    stripped = F.rtrim(col)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1))


def code_points(col: Column) -> Column:
    """Number of Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.char_length(col)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
