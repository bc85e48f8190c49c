"""Column expressions over text: tokens, lines, characters and UTF-16 units.

Tokens follow Java's ``String.split(" ")``: only U+0020 separates, leading and
inner empty tokens are kept as '', trailing empty tokens are dropped, an empty
line is one empty token and a line of spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partweave.functions import col_of


def space_tokens(line) -> Column:
    """ARRAY<STRING> of the line's tokens split at single spaces; NULL for a NULL line."""
    c = col_of(line)
    trimmed = F.rtrim(c)  # Spark's rtrim removes trailing U+0020 only
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def text_lines(content) -> Column:
    """ARRAY<STRING> of the lines of a text, cut at LF, CR LF or a lone CR.

    Terminators are removed; text after the last terminator is a line only if
    it is not empty, so '' gives no lines and two terminators in a row give an
    empty line.
    """
    parts = F.split(col_of(content), r"\r\n|\r|\n", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def code_points(word) -> Column:
    """ARRAY<STRING> of the word's characters as Unicode code points ('' gives [])."""
    c = col_of(word)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, ""))


def utf16_units(text) -> Column:
    """ARRAY<STRING> of the text's UTF-16 code units as four upper-case hex digits.

    A character above U+FFFF gives its two surrogate units.
    """
    return F.regexp_extract_all(F.hex(F.encode(col_of(text), "UTF-16BE")), F.lit(".{4}"), 0)


def utf16_unit_count(text) -> Column:
    """Number of UTF-16 code units of a text (code points plus one per supplementary character)."""
    c = col_of(text)
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("long")
