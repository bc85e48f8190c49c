"""Column expressions over file paths and part-file names.

A part file is named ``<chunk>_<part>.<ext>``. Two ways of reading that name
exist:

- the *strict* parse splits the base name at every ``_``, drops empty fields
  at the end only, and accepts exactly two fields; the part loses its last
  extension;
- the *lenient* key cuts the whole path at its first ``_`` and keeps what
  follows the last ``/``, so an underscore in a folder name decides the key.

All functions return Columns and run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partweave.functions import col_of

# Separator between chunk and part in a part-file name.
PART_SEPARATOR = "_"
# Suffix of the merged output file of a chunk in the main merge job.
MERGED_SUFFIX = "_abc.log"
# Suffix of a UTF-16 output file.
UTF16_SUFFIX = ".txt"
# Base names matched by the letter-part glob *_[a-c].txt, as a regular expression.
LETTER_GLOB_REGEX = r"_[abc]\.txt\z"


def basename(path) -> Column:
    """Text after the last ``/`` or ``\\`` of a path (the whole path if neither occurs)."""
    return F.regexp_extract(col_of(path), r"[^/\\]*\z", 0)


def folder(path) -> Column:
    """The path up to and including its last ``/`` ('' when there is none)."""
    return F.regexp_extract(col_of(path), r"\A.*/", 0)


def is_hidden(name) -> Column:
    """True for base names Hadoop-style readers skip: those starting with ``_`` or ``.``."""
    c = col_of(name)
    return c.startswith("_") | c.startswith(".")


def strip_extension(name) -> Column:
    """Drop the last ``.`` and what follows it; a name with no ``.`` is unchanged."""
    return F.regexp_replace(col_of(name), r"\.[^.]*\z", "")


def name_fields(name) -> Column:
    """The ``_``-separated fields of a base name, with empty fields at the end dropped.

    Leading and inner empty fields stay. A name made only of underscores has no
    fields; the empty name has one empty field.
    """
    c = col_of(name)
    trimmed = F.regexp_replace(c, r"_+\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, PART_SEPARATOR)))


def field_count(name) -> Column:
    """Number of fields :func:`name_fields` keeps, as INT."""
    return F.size(name_fields(name)).cast("int")


def is_valid_part_name(name) -> Column:
    """True when the strict parse accepts the base name (exactly two fields)."""
    return field_count(name) == 2


def strict_chunk(name) -> Column:
    """Chunk id of a valid name (first field); NULL for invalid names."""
    fields = name_fields(name)
    return F.when(F.size(fields) == 2, fields.getItem(0))


def strict_part(name) -> Column:
    """Part id of a valid name (second field without its last extension); NULL otherwise."""
    fields = name_fields(name)
    return F.when(F.size(fields) == 2, strip_extension(fields.getItem(1)))


def lenient_key(path) -> Column:
    """Path up to its first ``_`` (all of it if none), then what follows the last ``/``."""
    return F.substring_index(F.substring_index(col_of(path), PART_SEPARATOR, 1), "/", -1)


def output_file_name(key, suffix: str = "") -> Column:
    """Output file name: the key followed by a fixed suffix."""
    return F.concat(col_of(key), F.lit(suffix))


def matches_letter_glob(name) -> Column:
    """Base name matches ``*_[a-c].txt`` and is not hidden."""
    c = col_of(name)
    return c.rlike(LETTER_GLOB_REGEX) & ~is_hidden(c)


def is_unsafe_name(key) -> Column:
    """True when a key cannot name an output file; written as simple predicates so
    Parquet scans can use them."""
    c = col_of(key)
    return c.isNull() | (c == "") | c.isin(".", "..") | c.contains("/")


def unsafe_name_reason(key) -> Column:
    """Why a key cannot name an output file: 'null', 'empty', 'dot', 'slash', else NULL."""
    c = col_of(key)
    return (F.when(c.isNull(), F.lit("null"))
            .when(c == "", F.lit("empty"))
            .when(c.isin(".", ".."), F.lit("dot"))
            .when(c.contains("/"), F.lit("slash")))
