"""Java-compatible string hash and bucket placement.

Java's ``String.hashCode`` folds the UTF-16 code units of a string as
``h = 31 * h + unit`` modulo 2^32. The partitioner this library mirrors masks
the sign bit and takes the result modulo the bucket count. This differs from
Spark's Murmur3 ``hash``, from ``abs`` and from ``pmod``, so it is spelled out
here as a higher-order SQL expression. The fold runs in BIGINT so ANSI mode never
sees an INT overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partweave.functions import col_of
from partweave.functions.text import utf16_units

# 2^32: Java's int arithmetic wraps modulo this value.
TWO_POW_32 = 4294967296
# Mask that clears the sign bit of a 32-bit value.
SIGN_MASK = 2147483647


def java_string_hash(text) -> Column:
    """Unsigned 32-bit Java string hash in [0, 2^32), as BIGINT."""
    units = F.transform(utf16_units(col_of(text)), lambda u: F.conv(u, 16, 10).cast("long"))
    return F.aggregate(units, F.lit(0).cast("long"),
                       lambda h, u: (h * 31 + u) % F.lit(TWO_POW_32))


def java_bucket(text, buckets: int = 10) -> Column:
    """``(hashCode & Integer.MAX_VALUE) % buckets`` of the text, as INT."""
    return ((java_string_hash(text).bitwiseAND(F.lit(SIGN_MASK))) % F.lit(buckets)).cast("int")
