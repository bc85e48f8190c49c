"""Column expressions: names, text, hashes and encodings.

Each function takes column names or Columns and returns a Column, so it can be
used in ``select``/``where`` and stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c
