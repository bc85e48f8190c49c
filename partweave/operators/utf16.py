"""Decode UTF-16 files that come in blocks, and tell which of them are not valid.

A block may end between the two bytes of a unit or between the two units of a character
above U+FFFF. The decoder keeps what is left over for the next block of the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECODED = "path string, start long, data binary, char_count long, valid boolean"


def utf16_to_utf8(blocks: DataFrame) -> DataFrame:
    """(path, start, data, char_count, valid): the blocks of UTF-16BE files in UTF-8.

    ``blocks`` (path, start, data) holds the blocks of a file one after the other, the
    first with ``start`` 0. An odd number of bytes or an unpaired surrogate gives a row
    that is not valid; what follows in that file is left out. Nothing is added, dropped or
    normalised: a U+FEFF stays. Null data gives null.
    """

    def run(batches):
        import codecs

        import pyarrow as pa
        new_decoder = codecs.getincrementaldecoder("utf-16-be")
        decoder, last = None, ("", 0)

        def rows(found):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.bool_()))],
                names=["path", "start", "data", "char_count", "valid"])

        def decode(path, start, data, final):
            nonlocal decoder
            try:
                text = decoder.decode(data, final)
                return path, start, text.encode(), len(text), True
            except UnicodeDecodeError:
                decoder = None
                return path, start, b"", 0, False

        def end():
            """A row for the file read last if it stops in the middle of a character."""
            return [r for r in [decode(*last, b"", True)] if not r[4]] if decoder else []

        for batch in batches:
            for path, start, data in zip(*(batch.column(i) for i in range(3))):
                path, start, found = path.as_py(), start.as_py(), []
                if start == 0:
                    found, decoder = end(), new_decoder()
                if not data.is_valid:
                    decoder = None
                    found.append((path, start, None, None, None))
                elif decoder:
                    data = data.as_py()
                    found.append(decode(path, start, data, False))
                    last = path, start + len(data)
                if found:
                    yield rows(found)
        if found := end():
            yield rows(found)

    return blocks.select("path", F.col("start").cast("long"), "data").mapInArrow(run, DECODED)


def file_states(decoded: DataFrame) -> DataFrame:
    """(path, state, char_count) of each file: 'converted', 'invalid' or 'unreadable'; only the first has a count."""
    # a file that was listed twice has equal rows
    state = (F.when(F.bool_or(F.col("valid").isNull()), "unreadable").when(F.bool_and("valid"), "converted").otherwise("invalid"))
    files = (decoded.select("path", "start", "char_count", "valid").distinct()
             .groupBy("path").agg(state.alias("state"), F.sum("char_count").alias("char_count")))
    return files.withColumn("char_count", F.when(F.col("state") == "converted", F.col("char_count")))
