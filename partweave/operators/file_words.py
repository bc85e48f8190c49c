"""Count the words of files of any size, read as ranges of bytes.

A file's lines may be longer than memory, and a range may begin in the middle of a word,
of a line end or of a run of spaces. Each range therefore owns the words, spaces and line
ends that *begin* in it: it passes over what began before, and reads on to the end of what
it has begun. So every word is counted once and whole, and every byte is read at most a few times.

Words follow the rules of :func:`partweave.functions.text.space_tokens` on the lines of
:func:`partweave.functions.text.text_lines`; a byte-order mark at the start of a file is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partweave.sources.byte_ranges import byte_ranges, spread, storage_fn

#: Bytes whose words one step of a task holds in memory.
WORD_RANGE_BYTES = 8 * 1024 * 1024


def range_words_fn() -> Callable:
    """A self-contained function ``(read_at, size, start, stop) -> Counter`` of the words a range owns.

    ``read_at(count, position)`` reads bytes of a file of ``size`` bytes.
    """

    def range_words(read_at, size, start, stop):
        import re
        from collections import Counter
        word_end, spaces_end, mark = re.compile(rb"[ \r\n]"), re.compile(rb"[^ ]"), b"\xef\xbb\xbf"

        def find(pattern, at):
            """The first position from ``at`` on where ``pattern`` matches, or the end of the file."""
            while at < size:
                block = read_at(min(1 << 16, size - at), at)
                found = pattern.search(block)
                if found:
                    return at + found.start()
                at += len(block)
            return size

        def byte(at):
            return read_at(1, at) if at < size else b""

        first = len(mark) if start <= len(mark) and read_at(min(len(mark), size), 0) == mark else 0
        start = max(start, first)
        within = after_word = False  # whether the range begins inside a line, and right behind a word
        if start > first:
            before = byte(start - 1)
            if before == b" ":
                start, within = find(spaces_end, start), True
            elif before == b"\r" and byte(start) == b"\n":
                start += 1
            elif before not in (b"\r", b"\n"):
                start, within, after_word = find(word_end, start), True, True
        if start >= stop:
            return Counter()
        last, more = byte(stop - 1), False  # whether a word follows the spaces at the end
        if last == b" ":
            stop = find(spaces_end, stop)
            more = byte(stop) not in (b"", b"\r", b"\n")
        elif last == b"\r":
            stop += byte(stop) == b"\n"
        elif last != b"\n":
            stop = find(word_end, stop)

        lines = read_at(stop - start, start).replace(b"\r\n", b"\n").replace(b"\r", b"\n").split(b"\n")
        words = Counter()
        for at, line in enumerate(lines):
            ends_open = at == len(lines) - 1
            if not line:
                words[b""] += not ends_open and not (within and at == 0)
                continue
            parts = line.split(b" ")[:-1] if ends_open and more else line.rstrip(b" ").split(b" ") if line.strip(b" ") else []
            words.update(parts[1:] if after_word and at == 0 else parts)
        words += Counter()  # without zeros
        return words

    return range_words


def words_by_file(files: DataFrame, range_bytes: int = WORD_RANGE_BYTES) -> DataFrame:
    """(path, word, n) for the files of a listing (path, size_bytes); a word may come in several rows for a file.

    Bytes that are not UTF-8 become U+FFFD.
    """
    storage, range_words = storage_fn(), range_words_fn()

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for path, size, start, length in zip(*(batch.column(i).to_pylist() for i in range(4))):
                filesystem, name = storage(path)
                with filesystem.open_input_file(name) as file:
                    words = range_words(file.read_at, size, start, start + length)
                if words:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(words), pa.string()),
                         pa.array([w.decode("utf-8", "replace") for w in words], pa.string()),
                         pa.array(list(words.values()), pa.int64())], names=["path", "word", "n"])

    ranges = byte_ranges(files.select("path", "size_bytes").where("size_bytes > 0"), range_bytes)
    return spread(ranges).select("path", "size_bytes", "start", "length").mapInArrow(run, "path string, word string, n long")


def count_file_words(files: DataFrame, range_bytes: int = WORD_RANGE_BYTES) -> DataFrame:
    """Per distinct word: ``n``, how often all files hold it, and ``file_count``, how many files do."""
    per_file = words_by_file(files, range_bytes).groupBy("word", "path").agg(F.sum("n").alias("n"))
    return per_file.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("file_count"))
