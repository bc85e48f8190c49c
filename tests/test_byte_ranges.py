"""Listing folders, reading files as byte ranges, and counting words across their borders."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from partweave.operators.file_words import count_file_words, range_words_fn
from partweave.sources.byte_ranges import byte_ranges, list_files, read_lines, read_ranges


def whole_count(data: bytes) -> Counter:
    """Words of a whole file, by splitting it in one piece."""
    lines = re.split(rb"\r\n|\r|\n", data.removeprefix(b"\xef\xbb\xbf"))
    words = Counter()
    for line in lines if lines[-1] else lines[:-1]:
        if line == b"":
            words[b""] += 1
        elif line.strip(b" "):
            words.update(line.rstrip(b" ").split(b" "))
    return words


def test_ranges_own_every_word_once():
    draw, range_words = random.Random(1), range_words_fn()
    for _ in range(6000):
        data = draw.choice([b"", b"\xef\xbb\xbf"]) + b"".join(
            draw.choices([b" ", b" ", b"a", b"bc", b"\n", b"\r", b"\r\n", b"\t", "é".encode(), b"\xef\xbb\xbf"], k=draw.randint(0, 14)))
        step, found = draw.randint(1, 9), Counter()
        for start in range(0, len(data), step):
            found += range_words(lambda n, at: data[at:at + n], len(data), start, min(start + step, len(data)))
        assert found == whole_count(data), (data, step)


@pytest.fixture()
def folder(scratch):
    files = {"a.txt": b"one two\nthr", ".hidden": b"\xff\x00\xfe", "_b": b"", "e.gz": b"\x1f\x8bnot really packed", "sub/c d+%41.txt": b"ee  four ",
             "sub/_deep/big": bytes(range(256)) * 40}
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "wb") as f:
            f.write(data)
    return f"{scratch}/in", files


def test_listing_holds_every_file(spark, folder):
    root, files = folder
    found = {r["path"]: r["size_bytes"] for r in list_files(spark, root, recursive=True).collect()}
    assert found == {f"file:{root}/{name}": len(data) for name, data in files.items()}
    assert {r["path"] for r in list_files(spark, f"file://{root}", hidden=False).collect()} == {f"file:{root}/a.txt", f"file:{root}/e.gz"}
    with pytest.raises(Exception, match="nowhere"):
        list_files(spark, f"{root}/nowhere").collect()


def test_ranges_give_back_every_byte(spark, folder):
    root, files = folder
    ranges = byte_ranges(list_files(spark, root, recursive=True), 1000)
    blocks = read_ranges(ranges, block_bytes=300).collect()
    back = {}
    for block in sorted(blocks, key=lambda r: (r["path"], r["start"])):
        assert len(block["data"]) == block["length"] <= 300
        back[block["path"]] = back.get(block["path"], b"") + block["data"]
    assert back == {f"file:{root}/{name}": data for name, data in files.items()}


@pytest.mark.parametrize("block_bytes", [1, 300, 1 << 20])
def test_lines_come_whole_from_files_longer_than_a_block(spark, folder, block_bytes):
    root, files = folder
    back = {}
    for row in read_lines(list_files(spark, root, recursive=True).select("path"), block_bytes).collect():
        back.setdefault(row["path"], []).append(row["line"])
    assert back == {f"file:{root}/{name}": (data + b"\n" * (data[-1:] != b"\n")).split(b"\n")[:-1] for name, data in files.items() if data}


@pytest.mark.parametrize("range_bytes", [1, 7, 1 << 20])
def test_words_of_files(spark, folder, range_bytes):
    root, files = folder
    listed = list_files(spark, root, recursive=True).where("path LIKE '%.txt'")
    expected, holders = Counter(), Counter()
    for name, data in files.items():
        if name.endswith(".txt"):
            words = whole_count(data)
            expected += words
            holders.update(words.keys())
    found = {r["word"]: (r["n"], r["file_count"]) for r in count_file_words(listed, range_bytes).collect()}
    assert found == {w.decode(): (n, holders[w]) for w, n in expected.items()}
