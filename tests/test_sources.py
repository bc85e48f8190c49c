"""Scans of real files agree with the listing-table rules."""

from __future__ import annotations

import gzip
import os

import pytest

from partweave.sources.files import read_text_lines, read_whole_files


def make_tree(root):
    # made up for the test: odd line ends, a BOM, an invalid UTF-8 byte, odd and hidden names
    files = {
        "1_a.txt": b"A\r\nB\rC\n",
        "1_b.txt": b"\xef\xbb\xbfbom line",
        "1_c.txt": b"",
        "2_a.txt": b"bad \xff byte",
        "4 x%+_a.txt": b"odd name",
        "_hidden_a.txt": b"skip",
        ".dot_a.txt": b"skip",
        "5_d.log": b"letter d",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(root, "sub"))
    with gzip.open(os.path.join(root, "6_a.txt.gz"), "wb") as fh:
        fh.write(b"zipped")
    return files


def test_whole_file_scan(spark, scratch):
    make_tree(scratch)
    rows = {r["file_name"]: r for r in read_whole_files(spark, scratch).collect()}
    assert set(rows) == {"1_a.txt", "1_b.txt", "1_c.txt", "2_a.txt", "4 x%+_a.txt", "5_d.log", "6_a.txt.gz"}
    assert rows["1_a.txt"]["content"] == "A\r\nB\rC\n"
    assert rows["1_b.txt"]["content"] == "﻿bom line"
    assert rows["1_c.txt"]["content"] == ""
    assert rows["2_a.txt"]["content"] == "bad � byte"
    assert rows["6_a.txt.gz"]["content"] == "zipped"
    assert rows["4 x%+_a.txt"]["path"].endswith("/4 x%+_a.txt")


def test_glob_scan_and_missing_glob(spark, scratch):
    make_tree(scratch)
    names = sorted(r["file_name"] for r in read_whole_files(spark, scratch, glob="*_[a-c].txt").collect())
    assert names == ["1_a.txt", "1_b.txt", "1_c.txt", "2_a.txt", "4 x%+_a.txt"]
    with pytest.raises(FileNotFoundError):
        read_whole_files(spark, scratch, glob="*_[x-z].txt")


def test_line_scan(spark, scratch):
    make_tree(scratch)
    rows = sorted((r["path"].rsplit("/", 1)[1], r["line_no"], r["line"])
                  for r in read_text_lines(spark, scratch).collect())
    assert ("1_a.txt", 1, "A") in rows and ("1_a.txt", 3, "C") in rows
    assert not any(name == "1_c.txt" for name, _, _ in rows)
