"""The command line over a real folder of part files (contents made up for the test)."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args, **settings):
    env = dict(os.environ, PYTHONPATH=REPO, **settings)
    return subprocess.run([sys.executable, "-m", "partweave", *args], capture_output=True, text=True,
                          timeout=600, env=env)


def test_merge_parts_command_and_argument_errors():
    root = tempfile.mkdtemp(prefix="partweave-cli-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    for name, data in {"2_a.txt": "z", "2_b.txt": "m", "2_c.txt": "a", "4_1.txt": "p", "4_10.txt": "q"}.items():
        with open(os.path.join(src, name), "w") as fh:
            fh.write(data)
    done = run("merge-parts", src, os.path.join(root, "out"), "3")
    assert done.returncode == 0, done.stderr[-2000:]
    with open(os.path.join(root, "out", "2_abc.log"), "rb") as fh:
        assert fh.read() == b"amz\n"
    assert os.path.exists(os.path.join(root, "out", "_SUCCESS"))
    assert run("merge-parts", src).returncode != 0          # fewer than two arguments
    assert run("merge-parts", src, os.path.join(root, "o2"), "x").returncode != 0  # count not an integer
    assert run("word-chars", src, "two").returncode != 0    # threshold not an integer


def test_generator_commands_write_spec_sized_files():
    root = tempfile.mkdtemp(prefix="partweave-cli-")
    out = os.path.join(root, "gen")
    done = run("generate-numbers", out, "2", "a,b,c", "3", "2")
    assert done.returncode == 0, done.stderr[-2000:]
    with open(os.path.join(out, "1", "2_c.txt"), "rb") as fh:
        assert fh.read() == b"7 7\n8 8\n9 9\n"
    done = run("generate-labels", os.path.join(root, "labels"), "3", "x,y", "")
    assert done.returncode == 0, done.stderr[-2000:]
    with open(os.path.join(root, "labels", "1", "3_y"), "rb") as fh:
        assert fh.read() == b"3_y\n"
    assert run("generate-numbers", out, "two", "a", "3", "2").returncode != 0


def test_split_by_key_command(sf0001):
    root = tempfile.mkdtemp(prefix="partweave-cli-")
    done = run("split-by-key", os.path.join(sf0001, "key_records.parquet"), os.path.join(root, "out"),
               os.path.join(root, "quarantine"), os.path.join(root, "names"))
    assert done.returncode == 0, done.stderr[-2000:]
    assert "wrote" in done.stdout
    assert os.path.exists(os.path.join(root, "out", "A"))


def test_merges_run_without_any_spark_setting():
    root = tempfile.mkdtemp(prefix="partweave-cli-")
    src, conf = os.path.join(root, "in"), os.path.join(root, "conf")
    os.makedirs(src)
    os.makedirs(conf)
    for name in ("1_a.txt", "1_b.txt", "not-a-part.bin"):
        with open(os.path.join(src, name), "w") as fh:
            fh.write(name)
    done = run("merge-glob", src, os.path.join(root, "out"), SPARK_CONF_DIR=conf)
    assert done.returncode == 0, done.stderr[-2000:]
    with open(os.path.join(root, "out", "1"), "rb") as fh:
        assert fh.read() == b"1_a.txt1_b.txt\n"


def test_word_chars_command_reads_every_line_of_a_folder():
    root = tempfile.mkdtemp(prefix="partweave-cli-")
    for name, data in {"a.txt": b"ab ab\r\nab c\rcb", "b.txt": b"c\nc \xff\xff\n"}.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    done = run("word-chars", root, "3")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "[(a,1), (b,1), (c,1)]" in done.stdout
