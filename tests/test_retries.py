"""A task that fails part-way and is retried publishes each file once, with the right bytes.

The check runs in a child process whose Spark master allows task retries.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

CHILD = r'''
import hashlib, json, os, sys, tempfile
sys.path.insert(0, os.environ["REPO_ROOT"])
from pyspark.sql import functions as F
from pyspark.sql.functions import udf
from partweave.session import build_session
from partweave.sinks.named_files import write_named_files

spark = build_session("retry-check", master="local[2,3]", shuffle_partitions=2)
spark.sparkContext.setLogLevel("OFF")
out = os.path.join(sys.argv[1], "out")

@udf("string")
def payload(i):
    from pyspark import TaskContext
    if i == 2950 and TaskContext.get().attemptNumber() == 0:
        open(os.environ["RETRY_MARK"], "w").close()
        raise RuntimeError("injected failure on the first attempt")
    return f"{i}\n"

rows = (spark.range(0, 3000, numPartitions=2)
        .select(F.format_string("g%03d", (F.col("id") / 100).cast("int")).alias("name"), "id"))
manifest = write_named_files(rows.withColumn("p", payload("id")), out, "name", "p", ["id"],
                             folder_exists="error", file_exists="error", presorted=True)
result = {r["name"]: [r["rows"], r["md5"]] for r in manifest.collect()}
expected = {}
for g in range(30):
    data = "".join(f"{i}\n" for i in range(g * 100, g * 100 + 100)).encode()
    expected[f"g{g:03d}"] = [100, hashlib.md5(data).hexdigest()]
on_disk = sorted(os.listdir(out))
same_bytes = all(open(os.path.join(out, n), "rb").read()
                 == "".join(f"{i}\n" for i in range(int(n[1:]) * 100, int(n[1:]) * 100 + 100)).encode()
                 for n in on_disk if n.startswith("g"))
print(json.dumps({"manifest_ok": result == expected, "files": on_disk, "same_bytes": same_bytes,
                  "failed_once": os.path.exists(os.environ["RETRY_MARK"])}))
'''


def test_retried_task_publishes_each_file_once():
    scratch = tempfile.mkdtemp(prefix="partweave-retry-")
    script = os.path.join(scratch, "child.py")
    with open(script, "w") as fh:
        fh.write(CHILD)
    env = dict(os.environ, REPO_ROOT=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
               RETRY_MARK=os.path.join(scratch, "failed-once"))
    proc = subprocess.run([sys.executable, script, scratch], capture_output=True, text=True,
                          timeout=600, env=env)
    lines = [x for x in proc.stdout.splitlines() if x.startswith("{")]
    assert proc.returncode == 0 and lines, proc.stderr[-3000:]
    report = json.loads(lines[-1])
    assert report["failed_once"]  # the first attempt really failed and was retried
    assert report["manifest_ok"]
    assert report["same_bytes"]
    assert report["files"] == ["_SUCCESS"] + [f"g{g:03d}" for g in range(30)]


def test_a_repeated_batch_of_the_split_counts_once(spark, scratch):
    """A batch that was stopped after writing files runs again with the same number."""
    from partweave.streaming.jobs import join_segments, split_by_key_batch
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    records = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "record_id long, k string, body string")
    later = spark.createDataFrame([(3, "a", "z")], "record_id long, k string, body string")
    for batch, number in ((records, 0), (records, 0), (later, 1), (later, 1)):
        split_by_key_batch(state, out)(batch, number)
    joined = os.path.join(scratch, "joined")
    join_segments(spark, state, joined)
    assert {name: open(os.path.join(joined, name)).read() for name in ("a", "b")} == {"a": "x\nz\n", "b": "y\n"}
