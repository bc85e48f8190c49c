"""Streaming digests and the staged named-file writer.

Many jobs produce one *file* per group of rows: the merged text of a chunk, the
records of a routing key, a generated part file. Building such a file as one
Spark string value would hold the whole file in memory and stop at 2 GB. Here
Spark partitions the rows by file and sorts them within partitions; one
``mapInArrow`` pass then streams each partition. It finds where files begin and hands
all bytes between two beginnings on at once, straight from the Arrow buffer. Memory stays
at one Arrow batch (bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``).

Three entry points share that pass:

- :func:`stream_digest` returns, per group, the number of rows used, the byte
  size and the md5 of the concatenation, without writing anything (lazy);
- :func:`digest_slices` does the same for groups cut into slices; the slices are
  written to a scratch folder so that they can be hashed in order;
- :func:`write_named_files` also writes each group to ``<out>/<name>`` with a
  commit protocol that is safe when tasks are retried or executors are lost.

Commit protocol of :func:`write_named_files`:

1. Each task attempt writes under ``<out>/_temporary/<run>/<task attempt>/``
   with short generated names and returns manifest rows (name, staged path,
   size, md5).
2. The manifest is written as a Parquet table under the shared folder with
   Spark's own committer, so only rows of successful attempts survive.
3. A second distributed pass renames the staged files of the manifest into place.
   A rename retried after success finds its target in place and passes.
4. ``_SUCCESS`` is written when asked, and the run's staging folder is removed.

The function runs the write once and returns the materialised manifest, so
later actions on the result never write again. Names that are NULL, empty,
``.``, ``..`` or contain ``/`` or NUL are rejected. A name longer than the
255-byte limit common to file systems is stored under a shortened name (a
prefix plus a hash); the manifest records both.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partweave.session import new_work_dir, store_table

# Longest file-name component, in UTF-8 bytes, that common file systems accept.
MAX_NAME_BYTES = 255

_DIGEST_FIELDS = [("rows", T.LongType()), ("size_bytes", T.LongType()), ("md5", T.StringType()),
                  ("stored_name", T.StringType()), ("staged", T.StringType())]


def _output_schema(df: DataFrame, keys: Sequence[str]) -> T.StructType:
    fields = [df.schema[k] for k in keys]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields]
                        + [T.StructField(n, t, True) for n, t in _DIGEST_FIELDS])


def stored_name_fn(max_name_bytes: int = MAX_NAME_BYTES):
    """The rule mapping an output name to the file name stored on disk (self-contained).

    Unsafe names raise ValueError; names longer than ``max_name_bytes`` UTF-8
    bytes keep a prefix and gain ``~`` plus 16 hex digits of their SHA-1.
    """

    def stored_name(name):
        import hashlib
        if not isinstance(name, str) or name in ("", ".", "..") or "/" in name or "\x00" in name:
            raise ValueError(f"unsafe output file name: {name!r}")
        raw = name.encode("utf-8")
        if len(raw) <= max_name_bytes:
            return name
        tag = hashlib.sha1(raw).hexdigest()[:16]
        head = raw[: max_name_bytes - 17].decode("utf-8", errors="ignore")
        return f"{head}~{tag}"

    return stored_name


def storable_name(name: Column | str, max_name_bytes: int = MAX_NAME_BYTES) -> Column:
    """A name that every common file system takes, as a column expression.

    Names up to ``max_name_bytes`` UTF-8 bytes stay; longer ones are cut there and end in
    ``~`` plus 16 hex digits of their SHA-1.
    """
    c = F.col(name) if isinstance(name, str) else name
    whole = F.regexp_replace(F.make_valid_utf8(F.substring(c.cast("binary"), 1, max_name_bytes - 17).cast("string")),
                             "\uFFFD+$", "")  # a character cut in two is left out
    return F.when(F.octet_length(c) <= max_name_bytes, c).otherwise(
        F.concat(whole, F.lit("~"), F.substring(F.sha1(c.cast("binary")), 1, 16)))


def _group_writer(n_keys: int, *, skip_repeats: bool, has_distinct: bool = False,
                  file_terminator: bytes = b"", staging_root: str | None = None,
                  target_root: str | None = None, never_overwrite: bool = False,
                  folder_key: int | None = None,
                  whole_key: int | None = None):
    """Build the per-partition function; it is self-contained so it ships by value.

    Without ``staging_root`` nothing is written. Without ``target_root`` only the slices of
    cut groups are: whole groups need no file to be hashed.
    """
    stored_name = stored_name_fn()

    def run(batches):
        import hashlib

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyarrow import fs as pafs

        filesystem = target_path = task_dir = None
        if staging_root is not None:
            from pyspark import TaskContext
            filesystem, staging_path = pafs.FileSystem.from_uri(staging_root)
            if target_root is not None:
                target_path = pafs.FileSystem.from_uri(target_root)[1]
            ctx = TaskContext.get()
            attempt = ctx.taskAttemptId() if ctx is not None else 0
            task_dir = f"{staging_path}/attempt-{attempt}"
            filesystem.create_dir(task_dir, recursive=True)

        done, group, opened = [], None, 0

        def start(key):
            nonlocal group, opened
            group = {"key": key, "hash": hashlib.md5(), "size": 0, "rows": 0, "stream": None, "stored": None,
                     "staged": None}
            if filesystem is None or (target_path is None and key[whole_key]):
                return
            opened += 1
            group["staged"] = f"{task_dir}/{opened}"
            if target_path is not None:
                name = stored_name(key[0])
                if folder_key is not None:
                    name = f"{stored_name(str(key[folder_key]))}/{name}"
                target = f"{target_path}/{name}"
                if never_overwrite and filesystem.get_file_info(target).type != pafs.FileType.NotFound:
                    raise FileExistsError(f"output file already exists: {target}")
                group["stored"] = name
            group["stream"] = filesystem.open_output_stream(group["staged"], compression=None)

        def emit(data):
            if len(data):
                group["hash"].update(data)
                group["size"] += len(data)
                if group["stream"] is not None:
                    group["stream"].write(data)

        def finish():
            if group is None:
                return
            if whole_key is None or group["key"][whole_key]:
                emit(file_terminator)
            if group["stream"] is not None:
                group["stream"].close()
            done.append([*group["key"], group["rows"], group["size"], group["hash"].hexdigest(), group["stored"],
                         group["staged"]])

        def differs(column, last):
            """Whether each row's value differs from the one before it; nulls are equal."""
            out = np.empty(len(column), bool)
            out[0] = column[0].as_py() != last
            now, before = column.slice(1), column.slice(0, len(column) - 1)
            unlike = pc.fill_null(pc.not_equal(now, before), False)
            out[1:] = pc.or_(unlike, pc.xor(now.is_null(), before.is_null())).to_numpy(zero_copy_only=False)
            return out

        def flush(schema):
            fields = [(schema.field(i).name, schema.field(i).type) for i in range(n_keys)]
            fields += [("rows", pa.int64()), ("size_bytes", pa.int64()), ("md5", pa.string()),
                       ("stored_name", pa.string()), ("staged", pa.string())]
            columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*done), fields)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

        schema = mark = None
        for batch in batches:
            if not batch.num_rows:
                continue
            schema, payload = batch.schema, batch.column(n_keys)
            begins = np.zeros(batch.num_rows, bool)
            for i in range(n_keys):
                begins |= differs(batch.column(i), group["key"][i] if group else None)
            begins[0] |= group is None
            used = begins
            if skip_repeats:
                marks = batch.column(n_keys + 1) if has_distinct else payload
                used = begins | differs(marks, mark)
                mark = marks[-1].as_py()
                if not used.all():
                    payload = payload.filter(pa.array(used))
            else:
                used = np.ones(batch.num_rows, bool)
            if not len(payload):
                continue
            _, places, data = payload.buffers()
            places = np.frombuffer(places, np.int32)[payload.offset:payload.offset + len(payload) + 1]
            firsts = np.flatnonzero(begins[used])  # rows that begin a group are always used
            starts = dict(zip(firsts.tolist(), np.flatnonzero(begins).tolist()))
            edges = sorted({0, *starts, len(payload)})
            for lo, hi in zip(edges, edges[1:]):
                if lo in starts:
                    finish()
                    start([batch.column(i)[starts[lo]].as_py() for i in range(n_keys)])
                group["rows"] += hi - lo
                if places[hi] > places[lo]:
                    emit(memoryview(data)[places[lo]:places[hi]])
            if len(done) >= 4096:
                yield flush(schema)
        finish()
        if done:
            yield flush(schema)

    return run


def _prepare(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Column | str,
             row_terminator: bytes, num_partitions: int | None, presorted: bool,
             distinct_on: str | None) -> DataFrame:
    """Keys, payload and, if asked for, the column whose repeats are skipped, in the order to write.

    What is computed from other columns is computed after the shuffle, so contents move once.
    """
    data = df
    if not presorted:
        data = data.repartition(num_partitions, *keys) if num_partitions else data.repartition(*keys)
        names = [o if isinstance(o, str) else f"__order{i}" for i, o in enumerate(order)]
        data = data.withColumns({n: o for n, o in zip(names, order) if not isinstance(o, str)})
        data = data.sortWithinPartitions(*keys, *names)
    body = F.coalesce((F.col(payload) if isinstance(payload, str) else payload).cast("binary"), F.lit(b""))
    if row_terminator:
        body = F.concat(body, F.lit(row_terminator))
    mark = [F.col(distinct_on).alias("__distinct")] if distinct_on is not None else []
    return data.select(*keys, body.alias("__payload"), *mark)


def stream_digest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Column | str, *,
                  skip_repeats: bool = False, file_terminator: bytes = b"",
                  row_terminator: bytes = b"", distinct_on: str | None = None) -> DataFrame:
    """Per group of ``keys``: rows used, byte size and md5 of the ordered concatenation.

    Rows are concatenated in ``order`` (ties broken arbitrarily, so make the order
    total). With ``skip_repeats`` a row equal to the previous row of its group is
    left out, which together with ordering by the payload gives the distinct
    payloads in order. ``distinct_on`` compares that column instead of the
    payload (ordering by it first makes it a distinct-by-column). ``file_terminator``
    ends every group, ``row_terminator`` every row. Lazy: nothing runs until an action.
    Each group is sorted by one task; use :func:`digest_slices` where groups may be large.
    """
    data = _prepare(df, keys, order, payload, row_terminator, None, False, distinct_on)
    fn = _group_writer(len(keys), skip_repeats=skip_repeats or distinct_on is not None,
                       has_distinct=distinct_on is not None, file_terminator=file_terminator)
    return data.mapInArrow(fn, _output_schema(df, keys)).drop("stored_name", "staged")


def digest_slices(df: DataFrame, name: str, payload: Column | str, order: Sequence[Column | str], *,
                  distinct_on: str | None = None, file_terminator: bytes = b"",
                  row_terminator: bytes = b"") -> DataFrame:
    """As :func:`stream_digest` with the key ``name``, for rows that carry ``slice`` and ``whole``.

    Groups of one slice are hashed as they stream by. The slices of cut groups are written to
    a scratch folder under the shared folder, hashed in order, and removed. Runs when
    called; the result is read back from a table.
    """
    spark = df.sparkSession
    scratch, keys = new_work_dir(spark, "digest"), [name, "slice", "whole"]
    mark = None if isinstance(payload, str) and distinct_on == payload else distinct_on
    fn = _group_writer(len(keys), skip_repeats=distinct_on is not None, has_distinct=mark is not None,
                       file_terminator=file_terminator, staging_root=scratch, whole_key=2)
    filesystem, root = _fs(scratch)
    filesystem.create_dir(root, recursive=True)
    try:
        manifest = store_table(_prepare(df, keys, order, payload, row_terminator, None, False, mark)
                               .mapInArrow(fn, _output_schema(df, keys)), "manifest")
        return _join_slices(manifest, keys, scratch, file_terminator, write=False).drop(
            "slice", "whole", "stored_name", "staged")
    finally:
        filesystem.delete_dir(root)


def _join_slices(manifest: DataFrame, keys: Sequence[str], staging: str, file_terminator: bytes,
                 write: bool, join_by: tuple[str, int] | None = None) -> DataFrame:
    """The manifest with one row per group: slices of cut groups are joined in order.

    ``join_by`` (an INT key column, partitions) names the partition that joins each group.
    """
    group = [k for k in keys if k not in ("slice", "whole")]
    cut = manifest.where(~F.col("whole"))
    if cut.isEmpty():
        return manifest
    cut = cut.repartitionById(join_by[1], join_by[0]) if join_by else cut.repartition(*group)
    cut = cut.sortWithinPartitions(*group, "slice")
    fn = _assemble_fn(len(keys), keys.index("slice"), staging, file_terminator, write)
    return manifest.where("whole").unionByName(store_table(cut.mapInArrow(fn, manifest.schema), "manifest"))


def _fs(uri: str):
    from pyarrow import fs as pafs
    return pafs.FileSystem.from_uri(uri)


def _assemble_fn(n_keys: int, slice_key: int, staging_root: str, file_terminator: bytes, write: bool):
    """Concatenate the slice files of each cut group, in slice order, into one staged file.

    With ``write`` off the slices are only hashed.
    """

    def run(batches):
        import hashlib

        import pyarrow as pa
        from pyarrow import fs as pafs
        from pyspark import TaskContext
        filesystem, staging_path = pafs.FileSystem.from_uri(staging_root)
        ctx = TaskContext.get()
        task_dir = f"{staging_path}/assemble-{ctx.taskAttemptId() if ctx is not None else 0}"
        filesystem.create_dir(task_dir, recursive=True)
        out = {"cols": None, "rows": []}
        current = {"group": None}

        def emit(data):
            current["hash"].update(data)
            current["size"] += len(data)
            if write:
                current["stream"].write(data)

        def close():
            if current["group"] is None:
                return
            emit(file_terminator)
            if write:
                current["stream"].close()
            out["rows"].append(current["key"][:slice_key] + [0, True] + current["key"][slice_key + 2:]
                               + [current["rows"], current["size"], current["hash"].hexdigest(),
                                  current["stored"], current["staged"]])
            current["group"] = None

        seq = 0
        for batch in batches:
            if out["cols"] is None:
                out["cols"] = batch.schema
            cols = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            for r in range(batch.num_rows):
                row = [c[r] for c in cols]
                key = row[:n_keys]
                rows, staged_seg, stored = row[n_keys], row[n_keys + 4], row[n_keys + 3]
                group = key[:slice_key] + key[slice_key + 2:]
                if group != current["group"]:
                    close()
                    seq += 1
                    staged = f"{task_dir}/{seq}"
                    current.update(group=group, key=key, rows=0, size=0, hash=hashlib.md5(), stored=stored,
                                   staged=staged,
                                   stream=filesystem.open_output_stream(staged, compression=None) if write else None)
                with filesystem.open_input_stream(staged_seg, compression=None) as src:
                    while True:
                        block = src.read(1 << 20)
                        if not block:
                            break
                        emit(block)
                current["rows"] += rows
        close()
        if out["rows"]:
            schema = out["cols"]
            columns = list(zip(*out["rows"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(col), type=schema.field(i).type) for i, col in enumerate(columns)],
                schema=schema)

    return run


def _commit_fn(target_root: str, replace: bool):
    def run(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs
        filesystem, target_path = pafs.FileSystem.from_uri(target_root)
        moved = 0
        seen = 0
        for batch in batches:
            seen += batch.num_rows
            staged_list = batch.column(0).to_pylist()
            names = batch.column(1).to_pylist()
            for staged, name, size in zip(staged_list, names, batch.column(2).to_pylist()):
                target = f"{target_path}/{name}"
                there = filesystem.get_file_info(target)
                target_there = there.type != pafs.FileType.NotFound
                if filesystem.get_file_info(staged).type == pafs.FileType.NotFound:
                    if not target_there or there.size != size:
                        raise FileNotFoundError(f"staged file lost before commit: {staged}")
                    moved += 1  # an earlier attempt of this task already moved it
                    continue
                if target_there and not replace:
                    raise FileExistsError(f"output file already exists: {target}")
                if "/" in name:
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                try:
                    filesystem.move(staged, target)  # replaces the old file atomically where allowed
                except OSError:
                    if not target_there:
                        raise
                    filesystem.delete_file(target)  # stores that refuse to rename over a file
                    filesystem.move(staged, target)
                moved += 1
        yield pa.RecordBatch.from_arrays([pa.array([moved], pa.int64()), pa.array([seen], pa.int64())],
                                         names=["moved", "seen"])
    return run


def write_named_files(df: DataFrame, out_dir: str, name: str, payload: Column | str,
                      order: Sequence = (), *, keys: Sequence[str] | None = None,
                      skip_repeats: bool = False, file_terminator: bytes = b"",
                      row_terminator: bytes = b"", folder_exists: str = "error",
                      file_exists: str = "error", publish_success: bool = True,
                      join_by: tuple[str, int] | None = None, num_partitions: int | None = None,
                      presorted: bool = False, distinct_on: str | None = None,
                      folder: str | None = None,
                      sliced: bool = False) -> DataFrame:
    """Write one file ``<out_dir>/<name>`` per distinct value of column ``name``.

    Each file holds the payloads of its rows in ``order``, with ``row_terminator``
    after each row and ``file_terminator`` once at the end. ``keys`` are extra
    grouping columns carried into the manifest; ``name`` must be a function of
    them (it is the first key).

    ``folder_exists``: 'error' fails before anything is written when ``out_dir``
    exists; 'ok' writes into an existing folder. ``file_exists``: 'error' never
    overwrites a file (checked when a task opens it and again at commit);
    'replace' swaps the old file for the new one at commit.

    Rows are hash-partitioned by the keys unless ``presorted`` says the caller already
    placed and sorted them. ``join_by`` (an INT key column, a number of partitions) has every
    file, large or small, put together by the partition its column names, from slices that
    any task may have sorted; it needs ``sliced``. ``distinct_on`` skips a row whose value of that
    column equals the previous row's in the same file (copies, sorted together).
    ``folder`` names a key column whose value becomes a subfolder: the file is
    ``<out_dir>/<folder>/<name>``.

    ``sliced`` says the rows carry ``slice`` (INT) and ``whole`` (BOOLEAN) from
    :func:`partweave.operators.skew.assign_slices`: each slice of a cut group is
    sorted and written by its own task, then the slices of each cut group are
    concatenated in order (one sequential pass per cut group) before commit.

    Returns the manifest: key columns, ``rows``, ``size_bytes``, ``md5`` and
    ``stored_name``, read back from a table under the shared folder.
    """
    filesystem, root = _fs(out_dir)
    from pyarrow import fs as pafs
    existed = filesystem.get_file_info(root).type != pafs.FileType.NotFound
    if existed and folder_exists == "error":
        raise FileExistsError(f"output folder already exists: {out_dir}")
    filesystem.create_dir(root, recursive=True)
    temp_root = f"{root}/_temporary"
    temp_existed = filesystem.get_file_info(temp_root).type != pafs.FileType.NotFound
    run_id = uuid.uuid4().hex
    staging = f"{temp_root}/{run_id}"
    staging_uri = out_dir.rstrip("/") + f"/_temporary/{run_id}"

    if join_by:
        df = df.withColumn("whole", F.lit(False))
    keys = list(keys) if keys else [name]
    if keys[0] != name:
        keys = [name] + [k for k in keys if k != name]
    if folder is not None and folder not in keys:
        keys.append(folder)
    if sliced:
        keys = [k for k in keys if k not in ("slice", "whole")] + ["slice", "whole"]
    mark = None if isinstance(payload, str) and distinct_on == payload else distinct_on
    data = _prepare(df, keys, order, payload, row_terminator, num_partitions, presorted, mark)
    fn = _group_writer(len(keys), skip_repeats=skip_repeats or distinct_on is not None,
                       has_distinct=mark is not None, file_terminator=file_terminator, staging_root=staging_uri,
                       target_root=out_dir, never_overwrite=(file_exists == "error"),
                       folder_key=None if folder is None else keys.index(folder),
                       whole_key=keys.index("whole") if sliced else None)
    failed = True
    try:
        manifest = store_table(data.mapInArrow(fn, _output_schema(df, keys)), "manifest")
        if sliced:
            manifest = _join_slices(manifest, keys, staging_uri, file_terminator, True, join_by).drop("slice", "whole")
        moved, expected = (manifest.select("staged", "stored_name", "size_bytes")
                           .mapInArrow(_commit_fn(out_dir, file_exists == "replace"), "moved long, seen long")
                           .agg(F.sum("moved"), F.sum("seen")).first())
        if (moved or 0) != (expected or 0):
            raise RuntimeError(f"committed {moved} of {expected} files into {out_dir}")
        if publish_success:
            with filesystem.open_output_stream(f"{root}/_SUCCESS", compression=None):
                pass
        failed = False
    finally:
        if filesystem.get_file_info(staging).type != pafs.FileType.NotFound:
            filesystem.delete_dir(staging)
        if not temp_existed and filesystem.get_file_info(temp_root).type != pafs.FileType.NotFound:
            if not filesystem.get_file_info(pafs.FileSelector(temp_root)):
                filesystem.delete_dir(temp_root)
        if failed and not existed:
            filesystem.delete_dir(root)  # created by this call and holds only its own files
    return manifest.drop("staged")
