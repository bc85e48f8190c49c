"""Command line for the jobs over real folders.

    python -m partweave merge-parts IN OUT [MIN_PARTITIONS]
    python -m partweave merge-glob IN OUT
    python -m partweave merge-directory IN OUT
    python -m partweave reassemble IN OUT QUARANTINE
    python -m partweave merge-utf16 IN OUT
    python -m partweave merge-two-sinks IN UTF8_OUT UTF16_OUT
    python -m partweave concat-directory IN OUT
    python -m partweave refresh IN OUT
    python -m partweave convert-utf16 IN OUT FAILED
    python -m partweave word-chars PATH THRESHOLD
    python -m partweave split-by-key RECORDS OUT QUARANTINE NAMES
    python -m partweave generate-numbers OUT CHUNKS PART_IDS LINES REPEATS [EXTENSION]
    python -m partweave generate-labels OUT CHUNKS PART_IDS [EXTENSION]

IN is a folder of part files (read as whole files); RECORDS a Parquet table of
(record_id, k, v, body, logged_at); PART_IDS a comma-separated list such as
a,b,c; generated files land in OUT/1/. The output folders follow
each job's rules (see :mod:`partweave.plans.jobs`). Fewer arguments than a
command needs, or a non-integer count, is an error. The session comes from
``spark-submit`` or a local one is started.
"""

from __future__ import annotations

import sys

from partweave.functions.names import basename
from partweave.plans import jobs
from partweave.session import build_session
from partweave.sources.byte_ranges import list_files
from partweave.sources.files import read_lines, read_whole_files

USAGE = __doc__


#: The files that the pattern merges read; other names are never opened.
LETTER_PARTS = "*_[a-c].txt"


def _int(text: str, what: str) -> int:
    try:
        return int(text)
    except ValueError:
        raise SystemExit(f"{what} must be an integer: {text!r}") from None


SPEC_SCHEMA = ("spec_id long, layout string, chunk_count int, part_ids array<string>, "
               "lines_per_part int, repeats_per_line int, extension string")


def _spec(command: str, rest: list[str]) -> tuple:
    """One generator spec row from the command's arguments."""
    chunks = _int(rest[1], "chunk count")
    parts = [p for p in rest[2].split(",") if p != ""]
    if chunks < 1 or not parts:
        raise SystemExit("a generator needs at least one chunk and one part id")
    if command == "generate-numbers":
        lines, repeats = _int(rest[3], "lines per part"), _int(rest[4], "repeats per line")
        extension = rest[5] if len(rest) > 5 else ".txt"
        return (1, "numbers", chunks, parts, lines, repeats, extension)
    extension = rest[3] if len(rest) > 3 else ".txt"
    return (1, "labels", chunks, parts, None, None, extension)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if not args:
        raise SystemExit(USAGE)
    command, rest = args[0], args[1:]
    needs = {"merge-parts": 2, "merge-glob": 2, "merge-directory": 2, "reassemble": 3,
             "merge-utf16": 2, "merge-two-sinks": 3, "concat-directory": 2, "refresh": 2, "convert-utf16": 3, "word-chars": 2,
             "split-by-key": 4, "generate-numbers": 5, "generate-labels": 3}
    if command not in needs:
        raise SystemExit(f"unknown command {command!r}\n{USAGE}")
    if len(rest) < needs[command]:
        raise SystemExit(f"{command} needs {needs[command]} arguments\n{USAGE}")
    threshold = _int(rest[1], "threshold") if command == "word-chars" else None
    hint = (_int(rest[2], "minimum partition count")
            if command == "merge-parts" and len(rest) > 2 else None)
    spec = _spec(command, rest) if command.startswith("generate-") else None
    spark = build_session(f"partweave {command}")
    if command == "word-chars":
        jobs.frequent_word_chars_job(read_lines(spark, rest[0]), threshold, dedup=False)
        return 0
    if command == "split-by-key":
        manifest = jobs.split_by_key(spark.read.parquet(rest[0]), *rest[1:4])
        print(f"wrote {manifest.count()} files")
        return 0
    if spec is not None:
        specs = spark.createDataFrame([spec], SPEC_SCHEMA)
        run = jobs.generate_number_parts if command == "generate-numbers" else jobs.generate_label_parts
        print(f"wrote {run(specs, rest[0]).count()} files")
        return 0
    if command == "concat-directory":
        print(f"wrote {jobs.join_folders(spark, rest[0], rest[1]).count()} files")
        return 0
    if command == "convert-utf16":
        print(f"looked at {jobs.convert_utf16(jobs.utf16_file_blocks(spark, rest[0]), rest[1], rest[2]).count()} files")
        return 0
    if command == "refresh":
        present = list_files(spark, rest[1]).withColumn("file_name", basename("path"))
        print(f"wrote {jobs.refresh_merged(read_whole_files(spark, rest[0]), present, rest[1]).count()} files")
        return 0
    pattern = LETTER_PARTS if command in ("merge-glob", "merge-utf16", "merge-two-sinks") else None
    files = read_whole_files(spark, rest[0], glob=pattern, min_partitions=hint)
    if command == "merge-parts":
        manifest = jobs.merge_parts(files, rest[1], min_partitions=hint)
    elif command == "merge-glob":
        manifest = jobs.merge_glob(files, rest[1])
    elif command == "merge-directory":
        manifest = jobs.merge_directory(files, rest[1])
    elif command == "reassemble":
        manifest = jobs.reassemble_parts(files, rest[1], rest[2])
    elif command == "merge-utf16":
        manifest = jobs.merge_utf16(files, rest[1])
    else:
        manifest = jobs.merge_two_sinks(files, rest[1], rest[2])
    print(f"wrote {manifest.count()} files")
    return 0
