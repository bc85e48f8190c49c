"""partweave: batch text-file work on Spark.

Merges files that were delivered in named parts (``<chunk>_<part>.<ext>``),
writes one exactly named file per key in UTF-8 or UTF-16, counts words and the
characters of frequent words, generates part-file data sets in parallel and
audits file listings. Everything is a DataFrame plan; the only Python that
touches data rows is the streaming file writer and digest in
:mod:`partweave.sinks.named_files`, which sees rows already partitioned and
sorted by Spark.

Subpackages:

- :mod:`partweave.functions` -- column expressions (names, tokens, hashes, encodings)
- :mod:`partweave.sources` -- listing tables and real file scans
- :mod:`partweave.operators` -- DataFrame-to-DataFrame operators
- :mod:`partweave.sinks` -- the staged named-file writer and stream digests
- :mod:`partweave.plans` -- end-to-end jobs and named queries over a data folder
- :mod:`partweave.streaming` -- Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
