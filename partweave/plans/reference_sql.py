"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete query over the listing tables registered as views
under their own names (part_files, text_lines, key_records, output_listing,
gen_specs). The test suite runs them with DuckDB and compares the results with
the Spark queries of :mod:`partweave.plans.queries` and :mod:`partweave.streaming`.
Queries whose answer is an estimate, depends on a Unicode case folding DuckDB
lacks, or is a UTF-16 byte stream have no reference here and are tested
against brute-force Python instead.
"""

# Visible distinct files with their base name and strict parse.
FILES_CTE = r"""
WITH all_paths AS (
  SELECT path, any_value(content) AS content, any_value(size_bytes) AS size_bytes,
         any_value(modified_at) AS modified_at,
         regexp_extract(path, '[^/\\]*$') AS file_name
  FROM part_files GROUP BY path
), parsed AS (
  SELECT *,
         CASE WHEN file_name = '' THEN [''::VARCHAR]
              WHEN regexp_replace(file_name, '_+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(file_name, '_+$', ''), '_') END AS fields
  FROM all_paths
), pf AS (
  SELECT path, content, size_bytes, modified_at, file_name,
         CAST(len(fields) AS INTEGER) AS field_count, len(fields) = 2 AS valid,
         CASE WHEN len(fields) = 2 THEN fields[1] END AS chunk,
         CASE WHEN len(fields) = 2 THEN regexp_replace(fields[2], '\.[^.]*$', '') END AS part,
         left(file_name, 1) IN ('_', '.') AS hidden
  FROM parsed
), vf AS (SELECT * FROM pf WHERE NOT hidden),
ok AS (SELECT * FROM vf WHERE valid),
winners AS (
  SELECT chunk, part, first(path ORDER BY file_name, path) AS path,
         first(coalesce(content, '') ORDER BY file_name, path) AS content,
         count(*) AS file_count
  FROM ok GROUP BY chunk, part
)
"""

# Distinct lines and their tokens split at single spaces, Java style.
LINES_CTE = r"""
WITH dl AS (
  SELECT path, line_no, any_value(line) AS line FROM text_lines GROUP BY path, line_no
), toks AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN [''::VARCHAR]
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM dl WHERE line IS NOT NULL
), tokens AS (
  SELECT path, line_no, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS token_pos,
         unnest(t) AS token
  FROM toks
), wc AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
"""

# UTF-16 code units of a column named v, and the Java hash bucket among 10.
UNITS_EXPR = r"""flatten(list_transform(list_filter(string_split(v, ''), lambda c: c <> ''), lambda c:
  CASE WHEN unicode(c) > 65535
       THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + (unicode(c) & 1023)]
       ELSE [unicode(c)] END))"""
HASH_EXPR = f"list_reduce(list_prepend(0::BIGINT, ({UNITS_EXPR})::BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296)"

SCAN_WHOLE_FILES_SQL = FILES_CTE + "SELECT path, file_name, content, size_bytes FROM vf"

SCAN_MIN_PARTITIONS_SQL = SCAN_WHOLE_FILES_SQL

SCAN_GLOB_SQL = FILES_CTE + r"""
SELECT path, file_name, size_bytes FROM vf WHERE regexp_matches(file_name, '_[abc]\.txt$')"""

SCAN_TEXT_LINES_SQL = FILES_CTE + r"""
, cut AS (
  SELECT path, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM vf WHERE content IS NOT NULL
), lines AS (
  SELECT path, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS l FROM cut
)
SELECT path, CAST(unnest(generate_series(1, len(l))) AS BIGINT) AS line_no, unnest(l) AS line FROM lines"""

PARSE_PART_NAME_SQL = FILES_CTE + "SELECT path, file_name, valid, chunk, part FROM pf"

PATH_PREFIX_KEY_SQL = r"""
SELECT DISTINCT path, string_split(split_part(path, '_', 1), '/')[-1] AS key FROM part_files"""

PART_NAME_QUARANTINE_SQL = FILES_CTE + "SELECT path, file_name, field_count FROM vf WHERE NOT valid"

GROUP_PARTS_SQL = FILES_CTE + """
SELECT chunk, count(*) AS file_count, list(part ORDER BY part) AS parts FROM ok GROUP BY chunk"""

DEDUP_PARTS_SQL = FILES_CTE + "SELECT chunk, part, path, content, file_count FROM winners"

CONCAT_BY_CONTENT_SQL = FILES_CTE + """
, m AS (SELECT chunk, count(DISTINCT content) AS distinct_contents,
               coalesce(string_agg(DISTINCT content, '' ORDER BY content), '') AS t
        FROM winners GROUP BY chunk)
SELECT chunk, distinct_contents, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM m"""

CONCAT_BY_PART_SQL = FILES_CTE + """
, m AS (SELECT chunk, coalesce(string_agg(content, '' ORDER BY part), '') AS t FROM winners GROUP BY chunk)
SELECT chunk, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM m"""

CONCAT_ALL_SQL = FILES_CTE + """
, m AS (SELECT chunk, count(*) AS file_count,
               coalesce(string_agg(coalesce(content, ''), '' ORDER BY file_name, path), '') AS t
        FROM ok GROUP BY chunk)
SELECT chunk, file_count, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM m"""

MERGE_MODE_DIFF_SQL = FILES_CTE + """
, m AS (SELECT chunk, md5(coalesce(string_agg(DISTINCT content, '' ORDER BY content), '')) AS a,
               md5(coalesce(string_agg(content, '' ORDER BY part), '')) AS b
        FROM winners GROUP BY chunk)
SELECT chunk, a AS by_content_md5, b AS by_part_md5 FROM m WHERE a <> b"""

DUPLICATE_PARTS_REPORT_SQL = FILES_CTE + """
SELECT chunk, part, count(*) AS file_count, first(path ORDER BY file_name, path) AS winner_path,
       count(DISTINCT coalesce(content, '')) AS distinct_contents
FROM ok GROUP BY chunk, part HAVING count(*) >= 2"""

CHUNK_INVENTORY_SQL = FILES_CTE + """
SELECT chunk, count(*) AS file_count, count(DISTINCT part) AS part_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM ok GROUP BY chunk"""

LATE_PARTS_SQL = FILES_CTE + """
, f AS (SELECT chunk, min(modified_at) AS first_at FROM ok GROUP BY chunk)
SELECT path, ok.chunk, part, epoch_us(modified_at) - epoch_us(first_at) AS delay_us
FROM ok JOIN f USING (chunk) WHERE epoch_us(modified_at) - epoch_us(first_at) > 3600000000"""

EMPTY_AND_UNREADABLE_FILES_SQL = FILES_CTE + """
SELECT path, CASE WHEN content IS NULL THEN 'unreadable' ELSE 'empty' END AS status, size_bytes
FROM vf WHERE content IS NULL OR content = ''"""

INCOMPLETE_LETTER_CHUNKS_SQL = FILES_CTE + """
, p AS (SELECT chunk, list(DISTINCT part ORDER BY part) AS present FROM ok
        WHERE part IN ('a', 'b', 'c') GROUP BY chunk)
SELECT chunk, present, list_filter(['a', 'b', 'c'], lambda x: NOT list_contains(present, x)) AS missing
FROM p WHERE len(present) BETWEEN 1 AND 2"""

NUMERIC_ORDER_RISK_SQL = FILES_CTE + r"""
, d AS (SELECT DISTINCT chunk, part FROM ok),
n AS (SELECT chunk, part, CASE WHEN ltrim(part, '0') = '' THEN '0' ELSE ltrim(part, '0') END AS norm,
             regexp_full_match(part, '[0-9]+') AS digits FROM d),
g AS (SELECT chunk, count(*) AS part_count, bool_and(digits) AS all_digits,
             list(part ORDER BY part) AS by_text,
             list(part ORDER BY length(norm), norm, part) AS by_number,
             count(DISTINCT norm) AS vals
      FROM n GROUP BY chunk)
SELECT chunk, part_count, by_text <> by_number AS order_differs, vals < part_count AS same_number
FROM g WHERE all_digits AND part_count >= 2 AND (by_text <> by_number OR vals < part_count)"""

CROSS_FOLDER_NAME_CLASHES_SQL = FILES_CTE + """
, f AS (SELECT *, regexp_extract(path, '^.*/') AS folder FROM vf)
SELECT file_name, list(path ORDER BY path) AS paths, count(DISTINCT coalesce(content, '')) AS distinct_contents
FROM f GROUP BY file_name HAVING count(DISTINCT folder) >= 2"""

_UTF16_KEYS = r"""
, uk AS (SELECT DISTINCT string_split(split_part(path, '_', 1), '/')[-1] AS key
         FROM vf WHERE regexp_matches(file_name, '_[abc]\.txt$'))
"""

OUTPUT_CONFLICTS_SQL = FILES_CTE + _UTF16_KEYS + """
, planned AS (
  SELECT DISTINCT 'merged' AS sink, chunk || '_abc.log' AS file_name,
         'hdfs://nn-1.example:8020/out/merged/' AS prefix FROM ok
  UNION ALL
  SELECT 'utf16', key || '.txt', 'hdfs://nn-1.example:8020/out/utf16/' FROM uk
)
SELECT sink, file_name, size_bytes, modified_at
FROM planned JOIN output_listing o ON o.path = planned.prefix || planned.file_name"""

STALE_OUTPUTS_SQL = FILES_CTE + """
, listed AS (
  SELECT path, size_bytes, substr(path, length('hdfs://nn-1.example:8020/out/merged/') + 1) AS name
  FROM output_listing WHERE starts_with(path, 'hdfs://nn-1.example:8020/out/merged/')
)
SELECT path, size_bytes FROM listed
WHERE name NOT LIKE '%/%' AND ends_with(name, '_abc.log')
  AND substr(name, 1, length(name) - 8) NOT IN (SELECT chunk FROM ok)"""

STOPPED_RUN_LEFTOVERS_SQL = """
SELECT path, list_filter(string_split(path, '/'), lambda s: starts_with(s, 'attempt_'))[1] AS attempt,
       string_split(path, '/')[-1] AS file_name, size_bytes
FROM output_listing
WHERE list_contains(string_split(path, '/')[1:-2], '_temporary')"""

_REASSEMBLY = """
, plan AS (
  SELECT chunk || '_abc.log' AS file_name, count(*) AS part_count,
         string_agg(content, '' ORDER BY part) || chr(10) AS t
  FROM winners GROUP BY chunk
)
"""

REASSEMBLE_PARTS_JOB_SQL = FILES_CTE + _REASSEMBLY + """
SELECT file_name, part_count, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM plan"""

STREAM_MERGE_PARTS_SQL = REASSEMBLE_PARTS_JOB_SQL

MERGE_PARTS_RESUME_SQL = FILES_CTE + _REASSEMBLY + """
SELECT p.file_name, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5,
       CASE WHEN o.path IS NOT NULL THEN 'keep' ELSE 'write' END AS action
FROM plan p LEFT JOIN output_listing o
  ON o.path = 'hdfs://nn-1.example:8020/out/merged/' || p.file_name AND o.size_bytes = strlen(t)"""

CONCAT_DIRECTORY_JOB_SQL = r"""
WITH f AS (SELECT path, any_value(coalesce(content, '')) AS content FROM part_files GROUP BY path),
g AS (SELECT regexp_extract(path, '^.*/') AS folder, count(*) AS file_count,
             string_agg(content, '' ORDER BY path) AS t FROM f GROUP BY 1)
SELECT folder, file_count, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM g"""

SPLIT_BY_KEY_JOB_SQL = """
WITH r AS (SELECT record_id, any_value(k) AS k, any_value(body) AS body FROM key_records GROUP BY record_id),
s AS (SELECT k, count(*) AS record_count, string_agg(body || chr(10), '' ORDER BY record_id) AS t
      FROM r WHERE body IS NOT NULL AND k IS NOT NULL AND k NOT IN ('', '.', '..') AND NOT contains(k, '/')
      GROUP BY k)
SELECT k, CASE WHEN strlen(k) <= 255 THEN k  -- longer keys here are plain ASCII
               ELSE left(k, 238) || '~' || left(sha1(k), 16) END AS file_name,
       record_count, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM s"""

STREAM_SPLIT_BY_KEY_SQL = """
WITH r AS (SELECT record_id, any_value(k) AS k, any_value(body) AS body FROM key_records GROUP BY record_id),
s AS (SELECT k, count(*) AS record_count, sum(strlen(body) + 1) AS size_bytes,
             string_agg(body || chr(10), '' ORDER BY body) AS t
      FROM r WHERE body IS NOT NULL AND k IS NOT NULL AND k NOT IN ('', '.', '..') AND NOT contains(k, '/')
      GROUP BY k)
SELECT k, record_count, CAST(size_bytes AS BIGINT) AS size_bytes, md5(t) AS lines_md5 FROM s"""

UNSAFE_KEY_NAMES_SQL = """
WITH r AS (SELECT DISTINCT record_id, k FROM key_records)
SELECT k, CASE WHEN k IS NULL THEN 'null' WHEN k = '' THEN 'empty' WHEN k IN ('.', '..') THEN 'dot'
               ELSE 'slash' END AS reason, count(*) AS record_count
FROM r WHERE k IS NULL OR k IN ('', '.', '..') OR contains(k, '/') GROUP BY k"""

KEY_HASH_BUCKET_SQL = f"""
WITH ks AS (SELECT DISTINCT k AS v FROM key_records WHERE k IS NOT NULL),
h AS (SELECT v, {HASH_EXPR} AS hash FROM ks)
SELECT v AS k, CAST(hash AS BIGINT) AS hash, CAST((hash & 2147483647) % 10 AS INTEGER) AS bucket FROM h"""

PARTITION_BY_BUCKET_SQL = FILES_CTE + _UTF16_KEYS + f"""
, h AS (SELECT key, CAST(({HASH_EXPR.replace('(v,', '(key,')} & 2147483647) % 10 AS INTEGER) AS bucket FROM uk)
SELECT key, bucket, bucket AS partition_id FROM h"""

REPARTITION_BY_KEY_SQL = "SELECT k, count(*) AS row_count, CAST(1 AS BIGINT) AS partition_count FROM key_records GROUP BY k"

BUCKET_LOAD_SQL = FILES_CTE + f"""
, g AS (SELECT string_split(split_part(path, '_', 1), '/')[-1] AS key, coalesce(content, '') AS v
        FROM vf WHERE regexp_matches(file_name, '_[abc]\\.txt$')),
u AS (SELECT key, 2 * len({UNITS_EXPR}) AS bytes FROM g),
pk AS (SELECT key, count(*) AS files, sum(bytes) AS bytes FROM u GROUP BY key),
pb AS (SELECT CAST(({HASH_EXPR.replace('(v,', '(key,')} & 2147483647) % 10 AS INTEGER) AS bucket,
              count(*) AS key_count, sum(files) AS file_count, sum(bytes) AS size_bytes FROM pk GROUP BY 1)
SELECT CAST(b.range AS INTEGER) AS bucket, CAST(coalesce(key_count, 0) AS BIGINT) AS key_count,
       CAST(coalesce(file_count, 0) AS BIGINT) AS file_count, CAST(coalesce(size_bytes, 0) AS BIGINT) AS size_bytes
FROM range(10) b LEFT JOIN pb ON pb.bucket = b.range"""

CROSS_CHUNK_PARTS_SQL = """
WITH c AS (SELECT spec_id, part_ids, unnest(generate_series(1, chunk_count::BIGINT)) AS chunk FROM gen_specs),
p AS (SELECT spec_id, chunk, CAST(unnest(generate_series(0, len(part_ids) - 1)) AS INTEGER) AS part_pos,
             unnest(part_ids) AS part FROM c)
SELECT spec_id, chunk, part_pos, part, chunk::VARCHAR || '_' || part AS stem FROM p"""

GENERATE_LABEL_PARTS_JOB_SQL = """
WITH c AS (SELECT spec_id, part_ids, extension, unnest(generate_series(1, chunk_count::BIGINT)) AS chunk
           FROM gen_specs WHERE layout = 'labels'),
p AS (SELECT spec_id, chunk, extension, unnest(part_ids) AS part FROM c)
SELECT spec_id, chunk::VARCHAR || '_' || part || extension AS file_name,
       CAST(strlen(chunk::VARCHAR || '_' || part || chr(10)) AS BIGINT) AS size_bytes,
       md5(chunk::VARCHAR || '_' || part || chr(10)) AS md5 FROM p"""

GENERATE_NUMBER_PARTS_JOB_SQL = """
WITH s AS (SELECT * FROM gen_specs WHERE layout = 'numbers'),
parts AS (SELECT spec_id, lines_per_part AS l, repeats_per_line AS r, extension,
                 unnest(generate_series(0, len(part_ids) - 1)) AS k, unnest(part_ids) AS part FROM s),
lines AS (SELECT spec_id, part, extension, k, x,
                 array_to_string(list_transform(range(r), lambda i: x::VARCHAR), ' ') || chr(10) AS line
          FROM parts, LATERAL (SELECT unnest(generate_series(k * l + 1, (k + 1) * l)) AS x)),
content AS (SELECT spec_id, part, extension, string_agg(line, '' ORDER BY x) AS t FROM lines
            GROUP BY spec_id, part, extension),
chunks AS (SELECT spec_id, unnest(generate_series(1, chunk_count::BIGINT)) AS chunk FROM s)
SELECT c.spec_id, chunk::VARCHAR || '_' || part || extension AS file_name,
       CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5
FROM chunks c JOIN content USING (spec_id)"""

TOKENIZE_SPACES_SQL = LINES_CTE + "SELECT path, line_no, token_pos, token FROM tokens"

WORD_COUNT_SQL = LINES_CTE + "SELECT word, n FROM wc"

STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL

FILTER_MIN_COUNT_SQL = LINES_CTE + "SELECT word, n FROM wc WHERE n >= 3"

CHAR_COUNT_SQL = LINES_CTE + """
, ch AS (SELECT unnest(string_split(word, '')) AS ch FROM wc WHERE word <> '')
SELECT ch, count(*) AS n FROM ch GROUP BY ch"""

_FREQUENT_CHARS = """
, ch AS (SELECT unnest(string_split(word, '')) AS ch FROM wc WHERE word <> '' AND n >= 3),
cc AS (SELECT ch, count(*) AS n FROM ch GROUP BY ch)
"""

FREQUENT_WORD_CHARS_JOB_SQL = LINES_CTE + _FREQUENT_CHARS + "SELECT ch, n FROM cc"

SINK_COUNT_REPORT_SQL = LINES_CTE + _FREQUENT_CHARS + """
SELECT '[' || coalesce(string_agg(printf('(%s,%d)', ch, n), ', ' ORDER BY ch), '') || ']' AS report FROM cc"""

CHAR_COUNT_UTF16_UNITS_SQL = LINES_CTE + f"""
, w AS (SELECT word AS v FROM wc WHERE word <> '' AND n >= 3),
u AS (SELECT unnest({UNITS_EXPR}) AS u FROM w)
SELECT printf('%04X', u) AS unit, count(*) AS n FROM u GROUP BY u"""

SINK_TEXT_LINES_SQL = LINES_CTE + "SELECT '(' || word || ',' || n || ')' AS line FROM wc"

TOP_WORDS_SQL = LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM wc ORDER BY n DESC, word LIMIT 100"""

WORD_COUNT_BY_FILE_SQL = LINES_CTE + """
, lc AS (SELECT path, count(*) AS line_count FROM dl GROUP BY path),
tc AS (SELECT path, count(*) AS token_count, count(DISTINCT token) AS distinct_words FROM tokens GROUP BY path)
SELECT path, line_count, coalesce(token_count, 0) AS token_count, coalesce(distinct_words, 0) AS distinct_words
FROM lc LEFT JOIN tc USING (path)"""

THRESHOLD_SWEEP_SQL = LINES_CTE + """
, t AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(1, 11)),
chars AS (SELECT word, n, unnest(string_split(word, '')) AS ch FROM wc WHERE word <> '')
SELECT threshold,
       (SELECT count(*) FROM wc WHERE n >= threshold) AS surviving_words,
       (SELECT count(DISTINCT ch) FROM chars WHERE n >= threshold) AS char_kinds,
       (SELECT count(*) FROM chars WHERE n >= threshold) AS char_total
FROM t"""

THRESHOLD_FOR_VOCABULARY_LIMIT_SQL = LINES_CTE + """
, cand AS (SELECT 1 AS t UNION SELECT DISTINCT n + 1 FROM wc),
s AS (SELECT t, (SELECT count(*) FROM wc WHERE n >= t) AS surviving FROM cand)
SELECT CAST(min(t) AS BIGINT) AS threshold, CAST(arg_min(surviving, t) AS BIGINT) AS surviving_words
FROM s WHERE surviving <= 1000"""

STREAM_ARRIVALS_HOURLY_SQL = FILES_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, modified_at) AS window_start, count(*) AS file_count,
       CAST(sum(size_bytes) AS BIGINT) AS size_bytes
FROM vf GROUP BY 1"""

STREAM_KEY_COUNTS_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT record_id, k, logged_at FROM key_records WHERE k IS NOT NULL)
SELECT k, time_bucket(INTERVAL 1 HOUR, logged_at) AS window_start, count(*) AS record_count
FROM r GROUP BY 1, 2"""


PATH_BASENAME_SQL = r"""SELECT DISTINCT path, regexp_extract(path, '[^/\\]*$') AS file_name FROM part_files"""

STRIP_EXTENSION_SQL = FILES_CTE + r"""
SELECT path, file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM vf"""

OUTPUT_FILE_NAME_SQL = FILES_CTE + """
SELECT DISTINCT chunk, chunk || '_abc.log' AS merged_name, chunk AS plain_name, chunk || '.txt' AS utf16_name
FROM ok"""

EXPLODE_CHARS_SQL = LINES_CTE + """
SELECT word, CAST(unnest(generate_series(1, len(string_split(word, '')))) AS INTEGER) AS pos,
       unnest(string_split(word, '')) AS ch
FROM wc WHERE n >= 3 AND word <> ''"""

ENCODE_UTF16BE_SQL = LINES_CTE + f"""
, w AS (SELECT word AS v FROM wc WHERE n >= 3)
SELECT v AS word, array_to_string(list_transform({UNITS_EXPR}, lambda u: printf('%04X', u)), '') AS hex,
       CAST(2 * len({UNITS_EXPR}) AS BIGINT) AS byte_length
FROM w"""

REPEAT_NUMBER_LINE_SQL = """
WITH s AS (SELECT * FROM gen_specs WHERE layout = 'numbers'),
n AS (SELECT spec_id, repeats_per_line AS r,
             unnest(generate_series(1, lines_per_part::BIGINT * len(part_ids))) AS number FROM s)
SELECT spec_id, number, array_to_string(list_transform(range(r), lambda i: number::VARCHAR), ' ') || chr(10) AS line
FROM n"""

SORT_PARTS_SQL = FILES_CTE + """
SELECT chunk, CAST(row_number() OVER (PARTITION BY chunk ORDER BY part, path) AS INTEGER) AS pos, part FROM ok"""

SINK_FILE_PER_KEY_SQL = FILES_CTE + """
, m AS (SELECT chunk, string_agg(content, '' ORDER BY part) || chr(10) AS t FROM winners GROUP BY chunk)
SELECT chunk AS file_name, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM m"""

SINK_RAW_FILES_SQL = FILES_CTE + """
SELECT path, CAST(strlen(coalesce(content, '')) AS BIGINT) AS size_bytes, md5(coalesce(content, '')) AS md5 FROM vf"""


SIZE_MISMATCH_FILES_SQL = FILES_CTE + """
SELECT path, size_bytes, CAST(strlen(content) AS BIGINT) AS content_bytes
FROM vf WHERE content IS NOT NULL AND strlen(content) <> size_bytes"""

KEY_VALUE_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT record_id, k, v FROM key_records)
SELECT k, count(*) AS record_count, CAST(sum(v) AS BIGINT) AS v_sum, min(v) AS v_min, max(v) AS v_max,
       count(*) FILTER (WHERE v IS NULL) AS null_values
FROM r GROUP BY k"""

DUPLICATED_LINES_BY_FILE_SQL = """
WITH l AS (SELECT path, line_no, count(*) AS rows FROM text_lines GROUP BY path, line_no),
f AS (SELECT path, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS distinct_lines FROM l GROUP BY path)
SELECT path, rows, distinct_lines, rows - distinct_lines AS copies FROM f WHERE rows > distinct_lines"""


MERGE_PARTS_JOB_SQL = FILES_CTE + """
, m AS (SELECT chunk, coalesce(string_agg(DISTINCT content, '' ORDER BY content), '') || chr(10) AS t
        FROM winners GROUP BY chunk)
SELECT chunk || '_abc.log' AS file_name, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM m"""


MERGE_PARTS_AFTER_QUARANTINE_SQL = MERGE_PARTS_JOB_SQL

MERGE_DIRECTORY_JOB_SQL = FILES_CTE + """
, m AS (SELECT chunk, coalesce(string_agg(DISTINCT content, '' ORDER BY content), '') || chr(10) AS t
        FROM winners GROUP BY chunk)
SELECT chunk AS file_name, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM m"""

MERGE_GLOB_JOB_SQL = FILES_CTE + r"""
, w AS (SELECT chunk, part, first(coalesce(content, '') ORDER BY file_name, path) AS content
        FROM ok WHERE regexp_matches(file_name, '_[abc]\.txt$') GROUP BY chunk, part),
m AS (SELECT chunk, coalesce(string_agg(DISTINCT content, '' ORDER BY content), '') || chr(10) AS t
      FROM w GROUP BY chunk)
SELECT chunk AS file_name, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM m"""


UTF16_ROUND_TRIP_SQL = FILES_CTE + r"""
, g AS (SELECT string_split(split_part(path, '_', 1), '/')[-1] AS key, file_name, path,
               coalesce(content, '') AS c
        FROM vf WHERE regexp_matches(file_name, '_[abc]\.txt$')),
m AS (SELECT key, string_agg(c, '' ORDER BY file_name, path) AS v FROM g GROUP BY key)
SELECT key || '.txt' AS file_name, CAST(2 * len(""" + UNITS_EXPR + r""") AS BIGINT) AS size_bytes,
       md5(v) AS text_md5, true AS round_trip_ok
FROM m"""


JOIN_OUTPUTS_JOB_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '^.*/') AS folder, any_value(content) AS content FROM written_files GROUP BY path),
g AS (SELECT folder, count(*) AS file_count, count(*) - count(content) AS unreadable_count,
             unhex(string_agg(hex(content), '' ORDER BY path)) AS t FROM f GROUP BY folder)
SELECT folder, file_count, unreadable_count,
       CASE WHEN unreadable_count = 0 THEN CAST(octet_length(t) AS BIGINT) END AS size_bytes,
       CASE WHEN unreadable_count = 0 THEN md5(t) END AS md5 FROM g"""

MERGED_WORD_COUNT_JOB_SQL = FILES_CTE + r"""
, m AS (SELECT chunk, string_agg(content, '' ORDER BY part) || chr(10) AS t FROM winners GROUP BY chunk),
s AS (SELECT chunk, string_split(replace(replace(CASE WHEN left(t, 1) = chr(65279) THEN t[2:] ELSE t END,
                                                 chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10)) AS parts FROM m),
l AS (SELECT chunk, unnest(parts[:-2]) AS line FROM s),  -- every file ends in a line end
w AS (SELECT chunk, unnest(CASE WHEN line = '' THEN [''::VARCHAR] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT word, count(*) AS n, count(DISTINCT chunk) AS file_count FROM w GROUP BY word"""

REFRESH_MERGED_JOB_SQL = FILES_CTE + r"""
, m AS (SELECT chunk || '_abc.log' AS file_name, string_agg(content, '' ORDER BY part) || chr(10) AS t FROM winners GROUP BY chunk),
n AS (SELECT chunk || '_abc.log' AS file_name, max(modified_at) AS newest_at FROM ok GROUP BY chunk),
o AS (SELECT path, modified_at FROM output_listing WHERE size_bytes > 0)
SELECT file_name, CASE WHEN o.path IS NULL THEN 'new' ELSE 'outdated' END AS reason, newest_at,
       CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5
FROM n JOIN m USING (file_name) LEFT JOIN o ON o.path = 'hdfs://nn-1.example:8020/out/merged/' || file_name
WHERE o.path IS NULL OR newest_at > o.modified_at"""

GENERATE_THEN_MERGE_JOB_SQL = r"""
WITH p AS (SELECT spec_id, layout, lines_per_part AS l, repeats_per_line AS r, chunk, unnest(part_ids) AS part,
                  unnest(range(len(part_ids))) AS k
           FROM (SELECT *, unnest(range(1, chunk_count + 1)) AS chunk FROM gen_specs)
           WHERE layout = 'labels' OR (lines_per_part IS NOT NULL AND repeats_per_line IS NOT NULL)),
c AS (SELECT spec_id, chunk, CASE WHEN layout = 'labels' THEN chunk || '_' || part || chr(10) ELSE
             coalesce(array_to_string(list_transform(range(k * l + 1, (k + 1) * l + 1), lambda n:
                          array_to_string(list_transform(range(r), lambda i: CAST(n AS VARCHAR)), ' ') || chr(10)), ''), '') END AS t FROM p),
m AS (SELECT spec_id, chunk, count(*) AS part_count, string_agg(DISTINCT t, '' ORDER BY t) || chr(10) AS t FROM c GROUP BY ALL)
SELECT spec_id, chunk || '_abc.log' AS file_name, part_count, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM m"""

WORD_WEIGHTS_BY_FILE_SQL = LINES_CTE + r"""
, f AS (SELECT path, token AS word, count(*) AS n FROM tokens WHERE token <> '' GROUP BY ALL),
c AS (SELECT word, count(*) AS file_count FROM f GROUP BY word)
SELECT path, word, n, file_count, n * ln((SELECT count(DISTINCT path) FROM f) / file_count) AS weight FROM f JOIN c USING (word)"""

MERGED_OUTPUT_VERIFY_SQL = r"""
WITH m AS (SELECT path, any_value(run_id) AS run_id, any_value(size_bytes) AS n, lower(any_value(md5)) AS h
           FROM write_manifests GROUP BY path),
w AS (SELECT path, any_value(content) AS content FROM written_files GROUP BY path),
j AS (SELECT coalesce(m.path, w.path) AS path, m.path IS NULL AS unlisted, w.path IS NULL AS missing, run_id, n, h,
             octet_length(content) AS size_bytes, md5(content) AS md5
      FROM m FULL JOIN w ON m.path = w.path)
SELECT path, run_id, size_bytes, md5,
       CASE WHEN unlisted THEN 'unlisted' WHEN missing THEN 'missing' WHEN md5 IS NULL THEN 'unreadable'
            WHEN size_bytes <> n THEN 'size' WHEN md5 <> h THEN 'content' ELSE 'ok' END AS state
FROM j WHERE NOT unlisted OR left(regexp_extract(path, '[^/\\]*$'), 1) NOT IN ('_', '.')"""

CHUNK_SPEC_COVERAGE_SQL = r"""
WITH names AS (SELECT DISTINCT path, spec_id, delivery_id, regexp_extract(path, '[^/\\]*$') AS name FROM spec_landings),
cut AS (SELECT *, string_split(regexp_replace(name, '_+$', ''), '_') AS fields FROM names
        WHERE left(name, 1) NOT IN ('_', '.')),
f AS (SELECT spec_id, delivery_id, fields[1] AS chunk, regexp_replace(fields[2], '\.[^.]*$', '') AS part, count(*) AS n
      FROM cut WHERE len(fields) = 2 GROUP BY ALL),
d AS (SELECT DISTINCT spec_id, delivery_id FROM spec_landings),
p AS (SELECT DISTINCT spec_id, delivery_id, CAST(chunk AS VARCHAR) AS chunk, unnest(part_ids) AS part
      FROM (SELECT s.spec_id, delivery_id, part_ids, unnest(range(1, chunk_count + 1)) AS chunk
            FROM gen_specs s LEFT JOIN d ON s.spec_id = d.spec_id))
SELECT * FROM (
  SELECT spec_id, delivery_id, chunk, part,
         CASE WHEN promised IS NULL THEN 'extra' WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'duplicated' END AS problem,
         coalesce(n, 0) AS file_count
  FROM (SELECT *, true AS promised FROM p) p FULL JOIN f USING (spec_id, delivery_id, chunk, part))
WHERE problem IS NOT NULL"""


# The missing promised files with their bytes; a repeated part id counts where it stands first.
COMPLETE_DELIVERIES_JOB_SQL = r"""
WITH m AS (SELECT * FROM (""" + CHUNK_SPEC_COVERAGE_SQL + r""") WHERE problem = 'missing' AND part IS NOT NULL),
j AS (SELECT m.*, layout, extension, lines_per_part AS l, repeats_per_line AS r, list_position(part_ids, part) - 1 AS k
      FROM m JOIN gen_specs s USING (spec_id)
      WHERE layout = 'labels' OR (layout = 'numbers' AND lines_per_part IS NOT NULL AND repeats_per_line IS NOT NULL)),
t AS (SELECT *, CASE WHEN layout = 'labels' THEN chunk || '_' || part || chr(10) ELSE
        coalesce(array_to_string(list_transform(range(k * l + 1, (k + 1) * l + 1), lambda n:
                     array_to_string(list_transform(range(r), lambda i: CAST(n AS VARCHAR)), ' ') || chr(10)), ''), '') END AS t FROM j)
SELECT spec_id, delivery_id, chunk || '_' || part || coalesce(extension, '') AS file_name, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM t"""

CUT_TEXTS_INTO_PARTS_JOB_SQL = r"""
WITH d AS (SELECT path, line_no, any_value(line) || chr(10) AS t FROM text_lines WHERE line IS NOT NULL GROUP BY ALL),
b AS (SELECT *, coalesce(sum(strlen(t)) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 8192 AS cell FROM d),
n AS (SELECT *, dense_rank() OVER (PARTITION BY path ORDER BY cell) AS number FROM b),
w AS (SELECT *, max(number) OVER (PARTITION BY path) AS last FROM n),
p AS (SELECT path, lpad(CAST(number AS VARCHAR), CAST(length(CAST(last AS VARCHAR)) AS INTEGER), '0') AS part, count(*) AS line_count,
             string_agg(t, '' ORDER BY line_no) AS t FROM w GROUP BY ALL)
SELECT path, part, sha1(path) || '_' || part || '.txt' AS file_name, line_count, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM p"""

SORT_RECORDS_JOB_SQL = """
WITH r AS (SELECT record_id, any_value(k) AS k, any_value(body) || chr(10) AS t FROM key_records WHERE body IS NOT NULL GROUP BY record_id),
g AS (SELECT k, count(*) AS record_count, string_agg(t, '' ORDER BY record_id) AS t FROM r GROUP BY k)
SELECT k, CAST(coalesce(sum(strlen(t)) OVER (ORDER BY k NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS start_byte,
       record_count, CAST(strlen(t) AS BIGINT) AS size_bytes, md5(t) AS md5 FROM g"""

PUBLISH_INTACT_OUTPUTS_JOB_SQL = r"""
WITH v AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM (""" + MERGED_OUTPUT_VERIFY_SQL + r""") WHERE state <> 'unlisted'),
n AS (SELECT * FROM v WHERE left(file_name, 1) NOT IN ('_', '.', '')),
b AS (SELECT DISTINCT ON (file_name) file_name, path, run_id, size_bytes, md5 FROM n WHERE state = 'ok' ORDER BY file_name, run_id DESC, path)
SELECT file_name, CASE WHEN b.path IS NULL THEN 'lost' ELSE 'published' END AS state, b.path, b.run_id,
       count(*) FILTER (b.path IS NULL OR n.run_id > b.run_id) AS skipped_count, b.size_bytes, b.md5
FROM n LEFT JOIN b USING (file_name) GROUP BY ALL"""

MERGED_SOURCE_MAP_SQL = FILES_CTE + r"""
SELECT chunk || '_abc.log' AS file_name, part, path,
       CAST(coalesce(sum(strlen(content)) OVER earlier, 0) AS BIGINT) AS start_byte, CAST(strlen(content) AS BIGINT) AS size_bytes,
       CAST(1 + coalesce(sum(strlen(content) - strlen(replace(content, chr(10), ''))) OVER earlier, 0) AS BIGINT) AS start_line
FROM winners WINDOW earlier AS (PARTITION BY chunk ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

WORD_PAIRS_SQL = LINES_CTE + r"""
, t AS (SELECT path, line_no, token, lead(token) OVER (PARTITION BY path, line_no ORDER BY token_pos) AS later FROM tokens WHERE token <> ''),
p AS (SELECT token AS first, later AS second, count(*) AS n FROM t WHERE later IS NOT NULL GROUP BY ALL),
j AS (SELECT *, sum(n) OVER (PARTITION BY first) AS f, sum(n) OVER (PARTITION BY second) AS s, sum(n) OVER () AS total FROM p)
SELECT first, second, n, CAST(n * total AS DOUBLE) / CAST(f * s AS DOUBLE) AS lift FROM j WHERE n >= 3 AND n * total > f * s"""

STREAM_COMPLETE_CHUNKS_SQL = r"""
WITH names AS (SELECT spec_id, delivery_id, modified_at, regexp_extract(path, '[^/\\]*$') AS name FROM spec_landings),
cut AS (SELECT *, string_split(regexp_replace(name, '_+$', ''), '_') AS fields FROM names WHERE left(name, 1) NOT IN ('_', '.')),
f AS (SELECT spec_id, delivery_id, fields[1] AS chunk, regexp_replace(fields[2], '\.[^.]*$', '') AS part, min(modified_at) AS landed_at
      FROM cut WHERE len(fields) = 2 GROUP BY ALL),
p AS (SELECT DISTINCT spec_id, CAST(chunk AS VARCHAR) AS chunk, unnest(part_ids) AS part
      FROM (SELECT spec_id, part_ids, unnest(range(1, chunk_count + 1)) AS chunk FROM gen_specs)),
d AS (SELECT DISTINCT spec_id, delivery_id FROM spec_landings)
SELECT spec_id, delivery_id, chunk, max(landed_at) AS completed_at
FROM d JOIN p USING (spec_id) LEFT JOIN f USING (spec_id, delivery_id, chunk, part)
WHERE part IS NOT NULL GROUP BY ALL HAVING count(*) = count(landed_at)"""


def reference_sql() -> dict[str, str]:
    """All reference queries by query name."""
    return {name[:-4].lower(): value for name, value in globals().items()
            if name.endswith("_SQL") and isinstance(value, str)}
