"""Reusable DuckDB SQL pieces for the statements that test the reports.

Each report in ``logtally.plans`` may carry a reference SQL statement over
the input tables, registered as views under their table names.  The pieces
here spell out, in DuckDB's dialect, the same line splitting and parsing rules
the Spark code applies, so the statements stay readable.
"""

from __future__ import annotations

# DuckDB's \s leaves out the vertical tab, so the class is written out.
WS = r"[ \t\n\v\f\r]"


def split_sql(col: str) -> str:
    """DuckDB list of the fields of ``col`` split at single ASCII whitespace characters."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{WS}+') THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array(regexp_replace({col}, '{WS}+$', ''), '{WS}') END)"
    )


def tokens_sql(col: str) -> str:
    """Non-empty fields of ``col``."""
    return f"list_filter({split_sql(col)}, lambda t: t <> '')"


def parse_long_sql(col: str) -> str:
    """``col`` as BIGINT when it is ``[+-]?[0-9]+`` within 64 bits, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


# One row per distinct line_id, typed, with the quarantine reason (NULL when usable).
PARSED_ACCESS = f"""
parsed AS (
  SELECT line_id, src_file, line, arrived_at,
         f[1] AS user_name, f[2] AS action, NULLIF(f[3], '') AS ip,
         CASE
           WHEN regexp_full_match(f[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
             THEN try_strptime(f[4], '%Y-%m-%dT%H:%M:%SZ')
           WHEN regexp_full_match(f[4], '[0-9]+')
             THEN CASE WHEN TRY_CAST(f[4] AS BIGINT) <= 253402300799
                       THEN make_timestamp(TRY_CAST(f[4] AS BIGINT) * 1000000) END
           WHEN regexp_full_match(f[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND regexp_full_match(f[5], '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(f[4] || ' ' || f[5], '%Y-%m-%d %H:%M:%S')
         END AS event_time,
         CASE WHEN len(f) = 0 THEN 'no_fields'
              WHEN len(f) = 1 THEN 'one_field'
              WHEN f[1] = '' THEN 'empty_user'
              WHEN f[2] = '' THEN 'empty_action' END AS reason
  FROM (SELECT *, {split_sql('line')} AS f
        FROM (SELECT DISTINCT ON (line_id) * FROM access_lines))
),
records AS (SELECT line_id, user_name, action, ip, event_time, arrived_at
            FROM parsed WHERE reason IS NULL)"""

# Per-user login counts over every access line, copies included (skip mode).
LOGIN_COUNTS = f"""
login_counts AS (
  SELECT f[1] AS user_name, count(*) AS cnt
  FROM (SELECT {split_sql('line')} AS f FROM access_lines)
  WHERE len(f) >= 2 AND f[2] = 'login'
  GROUP BY f[1]
)"""

# Corpus lines with the line-1 byte-order mark dropped; every row, or one per (file, line_no).
CORPUS_ALL = """
corpus AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM text_lines
)"""

CORPUS_DISTINCT = """
corpus AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM text_lines)
)"""

# key/value lines split at the first tab and typed (v NULL when invalid).
KV_PARSED = f"""
kv AS (
  SELECT src_file, byte_offset, line,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS k,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS v_text
  FROM kv_lines
),
kv_typed AS (
  SELECT *, {parse_long_sql('v_text')} AS v,
         CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
              WHEN {parse_long_sql('v_text')} IS NULL THEN 'bad_value' END AS reason
  FROM kv
)"""

# user count lines typed (cnt NULL when invalid).
COUNT_PARSED = f"""
cl AS (
  SELECT src_file, byte_offset, line, f[1] AS user_name, {parse_long_sql('f[2]')} AS cnt,
         CASE WHEN len(f) < 2 THEN 'too_few_fields'
              WHEN {parse_long_sql('f[2]')} IS NULL THEN 'bad_count' END AS reason
  FROM (SELECT *, {split_sql('line')} AS f FROM count_lines)
)"""
