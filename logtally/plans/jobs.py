"""The file-to-file batch jobs: word count, distinct users, login counts and the sorts.

Each job takes its input as a DataFrame (a text folder scanned with
``scan_text_lines`` or a table) and output paths, writes its result and
returns a DataFrame over what it wrote.  Bad lines fail the job by default;
with ``on_malformed='skip'`` they are left out and, when a quarantine path is
given, written there for inspection.

Text outputs replace their folder on each run, and a job refuses to write
into (or over) a folder it reads.  It looks at the rows it was given before it
does anything else, because later steps no longer know where these came from.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import has_fields
from logtally.operators import access_log as al
from logtally.operators import counts as ct
from logtally.operators import kv
from logtally.operators import ordering as od
from logtally.sources.seqfile import scan_sequence_file, sink_sequence_file
from logtally.sources.textfiles import guard_output, sink_delimited_text


def _lines_with_id(lines: DataFrame) -> DataFrame:
    if "line_id" in lines.columns:
        return lines
    return lines.withColumn("line_id", F.lit(None).cast("bigint"))


def read_back_pairs(df_or_spark, path: str, first: str, second: str,
                    second_type: str = "bigint") -> DataFrame:
    """Read ``a TAB b`` lines written by a job, splitting at the last tab."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    pattern = r"(?s)\A(.*)\t([^\t]*)\z"
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).alias(first),
        F.regexp_extract("value", pattern, 2).cast(second_type).alias(second),
    )


def write_quarantine(rows: DataFrame, path: str | None, inputs: Iterable[str] = ()) -> None:
    """Write quarantined rows to their own Parquet table, replacing it."""
    if path is None:
        return
    guard_output(rows.sparkSession, path, inputs, rows)
    rows.write.mode("overwrite").parquet(path)


def word_count_job(lines: DataFrame, output: str, inputs: Iterable[str] = ()) -> DataFrame:
    """Count every token of every line and write ``word TAB count`` lines.

    ``lines`` has a ``line`` column (one row per line; BOMs already handled by
    the reader or ``corpus_lines``).  The empty token counts too.
    """
    from logtally.operators.corpus import word_count

    guard_output(lines.sparkSession, output, inputs, lines)
    counts = word_count(lines.select("line")).checkpoint()
    sink_delimited_text(counts, output, ["word", "cnt"], inputs=inputs)
    return counts


def distinct_users_job(lines: DataFrame, output: str, on_malformed: str = "fail",
                       quarantine: str | None = None, inputs: Iterable[str] = ()) -> DataFrame:
    """Write each distinct user name (field 0 of each line) once per line.

    A whitespace-only line has no user: it fails the job, or in skip mode is
    left out and written to ``quarantine`` with its ``line_id``.
    """
    guard_output(lines.sparkSession, output, inputs, lines)
    lines = _lines_with_id(lines)
    if on_malformed == "skip":
        bad = lines.filter(~has_fields("line", 1)).select("line_id", "line")
        write_quarantine(bad, quarantine, inputs)
    users = ct.distinct_users(al.user_names(lines, on_malformed=on_malformed)).checkpoint()
    sink_delimited_text(users, output, ["user_name"], inputs=inputs)
    return users


def login_counts_job(lines: DataFrame, output: str, action: str = "login",
                     on_malformed: str = "fail", quarantine: str | None = None,
                     inputs: Iterable[str] = ()) -> DataFrame:
    """Count ``action`` lines per user and store (count, user) as a SequenceFile.

    The count is the 32-bit key and the user the text value; a count beyond 32
    bits fails the job.  An earlier output is replaced once the new one is complete.
    """
    guard_output(lines.sparkSession, output, inputs, lines)
    lines = _lines_with_id(lines)
    if on_malformed == "skip":
        write_quarantine(al.too_few_fields(lines).select("line_id", "line"), quarantine, inputs)
    projected = al.project_fields(lines, on_malformed=on_malformed, keep=())
    counts = ct.action_counts(projected, action)
    sink_sequence_file(counts, output, "cnt", "user_name", inputs=inputs)
    return scan_sequence_file(lines.sparkSession, output)


def action_leaderboard(lines: DataFrame, action: str = "login", ascending: bool = False,
                       on_malformed: str = "fail") -> DataFrame:
    """Users ordered by their count of ``action`` lines, as one lazy plan.

    Projection, per-user count and global sort (ties by user name); nothing is
    written.  ``login_leaderboard_job`` numbers and writes this ranking.
    """
    projected = al.project_fields(_lines_with_id(lines), on_malformed=on_malformed, keep=())
    counts = ct.action_counts(projected, action)
    return od.sort_counts_asc(counts) if ascending else od.sort_counts_desc(counts)


def login_leaderboard_job(lines: DataFrame, output: str, action: str = "login",
                          ascending: bool = False, on_malformed: str = "fail",
                          inputs: Iterable[str] = (), quarantine: str | None = None) -> DataFrame:
    """Raw access lines to users ranked by ``action`` count, as one plan.

    Count per user (partial + final aggregate), globally sort by count (range
    exchange, parallel sorts), number the rows and write ``user TAB count``
    lines so the files read in name order give the ranking.  Returns
    ``user_name, cnt, pos``.
    """
    guard_output(lines.sparkSession, output, inputs, lines)
    if on_malformed == "skip":
        bad = al.too_few_fields(_lines_with_id(lines)).select("line_id", "line")
        write_quarantine(bad, quarantine, inputs)
    ranked = od.attach_positions(action_leaderboard(lines, action, ascending, on_malformed))
    sink_delimited_text(ranked, output, ["user_name", "cnt"], inputs=inputs)
    return ranked.select("user_name", "cnt", "pos")


def sort_login_counts_asc_job(count_lines: DataFrame, output: str, on_malformed: str = "fail",
                              quarantine: str | None = None,
                              inputs: Iterable[str] = ()) -> DataFrame:
    """Sort counts ascending (ties by user), keeping every row.

    ``count_lines`` holds ``user count`` text lines or typed (count, user) pairs.
    """
    guard_output(count_lines.sparkSession, output, inputs, count_lines)
    if "cnt" in count_lines.columns:
        parsed = count_lines.select("user_name", F.col("cnt").cast("bigint").alias("cnt"))
    else:
        if on_malformed == "skip":
            write_quarantine(kv.count_lines_quarantine(count_lines), quarantine, inputs)
        parsed = kv.parse_counts(count_lines, on_malformed=on_malformed, keep=())
    ranked = od.attach_positions(od.sort_counts_asc(parsed))
    sink_delimited_text(ranked, output, ["user_name", "cnt"], inputs=inputs)
    return ranked.select("user_name", "cnt", "pos")


def total_sort_desc_job(pairs: DataFrame, output: str, num_shards: int = 2,
                        inputs: Iterable[str] = ()) -> DataFrame:
    """Sort (count, user) pairs by count descending into ``num_shards`` range files.

    The range partitioner sees the count alone, so equal counts share a file;
    within a file rows are ordered by count, then user.  Returns
    ``user_name, cnt, pos, shard``.
    """
    guard_output(pairs.sparkSession, output, inputs, pairs)
    rows = pairs.select("user_name", F.col("cnt").cast("bigint").alias("cnt"))
    sharded = od.range_sorted_shards(rows, "cnt", num_shards, descending=True,
                                     tie_break=[F.col("user_name").asc()])
    ranked = od.attach_positions(sharded, shard_col="shard")
    sink_delimited_text(ranked, output, ["user_name", "cnt"], inputs=inputs)
    return ranked.select("user_name", "cnt", "pos", "shard")


def secondary_sort_report_job(kv_lines: DataFrame, output: str, on_malformed: str = "fail",
                              quarantine: str | None = None, num_files: int | None = None,
                              inputs: Iterable[str] = ()) -> DataFrame:
    """Group ``key TAB integer`` lines by key, values ascending, each group closed by a trailer.

    Every key's lines sit contiguously in one output file.  Returns
    ``line, pos`` with pos the 1-based line number of the whole report.
    """
    guard_output(kv_lines.sparkSession, output, inputs, kv_lines)
    if on_malformed == "skip":
        write_quarantine(kv.kv_quarantine(kv_lines), quarantine, inputs)
    values = kv.kv_values(kv_lines, on_malformed=on_malformed)
    report = od.attach_positions(od.grouped_report(values, "k", "v", num_files=num_files))
    sink_delimited_text(report, output, ["line"], inputs=inputs)
    return report.select("line", "pos")
