"""Command line entry point: ``python -m logtally JOB --input PATH --output PATH``.

Runs one of the batch jobs over a text folder (or a Parquet table with
``--format parquet``) and exits non-zero when the job fails.  The ``stream-*``
jobs read new Parquet files of access lines from ``--input`` and keep their
progress in ``--checkpoint``; with ``--once`` they process what is there and
stop, otherwise they run until stopped.
"""

from __future__ import annotations

import argparse
import sys

from logtally.operators.corpus import corpus_lines
from logtally.plans import jobs
from logtally.session import build_session
from logtally.sources.seqfile import scan_sequence_file
from logtally.sources.textfiles import scan_text_lines

JOBS = ("word-count", "distinct-users", "login-counts", "login-leaderboard",
        "sort-counts-asc", "total-sort-desc", "secondary-sort-report")
STREAM_JOBS = ("stream-ingest", "stream-login-counts", "stream-windowed-counts", "stream-dedup")


def _run_stream(spark, a) -> None:
    from logtally.streaming import access_stream as st

    lines = st.read_access_stream(spark, a.input)
    if a.job == "stream-ingest":
        started = st.start_ingest(lines, a.output, a.quarantine or a.output + "_quarantine",
                                  a.checkpoint, once=a.once)
    elif a.job == "stream-login-counts":
        started = st.start_login_counts(lines, a.output, a.quarantine or a.output + "_quarantine",
                                        a.checkpoint, action=a.action, once=a.once)
    elif a.job == "stream-windowed-counts":
        started = st.start_windowed_action_counts(lines, a.output, a.checkpoint, once=a.once)
    else:
        started = [st.start_dedup_lines(lines, a.output, a.checkpoint, once=a.once)]
    for q in started if isinstance(started, list) else [started]:
        q.awaitTermination()


def _read(spark, path: str, fmt: str):
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "sequence":
        return scan_sequence_file(spark, path)
    return scan_text_lines(spark, path)


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run one job and return the exit status (0 ok, 1 failed)."""
    p = argparse.ArgumentParser(prog="logtally", description=__doc__)
    p.add_argument("job", choices=JOBS + STREAM_JOBS)
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--format", choices=("text", "parquet", "sequence"), default="text")
    p.add_argument("--action", default="login")
    p.add_argument("--skip-malformed", action="store_true")
    p.add_argument("--quarantine")
    p.add_argument("--ascending", action="store_true")
    p.add_argument("--shards", type=int, default=2)
    p.add_argument("--checkpoint", help="progress folder of a stream-* job")
    p.add_argument("--once", action="store_true", help="process the files present, then stop")
    p.add_argument("--master")
    a = p.parse_args(argv)
    mode = "skip" if a.skip_malformed else "fail"
    spark = build_session(a.master)
    try:
        if a.job in STREAM_JOBS:
            if not a.checkpoint:
                raise ValueError("stream jobs need --checkpoint")
            _run_stream(spark, a)
            return 0
        src = _read(spark, a.input, a.format)
        inputs = [a.input]
        if a.job == "word-count":
            lines = corpus_lines(src) if "line_no" in src.columns else src
            jobs.word_count_job(lines, a.output, inputs=inputs)
        elif a.job == "distinct-users":
            jobs.distinct_users_job(src, a.output, mode, a.quarantine, inputs)
        elif a.job == "login-counts":
            jobs.login_counts_job(src, a.output, a.action, mode, a.quarantine, inputs)
        elif a.job == "login-leaderboard":
            jobs.login_leaderboard_job(src, a.output, a.action, a.ascending, mode, inputs, a.quarantine)
        elif a.job == "sort-counts-asc":
            jobs.sort_login_counts_asc_job(src, a.output, mode, a.quarantine, inputs)
        elif a.job == "total-sort-desc":
            jobs.total_sort_desc_job(src, a.output, a.shards, inputs)
        else:
            jobs.secondary_sort_report_job(src, a.output, mode, a.quarantine, inputs=inputs)
    except Exception as exc:  # any failure of the job ends the process with status 1
        print(f"logtally {a.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
