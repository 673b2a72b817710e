"""Text folders: reading lines, writing verbatim delimited lines, safe overwrite.

Reading follows a file line reader: LF, CR and CRLF end a line, a byte-order
mark at the start of a file is skipped, invalid UTF-8 becomes U+FFFD and files
whose names start with ``_`` or ``.`` are ignored.  Writing produces exactly
``a TAB b`` lines, never the CSV writer's quoting, escaping or trimming.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from logtally.sources.paths import qualify


def scan_text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line (column ``line``) of every text file under ``path``.

    Spark's text reader splits at LF, CR and CRLF, skips hidden files and
    drops a byte-order mark at the very start of a file (a mark that starts a
    later line is kept); invalid bytes are replaced with U+FFFD here.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(F.make_valid_utf8(F.col("value")).alias("line"))


def scan_key_value_text(spark: SparkSession, path: str | Sequence[str], sep: str = "\t") -> DataFrame:
    """``(k, v)`` strings of each line split at its first ``sep``; v is '' without one."""
    parts = F.split(F.col("line"), _quote(sep), 2)
    return scan_text_lines(spark, path).select(
        F.get(parts, 0).alias("k"), F.coalesce(F.get(parts, 1), F.lit("")).alias("v")
    )


def _quote(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent + "/")


def root_paths(df: DataFrame) -> list[str]:
    """The files and folders that the readers in ``df``'s plan were given."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            roots = relation.location().rootPaths()
            found += [roots.apply(k).toString() for k in range(roots.size())]
    return found


def guard_output(spark: SparkSession, output: str, inputs: Iterable[str] = (),
                 df: DataFrame | None = None) -> None:
    """Refuse to write ``output`` if it equals, contains or lies inside an input.

    Overwriting a folder that the same plan reads would delete the input before
    it is read.  Inputs are the given paths plus the root folders ``df`` reads, so
    the cost does not grow with the number of files.
    """
    out = qualify(spark, output)
    sources = [qualify(spark, p) for p in inputs]
    if df is not None:
        sources += [qualify(spark, p) for p in root_paths(df)]
    for src in sources:
        if _inside(src, out) or _inside(out, src):
            raise ValueError(f"refusing to write {output!r}: it overlaps input {src!r}")


def to_delimited_lines(df: DataFrame, columns: Sequence[str], sep: str = "\t") -> DataFrame:
    """One ``line`` per row: the columns as plain text joined by ``sep``.

    A null would silently drop its separator in ``concat_ws``, so any null
    fails the job instead.
    """
    no_nulls = None
    for c in columns:
        cond = F.col(c).isNotNull()
        no_nulls = cond if no_nulls is None else (no_nulls & cond)
    checked = df.filter(
        F.when(no_nulls, F.lit(True)).otherwise(F.raise_error(F.lit("null value in delimited output")))
    )
    return checked.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("line"))


def sink_delimited_text(df: DataFrame, path: str, columns: Sequence[str], sep: str = "\t",
                        inputs: Iterable[str] = ()) -> None:
    """Write ``columns`` as verbatim delimited lines, replacing the folder ``path``.

    Rows are written in the frame's partition order, one file per partition.
    The overwrite is refused when ``path`` overlaps an input of ``df``.
    """
    spark = df.sparkSession
    guard_output(spark, path, inputs, df)
    to_delimited_lines(df, columns, sep).write.mode("overwrite").text(path)


def sink_overwrite(df: DataFrame, path: str, writer: Callable[[DataFrameWriter, str], None],
                   inputs: Iterable[str] = ()) -> None:
    """Replace the folder ``path`` with ``df`` written by ``writer``, refusing to touch inputs.

    ``writer`` receives a writer already in overwrite mode, for example
    ``lambda w, p: w.parquet(p)``.  The guard runs before anything is written,
    so a refused call leaves ``path`` as it was.
    """
    guard_output(df.sparkSession, path, inputs, df)
    writer(df.write.mode("overwrite"), path)
