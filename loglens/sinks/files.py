"""File sinks and the reader for saved interval counts.

* Reports are one headerless delimited file with LF line ends, in report
  order. A report is small by construction (bounded by levels x intervals),
  so it is coalesced into a single task only after it is aggregated and sorted.
* Interval counts are ``bucket<TAB>count`` lines in any number of files; they
  are the resumable intermediate of the error ranking and are left in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First "digits, ASCII white space, digits" substring of a saved count line.
# Java's \s is exactly space, tab, LF, VT, FF and CR.
COUNT_LINE = r"([0-9]+)\s+([0-9]+)"


def write_report(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as one headerless ``sep``-delimited file with LF line ends.

    Keeps the row order of ``df`` and refuses a path that already exists.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", "false")
        .option("sep", sep)
        .option("lineSep", "\n")
        .option("quoteAll", "false")
        .csv(path)
    )


def write_csv_report(df: DataFrame, path: str) -> None:
    """One comma-separated report file (level counts, histograms, longest tokens)."""
    write_report(df, path, sep=",")


def write_tsv_report(df: DataFrame, path: str) -> None:
    """One tab-separated report file (the error-interval ranking)."""
    write_report(df, path, sep="\t")


def write_interval_counts(counts: DataFrame, path: str) -> None:
    """Save ``bucket<TAB>n_errors`` lines in any number of files; refuses an existing path."""
    (
        counts.select(F.col("bucket").cast("string"), F.col("n_errors").cast("string"))
        .write.mode("errorifexists")
        .option("header", "false")
        .option("sep", "\t")
        .option("lineSep", "\n")
        .csv(path)
    )


def count_line_fields(line: str | Column) -> tuple[Column, Column, Column]:
    """(has_shape, bucket, n_errors) of a saved count line.

    ``has_shape`` is true when the line contains digits, white space, digits;
    bucket and n_errors are NULL when a number exceeds the 64-bit range.
    """
    c = F.col(line) if isinstance(line, str) else line
    has_shape = F.coalesce(c.rlike(COUNT_LINE), F.lit(False))
    bucket = F.regexp_extract(c, COUNT_LINE, 1).try_cast("long")
    n_errors = F.regexp_extract(c, COUNT_LINE, 2).try_cast("long")
    return has_shape, F.when(has_shape, bucket), F.when(has_shape, n_errors)


def parse_interval_count_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Keep rows whose ``line`` holds a readable count; add ``bucket``, ``n_errors``."""
    has_shape, bucket, n_errors = count_line_fields(line)
    parsed = df.withColumn("bucket", bucket).withColumn("n_errors", n_errors)
    return parsed.where(has_shape & F.col("bucket").isNotNull() & F.col("n_errors").isNotNull())


def read_interval_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Reload saved count files as ``bucket BIGINT, n_errors BIGINT``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_interval_count_lines(lines).select("bucket", "n_errors")


def write_reports_per_run(ranked: DataFrame, path: str, run_column: str = "run_id") -> None:
    """One headerless tab-separated file per run, rows in the order of ``ranked``.

    Each run's rows are brought to one task (the file is per run by design)
    and keep their ranking order; files land in ``<path>/<run_column>=<id>/``.
    """
    (
        ranked.repartition(run_column)
        .sortWithinPartitions(run_column, "_order")
        .drop("_order")
        .write.mode("errorifexists")
        .partitionBy(run_column)
        .option("header", "false")
        .option("sep", "\t")
        .option("lineSep", "\n")
        .csv(path)
    )


def write_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rejected rows (with their reason) as a Parquet table at ``path``."""
    rejected.write.mode(mode).parquet(path)
