"""Compact summaries of large operator outputs, for comparing results across pipeline runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    expr,
    format_string,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wardway.llm.periodic_runs import RunLimits, collapse_runs

# Matches any sequence of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def words_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the whitespace-normalized text, so layout does not affect it."""
    return sha2(trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " ")), 256)


def periodic_run_report(docs: DataFrame, limits: RunLimits = RunLimits()) -> DataFrame:
    """Return the periodic run count, longest run and output digests for each document.

    Ties for the longest run are broken by earliest start, then shortest period. The exponent is the
    run's length divided by its period. The four longest-run columns are null if there are no runs.
    """

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    longest_run = expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    serialized_runs = array_join(transform("runs", format_run), "")
    return (
        collapse_runs(docs.select("doc_id", "text"), limits)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(serialized_runs, 256).alias("runs_sha256"),
            words_digest("collapsed").alias("collapsed_sha256"),
        )
    )
