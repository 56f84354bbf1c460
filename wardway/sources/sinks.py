"""Writers for Parquet tables, small JSON documents and CSV files.

Each writer takes the job's output folder and writes to its own subfolder, so a rerun overwrites
only that output.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wardway import folders
from wardway.session import new_shared_path

log = logging.getLogger(__name__)

# CSV representations of null and infinity.
CSV_NULL, CSV_INFINITY = "NA", "Inf"
# Timestamp format for CSV exports.
CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# About 160 MB per file for the event log.
RECORDS_PER_CSV_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new shared folder."""
    return str(output_dir) if output_dir else new_shared_path(spark, "output")


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a ``_SUCCESS`` marker on commit."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def claim_output_dir(
    spark: SparkSession, folder: str, settings: Mapping[str, object]
) -> None:
    """Record the settings used to write ``folder``, or raise if it was written with other settings.

    A resumed job reuses committed output, which is safe only if the settings are unchanged.
    """
    expected = {name: str(value) for name, value in settings.items()}
    settings_path = folders.join(folder, "_settings.json")
    recorded = folders.read_json(spark, settings_path)
    if recorded is None and not folders.has_subfolders(spark, folder):
        folders.write_json_atomic(spark, settings_path, expected)
    elif recorded != expected:
        raise ValueError(
            f"{folder} was made with other settings: {recorded}, not {expected}"
        )


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the Parquet table ``folder/name`` and read it back."""
    path = folders.join(folder, name)
    overwrite_writer(df).option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by
    )
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_partition(
    df: DataFrame, folder: str, name: str, column: str, value: str
) -> None:
    """Overwrite one partition of the table ``folder/name`` with ``df``, even if ``df`` is empty."""
    partition = folders.partition(df.sparkSession, column, value)
    write_table(df.drop(column), folders.join(folder, name), partition)


def write_document(spark: SparkSession, document: dict, folder: str, name: str) -> None:
    """Write a report or a set of fitted parameters as one line of JSON under ``folder/name``."""
    text = json.dumps(document, default=str)
    path = folders.join(folder, name)
    overwrite_writer(spark.range(1, numPartitions=1).select(lit(text))).text(path)
    log.info("wrote %s: %s", path, text)


def read_document(spark: SparkSession, folder: str, name: str) -> dict:
    """Read a JSON document written by ``write_document``."""
    return json.loads(spark.read.text(folders.join(folder, name)).first().value)


def dated_name(prefix: str, run_date: date | None) -> str:
    """Return ``prefix`` followed by the run date, which defaults to today."""
    return f"{prefix} {run_date or date.today():%Y-%m-%d}"


def write_dated_csv(
    df: DataFrame, folder: str, prefix: str, run_date: date | None = None
) -> str:
    """Write ``df`` as UTF-8 CSV part files with headers to ``folder/<prefix> <date>.csv``."""
    path = folders.join(folder, dated_name(prefix, run_date) + ".csv")
    formatted_df = df.selectExpr(*map(_csv_field_sql, df.schema))
    overwrite_writer(formatted_df).options(**_CSV_OPTIONS).csv(path)
    log.info("wrote %s", path)
    return path


def write_csv_export(
    df: DataFrame, folder: str, name: str, records_per_file: int = RECORDS_PER_CSV_FILE
) -> str:
    """Export a full table as UTF-8 CSV part files with headers to ``folder/<name>.csv``.

    All fields are quoted. Nulls are written as 'NA', timestamps have microsecond precision and
    strings are unchanged. Strings may contain line breaks, which make a file non-splittable, so
    each part file is limited to ``records_per_file`` records.
    """
    path = folders.join(folder, f"{name}.csv")
    formats = dict.fromkeys(("timestampFormat", "timestampNTZFormat"), CSV_TIME)
    writer = overwrite_writer(df).options(
        **_CSV_OPTIONS, **formats, maxRecordsPerFile=records_per_file
    )
    writer.csv(path, nullValue=CSV_NULL, quoteAll=True)
    log.info("wrote %s", path)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of ``write_dated_csv``, returning every field as an unquoted string."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.schema(schema).csv(path).fillna("")


def _csv_field_sql(field: StructField) -> str:
    expr = f"string({field.name})"
    if field.dataType == DoubleType():
        # Cast to decimal where needed to avoid scientific notation.
        digits = f"IF(contains({expr}, 'E'), string(CAST({field.name} AS decimal(38,15))), {expr})"
        trimmed = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {digits}))"
        expr = f"replace({trimmed}, 'Infinity', '{CSV_INFINITY}')"
    return f"coalesce({expr}, '{CSV_NULL}') AS {field.name}"
