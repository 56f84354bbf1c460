"""Report data quality errors that a CSV load silently ignores, by file and record number.

A load pads short records, drops extra fields, replaces invalid UTF-8 bytes, and infers a numeric
column as string if it contains a single 'unknown'. These checks are not part of the load because
numbering the records requires a shuffle of the raw text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    format_string,
    inline,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.types import DataType

from wardway.session import materialize
from wardway.sources import csv_splits, csv_types
from wardway.sources.csv_headers import Headers
from wardway.sources.csv_texts import field_value
from wardway.sources.readers import CSV_DIALECT


def find_csv_errors(
    spark: SparkSession, path: str, min_match_ratio: float = 0.95
) -> DataFrame:
    """Return one row per error in the CSV files, aligning their columns by name.

    A value is a type mismatch if it does not conform to the type matched by at least
    ``min_match_ratio`` of its column's non-null values. A record may have several errors, and
    valid files produce no rows.

    Returns:
        ``file``, the ``record`` number (0 for the header), ``problem``, and the raw record as
        ``text``. For a type mismatch, ``text`` is the invalid value and ``column_name`` is set.
    """
    records = csv_splits.whole_records(spark, path)
    headers = Headers(materialize(records.filter("record = 0")), CSV_DIALECT)
    fields = csv_splits.parsed_fields(col("text"), headers.width, CSV_DIALECT)
    aligned_df = headers.align(
        records.withColumn("fields", fields), "file", "record", "text"
    )
    names = {f"value_{index}": name for index, name in enumerate(headers.names)}
    value_exprs = {
        column: when(col("record") > 0, field_value(col("fields")[index]))
        for index, column in enumerate(names)
    }
    parsed_df = materialize(aligned_df.withColumns(value_exprs).drop("fields"))

    inferred_types = csv_types.usual_types(parsed_df.select(*names), min_match_ratio)
    type_errors = [
        _type_mismatch_error(col(column), names[column], dtype)
        for column, dtype in inferred_types.items()
    ]
    errors = array_compact(array(*_record_errors(), *type_errors))
    return parsed_df.select("file", "record", inline(errors))


def _record_errors() -> list[Column]:
    text = col("text")
    field_count = csv_splits.field_count(col("text"))
    count_message = format_string(
        "%d fields under a header of %d", field_count, "width"
    )
    has_unclosed_quote = csv_splits.leaves_quotes_open(text)
    return [
        _error_struct(has_unclosed_quote, lit("a quote is never closed"), text),
        _error_struct(
            (field_count != col("width")) & ~has_unclosed_quote, count_message, text
        ),
        _error_struct(~is_valid_utf8(text), lit("not UTF-8"), text),
    ]


def _type_mismatch_error(value: Column, name: str, dtype: DataType) -> Column:
    return _error_struct(
        ~csv_types.fits(value, dtype), lit(f"not a {dtype.simpleString()}"), value, name
    )


def _error_struct(
    condition: Column, message: Column, text: Column, name: str | None = None
) -> Column:
    column_name = lit(name).cast("string").alias("column_name")
    sanitized_text = make_valid_utf8(text).alias("text")
    return when(
        condition, struct(column_name, message.alias("problem"), sanitized_text)
    )
