"""Read multiple ``.xlsx`` files into typed DataFrames.

Files are distributed across tasks, where Python only unzips them and extracts their cells; Spark
handles type casting. An unreadable file yields one row with ``problem`` set instead of failing the
job.
"""

import re
from collections.abc import Callable, Iterator
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampNTZType

from wardway.functions.clock import DAY, seconds_interval, timestamp_ntz_literal
from wardway.session import pickle_module_by_value
from wardway.sources import xlsx

pickle_module_by_value(xlsx.__name__)

# Excel stores timestamps as days since one of these epochs, up to the end of the year 9999.
DAY_ZERO = date(1899, 12, 30)
DAY_ZERO_1904 = date(1904, 1, 1)

_EMPTY_CELL = (None, False)
_ROWS_PER_BATCH = 5_000


def read_sheet_rows(
    files: DataFrame, schema: StructType, sheet: str | None = None
) -> DataFrame:
    """Read the data rows of a sheet (the first by default) from every file.

    Columns are matched by header name, ignoring case and order. Missing columns, empty cells and
    values that cannot be cast to the column's type become null. Empty rows are skipped.

    Returns:
        ``file_name``, ``row_no``, the columns of ``schema``, ``absent_columns`` and ``problem``.
    """
    expected_columns = [name.lower() for name in schema.names]

    def extract_records(worksheet: xlsx.Sheet) -> Iterator[dict]:
        header = worksheet.rows.pop(1, {})
        index_by_name = {
            text.lower(): index for index, (text, _) in reversed(header.items())
        }
        column_indices = [index_by_name.get(name) for name in expected_columns]
        file_metadata = {
            "from_1904": worksheet.counts_days_from_1904,
            "absent_columns": [
                name for name in expected_columns if name not in index_by_name
            ],
        }
        for row_no, cells in worksheet.rows.items():
            texts, numeric_flags = zip(
                *[cells.get(index, _EMPTY_CELL) for index in column_indices]
            )
            yield {
                "row_no": row_no,
                "texts": texts,
                "numeric": numeric_flags,
                **file_metadata,
            }

    record_ddl = (
        "row_no int, texts array<string>, numeric array<boolean>, from_1904 boolean,"
        " absent_columns array<string>"
    )
    typed_columns = [
        _cast_cell(col("texts")[index], col("numeric")[index], field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    raw_df = _parse_workbooks(files, sheet, extract_records, record_ddl)
    return raw_df.select(
        "file_name", "row_no", *typed_columns, "absent_columns", "problem"
    )


def read_matrix_cells(files: DataFrame, sheet: str, cell_range: str) -> DataFrame:
    """Read a labelled matrix from every file as one row per cell, including empty cells.

    ``cell_range``, such as 'A2:M14', includes the header row and the row-label column.

    Returns:
        ``file_name``, ``cell_ref``, ``row_label``, ``column_label``, ``text`` and ``problem``.
    """
    range_match = re.fullmatch(r"([A-Z]+)(\d+):([A-Z]+)(\d+)", cell_range)
    if not range_match:
        raise ValueError(f"not a cell range: {cell_range}")
    left = xlsx.column_number(range_match[1])
    right = xlsx.column_number(range_match[3])
    top = int(range_match[2])
    bottom = int(range_match[4])
    letters_by_index = {
        index: _column_letters(index) for index in range(left + 1, right + 1)
    }

    def extract_records(worksheet: xlsx.Sheet) -> Iterator[dict]:
        def get_cell_text(row_no: int, column_no: int) -> str | None:
            return worksheet.rows.get(row_no, {}).get(column_no, _EMPTY_CELL)[0]

        for row_no in range(top + 1, bottom + 1):
            for column_no, letters in letters_by_index.items():
                yield {
                    "cell_ref": f"{letters}{row_no}",
                    "row_label": get_cell_text(row_no, left),
                    "column_label": get_cell_text(top, column_no),
                    "text": get_cell_text(row_no, column_no),
                }

    record_ddl = "cell_ref string, row_label string, column_label string, text string"
    return _parse_workbooks(files, sheet, extract_records, record_ddl)


def _parse_workbooks(
    files: DataFrame,
    sheet: str | None,
    extract_records: Callable[[xlsx.Sheet], Iterator[dict]],
    record_ddl: str,
) -> DataFrame:
    schema = StructType.fromDDL(f"file_name string, {record_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                try:
                    worksheet = xlsx.read_sheet(content.as_py(), sheet)
                except xlsx.WorkbookError as error:
                    yield {"file_name": name, "problem": str(error)}
                else:
                    yield from (
                        {"file_name": name, **record}
                        for record in extract_records(worksheet)
                    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_records(batches)
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    # Avoid a shuffle unless there are too few partitions to use all cores.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    files = files.select("file_name", "file_bytes")
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, "file_name")
    return files.mapInArrow(parse_batches, schema)


def _cast_cell(text: Column, is_numeric: Column, dtype: DataType) -> Column:
    if isinstance(dtype, IntegralType):
        number = when(
            is_numeric | text.rlike(r"\A[0-9]+\z"), text.try_cast("decimal(38,18)")
        )
        return when(number == floor(number), number.try_cast(dtype))
    if isinstance(dtype, TimestampNTZType):
        offset_days = when(col("from_1904"), (DAY_ZERO_1904 - DAY_ZERO).days).otherwise(
            0
        )
        seconds = F.round(
            (when(is_numeric, text.try_cast("double")) + offset_days) * DAY
        )
        low = (date.min - DAY_ZERO).days * DAY
        high = ((date.max - DAY_ZERO).days + 1) * DAY - 1
        valid_seconds = when(seconds.between(low, high), seconds.try_cast("long"))
        return timestamp_ntz_literal(DAY_ZERO) + seconds_interval(valid_seconds)
    return text.try_cast(dtype)


def _column_letters(column_no: int) -> str:
    quotient, remainder = divmod(column_no - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)
