"""Declared schemas of the input tables, and the check of a source against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
WALL_CLOCK = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in columns.items()])


TRANSPORT_EVENTS = _build_schema(
    transport_request_id=ID,
    transport_type=TEXT,
    transport_from_location=TEXT,
    transport_from_location_id=ID,
    transport_to_location=TEXT,
    transport_to_location_id=ID,
    round_trip_yn=TEXT,
    transport_mode=TEXT,
    request_source=TEXT,
    request_department=TEXT,
    cancel_event_dttm=WALL_CLOCK,
    region_id=ID,
    region_name=TEXT,
    sector_id=ID,
    sector_name=TEXT,
    transport_priority=TEXT,
    transport_from_type=TEXT,
    transport_to_type=TEXT,
    current_status=TEXT,
    additional_requirements=TEXT,
    assignment_status=TEXT,
    event_instant_local_dttm=WALL_CLOCK,
    transporter_id=ID,
    transport_delay_reason=TEXT,
    pat_id=TEXT,
    pat_mrn_id=TEXT,
    transport_date=WALL_CLOCK,
    loaded_at=WALL_CLOCK,
)

# Rows that agree in these columns are one event, whichever load brought them.
EVENT_COLUMNS = [name for name in TRANSPORT_EVENTS.names if name != "loaded_at"]

# What the id-based jobs take from the log. It holds no patient identifiers.
EXTRACT_COLUMNS = EVENT_COLUMNS[: EVENT_COLUMNS.index("transporter_id") + 1]

# What the name-based jobs take from the log, and what a workbook snapshot holds.
SNAPSHOT_COLUMNS = [
    "transport_request_id",
    "pat_id",
    "pat_mrn_id",
    "transport_type",
    "transport_from_location",
    "transport_to_location",
    "round_trip_yn",
    "transport_mode",
    "cancel_event_dttm",
    "transport_priority",
    "transport_from_type",
    "transport_to_type",
    "current_status",
    "additional_requirements",
    "assignment_status",
    "event_instant_local_dttm",
    "transporter_id",
    "transport_delay_reason",
]
SNAPSHOT_EVENTS = StructType([TRANSPORT_EVENTS[name] for name in SNAPSHOT_COLUMNS])

LOCATION_DEPTS = _build_schema(
    location_id=ID,
    location_description=TEXT,
    department_id=ID,
    department_description=TEXT,
)
DEPT_UNITS = _build_schema(dept=ID, dept_name=TEXT, unit=TEXT)
LOCATION_HIERARCHY = _build_schema(loc_descr=TEXT, dept_descr=TEXT)
BINARY_FILES = _build_schema(file_name=TEXT, file_bytes=BinaryType())
TEXT_FILES = _build_schema(file_name=TEXT, file_text=TEXT)

TABLES = {
    "transport_events": TRANSPORT_EVENTS,
    "location_depts": LOCATION_DEPTS,
    "dept_units": DEPT_UNITS,
    "location_hierarchy": LOCATION_HIERARCHY,
    "snapshot_workbooks": BINARY_FILES,
    "mapping_workbooks": BINARY_FILES,
    "hierarchy_files": TEXT_FILES,
}


class SchemaError(ValueError):
    """A source does not have the columns that its table declares."""


def to_nullable_struct(schema: StructType | str) -> StructType:
    """Accept a schema or its DDL text, and allow nulls everywhere, as Parquet does."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def rule_matrix(units: Sequence[str]) -> StructType:
    """Schema of the end-location matrix: the origin's unit, then a column per destination unit."""
    return _build_schema(**dict.fromkeys(["origin", *units], TEXT))


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Give ``df`` the declared names, order and types, whatever the case of its own names.

    Raises:
        SchemaError: A declared column is absent. Reading it as nulls would publish wrong results.
    """
    if df.schema == schema:
        return df
    present = {name.lower(): name for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *[
            f"CAST({quoted(present[field.name.lower()])} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        ]
    )


def quoted(name: str) -> str:
    """Refer to a column whose name may hold dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
