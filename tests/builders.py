"""Builders for test input tables and files. All requests, ids and names are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import TABLE_NAMES
from wardway import schemas
from wardway.settings import UNITS

DAY = "2017-09-05"

# Rooms 1 to 9 map to departments 101 to 109, named WARD 1 to WARD 9.
LOOKUPS = {
    "location_depts": [
        {"location_id": n, "department_id": 100 + n} for n in range(1, 10)
    ],
    "dept_units": [
        {"dept": 100 + n, "dept_name": f"Ward {n}", "unit": "medical"}
        for n in range(1, 10)
    ],
    "location_hierarchy": [
        {"loc_descr": f"ROOM {n}", "dept_descr": f"Site Ward {n}"} for n in range(1, 10)
    ],
    "unit_rules": [{"origin": "medical", "medical": "B"}],
}


def at(time: str) -> datetime:
    """Parse a full timestamp, or a time of day on the default date ``DAY``."""
    return datetime.fromisoformat(time if "-" in time else f"{DAY} {time}")


def make_event(
    request_id: int, status: str, time: str | None, route=(1, 2), **overrides
) -> dict:
    """Build an event log row, by default for a completed one-way patient request."""
    return {
        "transport_request_id": request_id,
        "transport_type": "Patient",
        "transport_from_location": f"Site Room {route[0]}",
        "transport_from_location_id": route[0],
        "transport_to_location": f"room {route[1]}",
        "transport_to_location_id": route[1],
        "region_name": "Main Region",
        "current_status": "Completed",
        "assignment_status": status,
        "event_instant_local_dttm": time and at(time),
        "transporter_id": 7,
        "transport_date": at("00:00"),
        "loaded_at": at("23:00"),
        **overrides,
    }


def make_trip(
    request_id: int,
    acknowledged="10:00",
    started="10:03",
    completed="10:10",
    **overrides,
) -> list:
    """Build the four events of a standard trip."""
    statuses = ("Assigned", "Acknowledged", "In Progress", "Completed")
    times = ("09:55", acknowledged, started, completed)
    return [
        make_event(request_id, status, time, **overrides)
        for status, time in zip(statuses, times)
    ]


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table using the declared schema of the named input table."""
    schema = schemas.TABLES.get(name) or schemas.rule_matrix(UNITS)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables as Parquet, using defaults for any omitted lookup tables."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in (LOOKUPS | tables).items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_messy_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables with extra nulls, duplicate rows, randomized row order and hot keys."""
    rng = np.random.default_rng(5)

    def replace_where(
        table: pa.Table, name: str, mask: np.ndarray, value: object
    ) -> pa.Table:
        column = pc.if_else(mask, pa.scalar(value, table[name].type), table[name])
        return table.set_column(table.column_names.index(name), name, column)

    for name in TABLE_NAMES:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        if "file_name" not in table.column_names:
            if name == "transport_events":
                request_ids = table["transport_request_id"].to_numpy()
                table = replace_where(table, "transporter_id", request_ids % 3 == 0, 1)
                table = replace_where(
                    table, "transport_request_id", request_ids % 11 == 0, 1
                )
            n_rows = table.num_rows
            row_indices = np.concatenate(
                [np.arange(n_rows), rng.integers(n_rows, size=1 + n_rows // 20)]
            )
            table = table.take(rng.permutation(row_indices))
            for column in table.column_names:
                if column != "transport_request_id":
                    null_mask = rng.random(table.num_rows) < 0.0005 + 1 / n_rows
                    table = replace_where(table, column, null_mask, None)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline=False, properties=""
) -> bytes:
    """Build an .xlsx file. Sheet parts are numbered in reverse tab order; bytes cells are raw XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bytes):
            return value.decode()
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{chr(65 + n)}{row_number}", v)
            for n, v in enumerate(values)
            if v is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="s" Type="{office_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[part] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
        rels_xml += f'<Relationship Id="r{index}" Type="{office_ns}/worksheet" Target="{part}"/>'
    workbook_xml = f'<workbook {main_xmlns} xmlns:r="{office_ns}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    parts |= {
        "workbook.xml": workbook_xml,
        "sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
        "_rels/workbook.xml.rels": f'<Relationships xmlns="{package_ns}">{rels_xml}</Relationships>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, xml in parts.items():
            archive.writestr(f"xl/{part}", xml)
    return buffer.getvalue()


def make_snapshot(events: Sequence[Mapping], inline=False) -> bytes:
    """Build an event log workbook with reversed columns and timestamps as Excel serial dates."""
    columns = schemas.SNAPSHOT_COLUMNS[::-1]

    def to_cell_value(value):
        if isinstance(value, datetime):
            return (value - datetime(1899, 12, 30)).total_seconds() / 86400
        return value

    rows = [[to_cell_value(event.get(name)) for name in columns] for event in events]
    return make_workbook(
        {"Log": [[name.upper() for name in columns], *rows], "Notes": [["x"]]}, inline
    )


def make_file_rows(**contents: bytes) -> list[dict]:
    """Build one row per file, containing its name and binary content."""
    return [
        {"file_name": name, "file_bytes": content} for name, content in contents.items()
    ]
