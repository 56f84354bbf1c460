"""Read and validate the department and rule sheets of mapping workbook drafts."""

from pyspark.sql import DataFrame

from wardway import schemas
from wardway.operators.lookups import decode_rule
from wardway.operators.relational import aggregate
from wardway.sources import workbooks
from wardway.sources.readers import DEPT_SHEET, RULE_RANGE, RULE_SHEET


def unit_rows(files: DataFrame, sheet: str = DEPT_SHEET) -> DataFrame:
    """Read each draft's department-to-unit mapping, reporting read errors in ``problem``."""
    return workbooks.read_sheet_rows(files, schemas.DEPT_UNITS, sheet)


def rule_cells(
    files: DataFrame, sheet: str = RULE_SHEET, cell_range: str = RULE_RANGE
) -> DataFrame:
    """Decode each draft's rule matrix to one row per cell, reporting read errors in ``problem``."""
    cells_df = workbooks.read_matrix_cells(files, sheet, cell_range).withColumnsRenamed(
        {"row_label": "from_unit", "column_label": "to_unit", "text": "rule_code"}
    )
    return cells_df.withColumn("final_dest", decode_rule("rule_code"))


def validate_drafts(units_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its first validation error as ``problem`` (null if valid)."""
    checks_df = aggregate(
        units_df.unionByName(rules_df, allowMissingColumns=True),
        ["file_name"],
        unreadable="min(problem)",
        lacking="min(array_min(array_intersect(absent_columns, array('dept', 'unit'))))",
        has_units="any(dept IS NOT NULL AND unit IS NOT NULL)",
        has_rules="any(from_unit IS NOT NULL AND to_unit IS NOT NULL AND final_dest IS NOT NULL)",
    )
    problem_sql = """CASE
        WHEN unreadable IS NOT NULL THEN unreadable
        WHEN lacking IS NOT NULL THEN 'no column ' || lacking
        WHEN NOT has_units THEN 'no department has a unit'
        WHEN NOT has_rules THEN 'the matrix has no labelled rule'
    END"""
    return checks_df.selectExpr("file_name", f"{problem_sql} AS problem")
