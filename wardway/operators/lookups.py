"""Location-to-department lookups and unit-pair rules for a trip's end department."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from wardway.functions.names import clean_name
from wardway.operators.relational import join_both_ends, lookup_join
from wardway.session import materialize
from wardway.settings import Settings

# Maps each code in the unit-to-unit rule matrix to the transporter's final destination.
RULE_CODES = {
    "A": "from_dept",
    "B": "to_dept",
    "C": "from_dept",
    "D": "fixed_dept",
    "E": "from_dept",
    "F": "to_dept",
    "G": "to_dept",
    "H": "to_dept",
}


def location_map_by_id(locations: DataFrame, units: DataFrame) -> DataFrame:
    """Map each location to its department and that department's units, keeping duplicates."""
    renamed = locations.selectExpr(
        "location_id AS loc",
        "location_description AS loc_desc",
        "department_id AS dept",
        "department_description AS dept_desc",
    )
    return lookup_join(renamed, units.select("dept", "unit"), ["dept"])


def department_by_id(locations: DataFrame, units: DataFrame) -> DataFrame:
    """Return one ``dept`` per ``loc``, choosing the lowest department ID that has a unit.

    Trips join to this deduplicated lookup so that duplicate rows cannot double-count a trip.
    """
    loc_depts = locations.selectExpr("location_id AS loc", "department_id AS dept")
    with_unit = loc_depts.join(units.filter("unit IS NOT NULL"), "dept", "left_semi")
    return with_unit.groupBy("loc").agg(expr("min(dept) AS dept"))


def location_map_by_name(hierarchy: DataFrame, settings: Settings) -> DataFrame:
    """Return distinct pairs of location name (``loc``) and cleaned department name (``dept``).

    A location under the placeholder department is treated as its own department.
    """
    location = col("loc_descr")
    department = col("dept_descr")
    department = when(department == settings.placeholder, location).otherwise(
        department
    )
    if settings.clean_lookup_names:
        location = clean_name(location, settings.token)
    cleaned_dept = clean_name(department, settings.token)
    return hierarchy.select(
        location.alias("loc"), cleaned_dept.alias("dept")
    ).distinct()


def department_by_name(hierarchy: DataFrame, settings: Settings) -> DataFrame:
    """Return one ``dept`` per ``loc``, choosing the first department name in code point order."""
    loc_depts = location_map_by_name(hierarchy, settings).filter("dept IS NOT NULL")
    return loc_depts.groupBy("loc").agg(expr("min(dept) AS dept"))


def decode_rule(code_col: str) -> Column:
    """Map a rule code to its ``RULE_CODES`` value, or null if there is no exact match."""
    cases = " ".join(
        f"WHEN '{code}' THEN '{target}'" for code, target in RULE_CODES.items()
    )
    return expr(f"CASE {code_col} {cases} END")


def destination_rules(matrix: DataFrame) -> DataFrame:
    """Unpivot the matrix to ``from_unit``, ``to_unit`` and ``final_dest``, keeping empty cells."""
    cells = matrix.unpivot("origin", None, "to_unit", "code").toDF(
        "from_unit", "to_unit", "code"
    )
    return cells.withColumn("final_dest", decode_rule("code")).drop("code")


def rule_department_sql(final_dest: str, settings: Settings) -> str:
    """Build SQL resolving a decoded rule to a department. Needs ``from_dept`` and ``to_dept``."""
    return (
        f"CASE {final_dest} WHEN 'from_dept' THEN from_dept WHEN 'to_dept' THEN to_dept"
        f" WHEN 'fixed_dept' THEN {settings.fixed_dept:d} END"
    )


def with_end_department(
    trips: DataFrame, units: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``end_dept``, the transporter's department at the end of each trip.

    Departments with multiple units can match multiple rules, in which case the lowest resolved
    department is used. If no rule matches, it defaults to the trip's destination. Units and
    outbound rules are collected into per-department sets, bounded by the size of the rule matrix,
    so the join neither duplicates nor shuffles trips.
    """
    outbound_rules = units.join(rules.dropna(), expr("unit = from_unit")).selectExpr(
        "dept", "struct(to_unit, final_dest) AS rule"
    )
    inbound_units = units.join(rules, expr("unit = to_unit"), "left_semi").select(
        "dept", "unit"
    )
    departments = (
        outbound_rules.unionByName(inbound_units, allowMissingColumns=True)
        .groupBy("dept")
        .agg(expr("collect_set(rule) AS rules"), expr("collect_set(unit) AS units"))
    )
    matched = "filter(from_rules, rule -> array_contains(to_units, rule.to_unit))"
    candidates = f"transform({matched}, rule -> {rule_department_sql('rule.final_dest', settings)})"
    return join_both_ends(
        trips, materialize(departments), "{end}_dept", "dept"
    ).selectExpr(
        *trips.columns, f"coalesce(array_min({candidates}), to_dept) AS end_dept"
    )
