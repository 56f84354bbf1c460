"""Shared job steps for loading input tables and building trips and estimates."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wardway import folders
from wardway.operators import estimates, events, lookups, pairs, trips
from wardway.session import materialize
from wardway.settings import Settings
from wardway.sources import sinks
from wardway.sources.tables import Inputs, fingerprint, read_rule_matrix, read_table

log = logging.getLogger(__name__)

# A trip store consists of the trips table and its lineage metadata.
STORED_TRIPS = "stored_trips"
TRIP_ORIGIN = "stored_trip_origin"


class Loader:
    """Builds a job's common DataFrames. Tables passed as keyword arguments override its inputs."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs | str,
        settings: Settings,
        **tables: DataFrame
    ):
        self.spark = spark
        self.inputs = inputs
        self.settings = settings
        self._opened = tables

    def table(self, name: str) -> DataFrame:
        """Return an input table. File listing and schema validation run only once per job."""
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.inputs, name)
        return self._opened[name]

    def events(self) -> DataFrame:
        """Return events filtered to the configured region and period."""
        return events.select_period(self.table("transport_events"), self.settings)

    def rule_matrix(self) -> DataFrame:
        """Read the raw unit-to-unit rule matrix."""
        return read_rule_matrix(self.spark, self.inputs, self.settings.units)

    def rules(self) -> DataFrame:
        """Return the decoded end-location rules."""
        return lookups.destination_rules(self.rule_matrix())

    def location_map(self) -> DataFrame:
        """Return every location with its departments and units."""
        return lookups.location_map_by_id(
            self.table("location_depts"), self.table("dept_units")
        )

    def department_by_id(self) -> DataFrame:
        """Return a lookup with one department per location id."""
        return lookups.department_by_id(
            self.table("location_depts"), self.table("dept_units")
        )

    def department_by_name(self) -> DataFrame:
        """Return a lookup with one department per location name."""
        return lookups.department_by_name(
            self.table("location_hierarchy"), self.settings
        )

    def trips(self) -> DataFrame:
        """Read id-based trips from the trip store if its lineage matches, or else rebuild them."""
        store_dir = self.inputs.trip_store if isinstance(self.inputs, Inputs) else None
        if store_dir:
            stored_lineage = sinks.read_document(self.spark, store_dir, TRIP_ORIGIN)
            if self.trip_origin().items() <= stored_lineage.items():
                return self.spark.read.parquet(folders.join(store_dir, STORED_TRIPS))
            log.warning(
                "the trips in %s have other settings or inputs; reading the log",
                store_dir,
            )
        return self.assemble_trips()

    def trip_origin(self) -> dict[str, str]:
        """Return id-based trip lineage: the trip rules and fingerprints of the provided tables."""
        tables = ("transport_events", "location_depts", "dept_units")
        fingerprints = {
            name: fingerprint(self.spark, self.inputs, name) for name in tables
        }
        return self.settings.trip_rules() | {
            name: value for name, value in fingerprints.items() if value
        }

    def assemble_trips(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Build id-based trips from the event log, grouping by request and any ``group_cols``."""
        return trips.trips_by_id(
            self.events(), self.department_by_id(), self.settings, group_cols
        )

    def trips_by_name(self) -> DataFrame:
        """Build name-based trips from the event log."""
        return trips.trips_by_name(
            self.events(), self.department_by_name(), self.settings
        )

    def reusable_trips(self, *extra_cols: Column | str) -> DataFrame:
        """Materialize id-based trips for reuse, with id, pair keys, seconds and ``extra_cols``."""
        selected_cols = ["order_id", *pairs.PAIR_KEYS, "duration_seconds", *extra_cols]
        return materialize(self.trips().select(selected_cols))

    def edges(self) -> DataFrame:
        """Build and materialize the department graph's edges from id-based trips."""
        totals_df = pairs.pair_totals(self.trips())
        return materialize(estimates.supported_edges(totals_df, self.settings))

    def estimates(self, trips_df: DataFrame) -> DataFrame:
        """Estimate durations for all department pairs from the given trips."""
        return estimates.estimate_pairs(
            materialize(pairs.pair_totals(trips_df)), self.settings
        )

    def with_end_department(self, df: DataFrame) -> DataFrame:
        """Add the transporter's end department for a trip from ``from_dept`` to ``to_dept``."""
        units = self.table("dept_units")
        return lookups.with_end_department(df, units, self.rules(), self.settings)
