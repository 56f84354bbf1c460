"""Jobs that build the lookup tables and use them to enrich events."""

from pyspark.sql import DataFrame, SparkSession

from wardway.operators import events, lookups
from wardway.plans.loading import Loader
from wardway.session import materialize
from wardway.settings import BY_ID, BY_NAME, Settings
from wardway.sources.tables import Inputs, read_table


def location_map_by_id(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """List every location with its department and that department's unit."""
    return Loader(spark, inputs, BY_ID).location_map()


def location_map_by_name(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_NAME
) -> DataFrame:
    """Build the lookup from location names to cleaned department names."""
    return lookups.location_map_by_name(
        read_table(spark, inputs, "location_hierarchy"), settings
    )


def destination_rules(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Decode the transporter's end-location rule for every pair of units."""
    return Loader(spark, inputs, settings).rules()


def enriched_events_by_id(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Enrich events with departments, units and destination rules; flag those usable for trips."""
    loader = Loader(spark, inputs, settings)
    return events.enrich_by_id(
        loader.events(), materialize(loader.location_map()), loader.rules()
    )


def enriched_events_by_name(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_NAME
) -> DataFrame:
    """Clean each event's location names, join departments and flag usable patient events."""
    location_map = location_map_by_name(spark, inputs, settings)
    return events.enrich_by_name(
        Loader(spark, inputs, settings).events(), location_map, settings
    )
