"""Jobs that analyse the department graph and the larger location-level graph."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from wardway.functions.numbers import null_if_infinite
from wardway.operators import network, paths
from wardway.operators.pairs import PAIR_KEYS, mean_minutes_sql
from wardway.operators.relational import aggregate, join_both_ends
from wardway.plans.loading import Loader
from wardway.session import materialize, tidy
from wardway.settings import BY_ID, Settings
from wardway.sources import sinks
from wardway.sources.tables import Inputs


@tidy
def graph_edges(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the department graph as the ``graph_nodes`` and ``graph_edges`` tables."""
    target_dir = sinks.resolve_output_dir(spark, output_dir)
    edges = Loader(spark, inputs, settings).edges()
    nodes = sinks.write_table(network.index_nodes(edges), target_dir, "graph_nodes")
    indexed_edges = join_both_ends(
        edges.toDF(*PAIR_KEYS, "weight"), nodes, "{end}_dept", "dept"
    )
    return sinks.write_table(
        indexed_edges.select(*PAIR_KEYS, "from_node", "to_node", "weight"),
        target_dir,
        "graph_edges",
    )


@tidy
def shortest_paths_directed(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute all-pairs shortest paths on the directed department graph."""
    edges = Loader(spark, inputs, settings).edges()
    return paths.all_pairs_shortest_paths(edges, directed=True).toDF(
        *PAIR_KEYS, "minutes"
    )


@tidy
def shortest_path_routes(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Return the departments along the shortest path for each path-based estimate."""
    edges = Loader(spark, inputs, settings).edges()
    routes = network.shortest_routes(edges, settings.directed)
    return routes.join(edges, network.ENDPOINT_COLUMNS, "left_anti").toDF(
        *PAIR_KEYS, "minutes", "hops", "route"
    )


@tidy
def path_holdout_error(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Evaluate the shortest-path fallback on each observed pair with its own trips held out."""
    edges = Loader(spark, inputs, settings).edges()
    detours = network.shortest_detours(edges).toDF(*PAIR_KEYS, "detour_minutes")
    comparison_df = edges.toDF(*PAIR_KEYS, "avg_time").join(detours, PAIR_KEYS)
    return comparison_df.withColumn(
        "ratio", null_if_infinite("detour_minutes") / col("avg_time")
    )


@tidy
def department_components(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Find the connected components of the department graph, which explain unreachable pairs."""
    return network.connected_components(Loader(spark, inputs, settings).edges())


@tidy
def nearest_unit_department(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """For each department, find the nearest department in every unit, such as the nearest exit."""
    loader = Loader(spark, inputs, settings)
    return network.nearest_by_unit(
        loader.edges(), loader.table("dept_units"), settings.directed
    )


@tidy
def location_paths_from_hub(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute shortest-path minutes from the busiest destination to every other location.

    Nodes in this graph are individual locations, and a single trip is enough to create an edge.
    """
    endpoint_exprs = [
        "transport_from_location_id AS origin",
        "transport_to_location_id AS destination",
    ]
    routes = aggregate(
        Loader(spark, inputs, settings).trips(),
        endpoint_exprs,
        minutes=mean_minutes_sql("sum(duration_seconds)", "count(*)"),
        trips="count(*)",
    )
    edges = materialize(routes.dropna())
    arrival_counts_df = aggregate(edges, ["destination"], trips="sum(trips)")
    top_destination_df = arrival_counts_df.orderBy(desc("trips"), "destination").limit(
        1
    )
    hub_df = materialize(top_destination_df.selectExpr("destination AS origin"))
    distances_df = paths.shortest_paths_from_sources(edges, hub_df, settings.directed)
    return (
        paths.distinct_nodes(edges)
        .join(distances_df.selectExpr("destination AS node", "minutes"), "node", "left")
        .select(
            col("node").alias("location_id"),
            hub_df.scalar().alias("hub_id"),
            coalesce("minutes", lit(math.inf)).alias("minutes"),
        )
    )
