"""Divide the customers' locations into compact delivery zones, by weighted k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.common import SEED
from tallyhouse.sources.scratch import materialize

NUM_ZONES = 12

# Centres are settled when none is further than this many degrees from the mean of its zone.
CONVERGENCE_TOLERANCE_DEGREES = 0.005
MAX_ITERATIONS = 200

# Seeding draws by partition, so a fixed number of them gives the same zones on any cluster.
INIT_PARTITIONS = 8

# Centres are kept to about ten centimetres, which hides the order in which tasks summed them.
CENTRE_DECIMALS = 6

Position = tuple[float, float]


def delivery_zones(
    centroids: DataFrame, stg_customers: DataFrame, zones: int = NUM_ZONES
) -> DataFrame:
    """Assign each zip prefix with customers to the nearest of ``zones`` centres.

    A zip weighs as much as it has customers. No zone is empty, so there are fewer only if there are
    fewer distinct positions. Zones are numbered from south to north.
    """
    demand = stg_customers.groupBy(
        F.expr("customer_zip_code_prefix AS zip_code_prefix")
    ).agg(F.expr("count(*) AS customers"))
    zips = materialize(demand.join(centroids, "zip_code_prefix"), "customer-zips")
    positions = zips.select("lat", "lng").distinct().take(zones + 1)
    if len(positions) <= zones:
        centres = sorted(map(tuple, positions))
    else:
        centres = _refine_centres(zips, _cluster(zips, zones), zones)
    return _assign_nearest_centre(zips, centres).select(
        "zip_code_prefix", "customers", "zone_id", "zone_lat", "zone_lng"
    )


def _cluster(zips: DataFrame, zones: int) -> list[Position]:
    points = (
        zips.repartition(INIT_PARTITIONS, "zip_code_prefix")
        .sortWithinPartitions("zip_code_prefix")
        .select("customers", array_to_vector(F.array("lat", "lng")).alias("features"))
    )
    kmeans = KMeans(
        k=zones,
        weightCol="customers",
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE_DEGREES,
    )
    return [_round_centre(*centre) for centre in kmeans.fit(points).clusterCenters()]


def _refine_centres(
    zips: DataFrame, centres: list[Position], zones: int
) -> list[Position]:
    """Move centres to their zones' means until they rest, and refill zones that k-means left empty.

    Usually the first pass only confirms the clustering.
    """
    for _ in range(MAX_ITERATIONS):
        assigned = _assign_nearest_centre(zips, centres)
        zone_means = assigned.groupBy("zone_id").agg(
            F.expr("sum(lat * customers) / sum(customers)"),
            F.expr("sum(lng * customers) / sum(customers)"),
        )
        means = {
            zone: _round_centre(lat, lng) for zone, lat, lng in zone_means.collect()
        }
        if len(means) < zones:
            centres = [
                *(centres[zone] for zone in sorted(means)),
                _find_highest_cost_position(assigned),
            ]
        elif all(
            math.dist(centres[zone], mean) <= CONVERGENCE_TOLERANCE_DEGREES
            for zone, mean in means.items()
        ):
            return sorted(centres)
        else:
            centres = sorted(means.values())
    raise RuntimeError(
        f"the delivery zones did not settle within {MAX_ITERATIONS} passes"
    )


def _find_highest_cost_position(assigned: DataFrame) -> Position:
    cost = F.col("squared_distance") * F.col("customers")
    return tuple(
        assigned.orderBy(cost.desc(), "lat", "lng").select("lat", "lng").first()
    )


def _assign_nearest_centre(zips: DataFrame, centres: list[Position]) -> DataFrame:
    """Add the nearest centre to each zip, and its squared distance in degrees."""
    listed = ", ".join(
        f"({zone}, {lat!r}D, {lng!r}D)" for zone, (lat, lng) in enumerate(centres)
    )
    candidates = F.expr(f"array({listed})").cast(
        "array<struct<zone_id: int, zone_lat: double, zone_lng: double>>"
    )

    def with_distance(centre: Column) -> Column:
        squared = (F.col("lat") - centre.zone_lat) ** 2 + (
            F.col("lng") - centre.zone_lng
        ) ** 2
        return F.struct(squared.alias("squared_distance"), centre.alias("centre"))

    return zips.withColumn(
        "nearest", F.array_min(F.transform(candidates, with_distance))
    ).select(*zips.columns, "nearest.squared_distance", "nearest.centre.*")


def _round_centre(lat: float, lng: float) -> Position:
    return round(float(lat), CENTRE_DECIMALS), round(float(lng), CENTRE_DECIMALS)
