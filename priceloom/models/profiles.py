"""Similarity search and clustering of states by inflation profile, the twelve year-over-year rates of one year."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    rint,
    sqrt,
    transform,
    when,
    zip_with,
)

from priceloom.operators.cells import to_matrix
from priceloom.operators.linkage import cluster_by_distance
from priceloom.operators.neighbours import find_nearest_neighbours
from priceloom.operators.numbering import add_global_row_number
from priceloom.operators.skew import skew_join
from priceloom.plans.star import STATE_NATURAL_KEY
from priceloom.rules import MARKET, MAX_ABS_YOY
from priceloom.scratch import materialize

PROFILE_YEAR = 2025
MONTHS = range(1, 13)


def build_inflation_profiles(states: DataFrame, year: int = PROFILE_YEAR) -> DataFrame:
    """Build each state's `profile` from the state inflation mart. States with a missing month are excluded."""
    dates = [date(year, month, 1) for month in MONTHS]
    readings = states.filter(col("month_date").isin(dates) & col("yoy_pct").isNotNull())
    rates = (
        F.max(when(F.month("month_date") == month, col("yoy_pct"))) for month in MONTHS
    )
    profiles = readings.groupBy(*STATE_NATURAL_KEY).agg(
        array(*rates).alias("profile"), count("*").alias("months")
    )
    return profiles.filter(col("months") == len(MONTHS)).drop("months")


def _with_ids(profiles: DataFrame) -> DataFrame:
    return materialize(profiles.withColumn("id", monotonically_increasing_id()))


def find_similar_states(profiles: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find each state's nearest neighbours by profile across all markets, with a measured recall of 95%."""
    states = _with_ids(profiles)
    neighbours = find_nearest_neighbours(
        states.select("id", col("profile").alias("vector")), n_peers
    )
    state_keys = states.select("id", *STATE_NATURAL_KEY)
    peers = neighbours.join(state_keys, "id").join(
        state_keys.toDF("peer_id", "peer_market_id", "peer_state_name"), "peer_id"
    )
    return peers.select(
        *STATE_NATURAL_KEY,
        col("position").cast("long"),
        "peer_market_id",
        "peer_state_name",
        "distance"
    )


def find_comovement_groups(profiles: DataFrame, tolerance_pp: float = 0.5) -> DataFrame:
    """Group each market's states by single linkage, linking profiles within the tolerance in every month.

    Rates are compared as integer basis points, so the threshold is exact. Each group takes its minimum state name.
    """
    states = _with_ids(profiles)
    tolerance_bps = round(100 * tolerance_pp)
    vector = transform("profile", lambda rate: rint(100 * rate))
    grouped = cluster_by_distance(
        states.select("id", col(MARKET).alias("key"), vector.alias("vector")),
        tolerance_bps,
    )
    members = materialize(states.drop("profile").join(grouped, "id"))
    groups = members.groupBy("group").agg(
        F.min("state_name").alias("group_name"), count("*").alias("group_size")
    )
    return skew_join(members, groups, ["group"], spread_by=["id"]).select(
        *STATE_NATURAL_KEY, "group_name", "group_size"
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @arrow_udf("int")
    def assign_cluster(profiles: pa.Array) -> pa.Array:
        distances = ((to_matrix(profiles)[:, None] - centroids) ** 2).sum(axis=2)
        return pa.array(distances.argmin(axis=1), pa.int32())

    return assign_cluster("profile")


def _compute_centroids(
    assigned: DataFrame, n_clusters: int
) -> tuple[np.ndarray, float]:
    """Return the centroids (infinite for empty clusters) and the within-cluster sum of squares.

    Rates are summed as integer basis points, so the centroids don't depend on row order.
    """
    rates_bps = [rint(100 * col("profile")[month - 1]) for month in MONTHS]
    sums = array(*(F.sum(rate) for rate in rates_bps))
    squares = F.sum(sum(rate * rate for rate in rates_bps))
    centroids = np.full((n_clusters, len(MONTHS)), np.inf)
    inertia = 0.0
    for cluster, size, total, sum_of_squares in (
        assigned.groupBy("cluster").agg(count("*"), sums, squares).collect()
    ):
        centroids[cluster] = np.array(total) / size
        inertia += sum_of_squares - size * (centroids[cluster] ** 2).sum()
    return centroids / 100, max(inertia, 0.0) / 100**2


def cluster_inflation_profiles(
    profiles: DataFrame, n_clusters: int = 8, min_gain: float = 0.01
) -> DataFrame:
    """Cluster the in-range profiles with k-means and return each one's cluster and distance to the centroid.

    Clusters are initialised from quantile buckets of mean inflation, so no random seed is needed and the result
    is never worse than those buckets. Iteration stops when the relative improvement falls below `min_gain`.
    """
    valid_profiles = profiles.filter(
        forall("profile", lambda rate: F.abs(rate) <= MAX_ABS_YOY)
    )
    rate_sum = aggregate("profile", lit(0.0), lambda acc, rate: acc + rate)
    ranked = add_global_row_number(
        valid_profiles, [rate_sum, *STATE_NATURAL_KEY], "rank", start=0
    )
    quantile_bucket = floor(col("rank") * n_clusters / max(1, ranked.count()))
    assigned = ranked.withColumn("cluster", quantile_bucket.cast("int"))

    centroids, inertia = _compute_centroids(assigned, n_clusters)
    previous_inertia = np.inf
    while inertia < (1 - min_gain) * previous_inertia:
        assigned = ranked.withColumn("cluster", _nearest_centroid(centroids))
        previous_inertia = inertia
        centroids, inertia = _compute_centroids(assigned, n_clusters)

    centroid = array(*map(lit, centroids))[col("cluster")]
    squared_diffs = zip_with(
        "profile", centroid, lambda rate, centroid_rate: (rate - centroid_rate) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.select(*STATE_NATURAL_KEY, "cluster", distance.alias("distance"))
