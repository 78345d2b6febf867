"""Usage segments: k-means over the share of each event type in an actor's events."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyweir.operators.skew import order_within_groups
from tallyweir.session import materialize, materialize_with_count

# MLlib broadcasts dense centroids to every executor, so event types beyond this limit share vector dimensions.
MAX_DIMENSIONS = 1 << 18

# The maximum fraction of actors that may be closer to another segment's centroid than to their own.
MAX_MISPLACED = 0.02
MAX_REFINEMENTS = 200

# The k-means `initSteps` values to try in order, until no cluster is empty.
SEEDING_PASSES = (2, 8, 32)


class Segmentation(NamedTuple):
    """Each actor's segment and distance to its centroid, and each centroid's event type shares."""

    actors: DataFrame
    centres: DataFrame


def segment_actors(
    events: DataFrame, segments: int = 5, min_events: int = 20, seed: int = 1
) -> Segmentation:
    """Cluster the actors with at least `min_events` events, weighting them equally regardless of event volume.

    MLlib provides the initial assignments. Actors are then reassigned to their nearest centroid using exact profiles
    until the misassigned fraction is at most `MAX_MISPLACED`. Raises RuntimeError if that fails or a segment is empty.
    """
    counts = materialize(events.groupBy("actor_id", "event_type").count())
    eligible_actors = (
        counts.groupBy("actor_id")
        .agg(F.sum("count").alias("events"))
        .where(col("events") >= min_events)
    )
    shares = materialize(
        counts.join(eligible_actors, "actor_id").withColumn(
            "share", col("count") / col("events")
        )
    )
    assignments, expected_segments = _propose_segments(
        _build_profiles(shares), segments, seed
    )
    for _ in range(MAX_REFINEMENTS):
        members = shares.join(assignments, "actor_id")
        centroids = materialize(
            members.groupBy("segment", "event_type")
            .agg(F.sum("share").alias("summed"))
            .join(
                broadcast(
                    assignments.groupBy("segment").agg(count("*").alias("actors"))
                ),
                "segment",
            )
            .selectExpr("segment", "actors", "event_type", "summed / actors AS share")
        )
        actors = materialize(_compute_centroid_distances(members, centroids, segments))
        is_misassigned = (col("distance") > col("nearest.distance") + 1e-12).cast("int")
        misassigned_share, nonempty_segments = actors.agg(
            zeroifnull(avg(is_misassigned)), count_distinct("segment")
        ).first()
        if nonempty_segments < expected_segments:
            raise RuntimeError(
                f"Only {nonempty_segments} of {expected_segments} segments have actors. Try another seed."
            )
        if misassigned_share <= MAX_MISPLACED:
            return Segmentation(actors.drop("nearest"), centroids)
        assignments = actors.select("actor_id", "nearest.segment")
    raise RuntimeError(
        f"{misassigned_share:.1%} of the actors are still nearer to another centre than to their own."
    )


def _build_profiles(shares: DataFrame) -> DataFrame:
    """Build a sparse vector of event type shares for each actor, with at most `MAX_DIMENSIONS` entries."""
    event_types = (
        order_within_groups(shares.select("event_type").distinct(), [], ["event_type"])
        .numbered("place")
        .rows
    )
    dimension_expr = f"int((place - 1) % {MAX_DIMENSIONS}) AS dimension"
    event_types, num_types = materialize_with_count(
        event_types.selectExpr("event_type", dimension_expr)
    )
    return materialize(
        shares.join(event_types, "event_type")
        .groupBy("actor_id", "dimension")
        .agg(F.sum("share").alias("share"))
        .groupBy("actor_id")
        .agg(sort_array(collect_list(struct("dimension", "share"))).alias("profile"))
        .withColumn(
            "features",
            _to_sparse_vector(col("profile"), min(num_types, MAX_DIMENSIONS)),
        )
    )


def _propose_segments(
    profiles: DataFrame, segments: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each actor's initial 1-based `segment` and the segment count, capped at the distinct profile count."""
    num_clusters = profiles.select("profile").distinct().limit(segments).count()
    if num_clusters < 2:
        return profiles.select("actor_id", lit(1).alias("segment")), num_clusters
    for init_steps in SEEDING_PASSES:
        model = KMeans(
            k=num_clusters,
            initSteps=init_steps,
            maxIter=100,
            tol=1e-4,
            seed=seed + init_steps,
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return (
        materialize(
            model.transform(profiles).selectExpr(
                "actor_id", "prediction + 1 AS segment"
            )
        ),
        num_clusters,
    )


def _compute_centroid_distances(
    members: DataFrame, centroids: DataFrame, segments: int
) -> DataFrame:
    """Compute each actor's Euclidean `distance` to its assigned centroid, and find the `nearest` centroid.

    The squared distance is the sum over the actor's event types, plus the centroid's squared norm over all other types.
    """
    centroid_stats = centroids.groupBy("segment").agg(
        F.sum(F.pow("share", 2)), count("*")
    ).collect() or [(1, 0.0, 0)]
    centroids_by_type = (
        centroids.groupBy("event_type")
        .pivot("segment", list(range(1, segments + 1)))
        .sum("share")
    )

    def compute_distance(segment: int, squared_norm: float, num_types: int) -> Column:
        centroid_share = col(str(segment))
        present_term = F.sum(F.pow(col("share") - zeroifnull(centroid_share), 2))
        absent_term = when(
            count(centroid_share) < num_types,
            squared_norm - F.sum(F.pow(zeroifnull(centroid_share), 2)),
        )
        distance = sqrt(present_term + greatest(absent_term, lit(0.0)))
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    assigned_distance = F.filter(
        "all", lambda centroid: centroid["segment"] == col("segment")
    )[0]["distance"]
    return (
        members.join(centroids_by_type, "event_type")
        .groupBy("actor_id", "events", "segment")
        .agg(
            array(*(compute_distance(*stats) for stats in centroid_stats)).alias("all")
        )
        .select(
            "actor_id",
            "events",
            "segment",
            assigned_distance.alias("distance"),
            array_min("all").alias("nearest"),
        )
    )


def _to_sparse_vector(profile: Column, size: int) -> Column:
    """Convert a profile to a sparse MLlib vector. A JSON round trip is the only way to avoid a Python UDF."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        profile["dimension"].alias("indices"),
        profile["share"].alias("values"),
    )
    return from_json(to_json(array(fields)), ArrayType(VectorUDT()))[0]
