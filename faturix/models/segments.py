"""Cardholder segmentation: k-means over each holder's share of spend by category.

A profile is a sparse map of the categories in which its holder buys. Each iteration is one aggregation over
the holders, and only the centroids are collected to the driver. Seeds are sampled by hash and shares are summed
as decimals, so unlike with MLlib's k-means, the segments don't depend on how the data is partitioned.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.operators.star import StarSchema
from faturix.runtime.scratch import materialize
from faturix.schema import CATEGORY, TOTAL

NUM_SEGMENTS = 5

# K-means has converged once at most this fraction of the holders would change segment.
CONVERGENCE_TOLERANCE = 0.01

# Fixed-point unit for squared shares, so that subtracting terms from their sum is exact.
_UNIT = 2.0**-62

Profile = dict[str, float]


def _build_spend_profiles(star: StarSchema) -> DataFrame:
    """Return each holder's total spend and a ``profile`` mapping category to share of spend."""
    total = F.sum("spent").over(Window.partitionBy("nome_titular")).cast(TOTAL)
    return (
        star.holder_totals(star.purchases.facts_with(CATEGORY), "nome_categoria")
        .withColumnRenamed("gasto_total_brl", "spent")
        .withColumn("gasto_total_brl", total)
        .withColumn("share", money.ratio(F.col("spent"), F.col("gasto_total_brl")))
        .groupBy("nome_titular", "gasto_total_brl")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("nome_categoria", "share")))
            ).alias("profile")
        )
    )


def _squared_distances(centroids: Sequence[Profile]) -> Column:
    """Return the squared distance from a row's profile to each centroid, treating missing categories as zero."""
    encoded_centroids = []
    for centroid in centroids:
        coordinates = {
            category: {"share": share, "units": round(share * share / _UNIT)}
            for category, share in centroid.items()
        }
        encoded_centroids.append(
            {
                "parts": coordinates,
                "units": sum(
                    coordinate["units"] for coordinate in coordinates.values()
                ),
            }
        )
    schema = "array<struct<parts: map<string, struct<share: double, units: long>>, units: long>>"

    def squared_distance(centroid: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            coordinate = F.try_element_at(centroid["parts"], entry["key"])
            diff = entry["value"] - F.coalesce(coordinate["share"], F.lit(0.0))
            remaining_units = acc["units"] - F.coalesce(coordinate["units"], F.lit(0))
            return F.struct(
                (acc["own"] + diff * diff).alias("own"), remaining_units.alias("units")
            )

        initial = F.struct(F.lit(0.0).alias("own"), centroid["units"].alias("units"))
        return F.aggregate(
            F.map_entries("profile"),
            initial,
            accumulate,
            lambda acc: acc["own"] + acc["units"] * _UNIT,
        )

    return F.transform(
        F.from_json(F.lit(json.dumps(encoded_centroids)), schema), squared_distance
    )


def _assign_segments(
    profiles: DataFrame,
    assignment_centroids: Sequence[Profile],
    centroids: Sequence[Profile],
) -> DataFrame:
    """Assign each profile to the ``segment`` of the closest of ``assignment_centroids``.

    Also add the ``distance`` to that segment's entry in ``centroids`` and the index of the ``nearest`` entry.
    """
    with_distances = profiles.withColumns(
        {
            "dividers": _squared_distances(assignment_centroids),
            "centres": _squared_distances(centroids),
        }
    )
    return with_distances.selectExpr(
        *profiles.columns,
        "int(array_position(dividers, array_min(dividers)) - 1) AS segment",
        "sqrt(get(centres, segment)) AS distance",
        "int(array_position(centres, array_min(centres)) - 1) AS nearest",
    )


def _init_centroids(profiles: DataFrame, k: int) -> list[Profile]:
    """Sample up to ``k`` distinct profiles, weighted by squared distance to the nearest seed chosen so far.

    This is k-means++ (Arthur and Vassilvitskii, 2007). Each draw takes the smallest hash-based exponential variate.
    """
    seeds = []
    while len(seeds) < k:
        weight = F.array_min(_squared_distances(seeds)) if seeds else F.lit(1.0)
        uniform = (
            F.shiftrightunsigned(F.xxhash64("nome_titular", F.lit(len(seeds))), 12)
            + 0.5
        ) / 2.0**52
        candidates = profiles.withColumn("wait", F.try_divide(-F.log(uniform), weight))
        sampled_row = candidates.orderBy(
            F.asc_nulls_last("wait"), "nome_titular"
        ).first()
        if sampled_row is None or sampled_row.wait is None:
            break
        seeds.append(sampled_row.profile)
    return seeds


def _update_centroids(
    profiles: DataFrame, previous_centroids: list[Profile], centroids: list[Profile]
) -> tuple[list[Profile], bool]:
    """Return the mean profile of each centroid's segment, and whether the assignments have converged.

    A segment with no holders has an empty mean. Convergence is measured against ``previous_centroids``.
    """
    # Append one null-category entry per holder, so that the same aggregation also counts holders.
    entries = "inline(array_append(map_entries(profile), NULL)) AS (category, share)"
    segment_stats = (
        _assign_segments(profiles, previous_centroids, centroids)
        .selectExpr("nearest", "nearest <> segment AS moved", entries)
        .groupBy("nearest", "category")
        .agg(
            F.expr("sum(CAST(share AS decimal(18, 17))) AS total"),
            F.expr("count(*) AS holders"),
            F.count_if("moved"),
        )
        .collect()
    )
    segment_sizes = {
        row.nearest: row.holders for row in segment_stats if row.category is None
    }
    means = [{} for _ in centroids]
    total_reassigned = 0
    for segment, category, total, _, num_reassigned in segment_stats:
        if category is None:
            total_reassigned += num_reassigned
        else:
            means[segment][category] = float(total / segment_sizes[segment])
    return means, total_reassigned <= CONVERGENCE_TOLERANCE * sum(
        segment_sizes.values()
    )


def fit_centroids(
    profiles: DataFrame, seeds: list[Profile]
) -> tuple[list[Profile], list[Profile]]:
    """Run k-means to convergence and return the centroids used for assignment and the resulting segment means.

    Each iteration lowers the sum of squared distances, so no assignment repeats and the loop terminates.
    """
    previous_centroids = seeds
    centroids = seeds
    centroids_are_means = False
    while True:
        means, converged = _update_centroids(profiles, previous_centroids, centroids)
        if centroids_are_means and converged:
            return previous_centroids, centroids
        centroids_are_means = all(means)
        if not centroids_are_means:
            # Reseed an empty segment with the profile farthest from its nearest centroid.
            non_empty_means = [mean for mean in means if mean]
            farthest_first = F.desc("distance"), F.map_entries("profile")
            means[means.index({})] = (
                _assign_segments(profiles, non_empty_means, non_empty_means)
                .orderBy(*farthest_first)
                .first()
                .profile
            )
        previous_centroids, centroids = centroids, means


def segment_holders(star: StarSchema, k: int = NUM_SEGMENTS) -> DataFrame:
    """Return each holder's ``segment``, from 0 to ``k - 1``, and ``distance`` from that segment's mean profile."""
    profiles = materialize(_build_spend_profiles(star))
    assignment_centroids, means = fit_centroids(profiles, _init_centroids(profiles, k))
    return _assign_segments(profiles, assignment_centroids, means).select(
        "nome_titular", "gasto_total_brl", "segment", "distance"
    )
