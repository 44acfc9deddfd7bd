"""Station clustering by the time-of-day distribution of arrivals."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join
from spokehouse.plans.mart import PERIODS_OF_DAY
from spokehouse.session import checkpoint

SHARE_COLUMNS = [f"{period.lower()}_share" for period in PERIODS_OF_DAY.labels]

# k-means finds a local optimum. Restart if its cost exceeds this share of the total sum of squares.
_ACCEPTABLE_DISPERSION = 0.5
_INIT_MODES = ("k-means||", "k-means||", "k-means||", "random", "random", "random")


def build_arrival_profiles(trips_df: DataFrame, min_arrivals: int) -> DataFrame:
    """Aggregate derived trips by end station into ``arrivals`` and shares per period of day."""
    share_exprs = (
        F.expr(f"count_if(period_of_day = '{period}') / count(*) AS {name}")
        for period, name in zip(PERIODS_OF_DAY.labels, SHARE_COLUMNS)
    )
    return (
        trips_df.groupBy(F.col("end_station_id").alias("station_id"))
        .agg(F.count("end_station_id").alias("arrivals"), *share_exprs)
        .filter(F.col("arrivals") >= max(min_arrivals, 1))
    )


def cluster_by_arrivals(
    trips_df: DataFrame, num_clusters: int = 4, min_arrivals: int = 20
) -> DataFrame:
    """Return the arrival profiles with a k-means ``cluster_no``.

    If there are at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles_df = checkpoint(build_arrival_profiles(trips_df, min_arrivals))
    distinct_df = profiles_df.groupBy(*SHARE_COLUMNS).count()
    dispersion_sql = " + ".join(f"var_pop({name}) * count(*)" for name in SHARE_COLUMNS)
    num_distinct, total_dispersion = profiles_df.agg(
        F.count_distinct(*SHARE_COLUMNS), F.expr(dispersion_sql)
    ).first()
    if num_distinct <= num_clusters:
        cluster_no = F.row_number().over(Window.orderBy(*SHARE_COLUMNS)) - 1
        return lookup_join(
            profiles_df,
            distinct_df.select(*SHARE_COLUMNS, cluster_no.alias("cluster_no")),
            SHARE_COLUMNS,
        )

    # Train on distinct, weighted profiles to avoid duplicate initial centroids.
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
    kmeans = KMeans(
        k=num_clusters, weightCol="count", predictionCol="cluster_no", maxIter=100
    )
    attempts = []
    for seed, init_mode in enumerate(_INIT_MODES):
        model = (
            kmeans.setSeed(seed)
            .setInitMode(init_mode)
            .fit(assembler.transform(distinct_df))
        )
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        attempts.append((num_empty, model.summary.trainingCost, seed, model))
        if (
            not num_empty
            and model.summary.trainingCost <= _ACCEPTABLE_DISPERSION * total_dispersion
        ):
            break
    *_, best_model = min(attempts)
    return best_model.transform(assembler.transform(profiles_df)).drop("features")
