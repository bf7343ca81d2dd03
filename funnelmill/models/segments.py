"""Segments of cities that click, cost and convert alike."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.text import has_known_values
from funnelmill.reports.performance import aggregate_kpis
from funnelmill.workspace import materialize

CITY_KEYS = ("country", "state", "city")
FEATURES = ("ctr", "cpm", "conversion_rate")


def cluster_cities(
    facts: DataFrame, k: int = 4, min_clicks: int = 100, restarts: int = 3
) -> DataFrame:
    """Cluster the known cities by k-means on their standardized rates, keeping the best of ``restarts`` fits.

    ``segment`` counts from 1, in order of mean click-through rate.
    """
    cities = aggregate_kpis(
        facts.filter(has_known_values(*CITY_KEYS)), CITY_KEYS
    ).filter(F.col("clicks") >= min_clicks)
    cities = materialize(cities.select(*CITY_KEYS, *FEATURES), "cities")
    moments = cities.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    if not any(deviation for _, deviation in moments):
        return cities.withColumn("segment", F.lit(1))

    standardized = F.array(*(_standardize(name, *moments[name]) for name in FEATURES))
    points = cities.withColumn("features", array_to_vector(standardized))
    clustered = _fit_best_kmeans(points, k, restarts).transform(points)

    mean_ctr = dict(clustered.groupBy("prediction").agg(F.avg("ctr")).collect())
    segment = F.array_position(
        F.lit(sorted(mean_ctr, key=mean_ctr.get)), F.col("prediction")
    )
    return clustered.select(*cities.columns, segment.cast("int").alias("segment"))


def _fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """A fit is a long series of small jobs, so the restarts run side by side."""

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=100).fit(points)

    with ThreadPoolExecutor(restarts) as pool:
        return min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )


def _standardize(name: str, mean: float, deviation: float) -> Column:
    return (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
