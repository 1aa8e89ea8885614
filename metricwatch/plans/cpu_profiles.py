"""Per-host CPU baselines: percentiles, learned thresholds, anomaly detection and load profile clustering.

Readings are integers from 0 to 100, so a host's distribution is a histogram of at most 101 rows. It is
partially aggregated before the shuffle, and all percentiles are computed from it regardless of sample count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from metricwatch.functions.clock import start_of_day, quarter_of_day
from metricwatch.functions.histograms import min_where, reaches_percentile
from metricwatch.operators.lookup import lookup_join
from metricwatch.plans.alerts import is_night
from metricwatch.plans.samples import cpu_samples
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.sources.scratch import materialize

PROFILE = ("mean_00", "mean_06", "mean_12", "mean_18")
_KMEANS_SEEDS = range(10)
_POINTS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


def cpu_percentiles(
    samples: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return each host's CPU sample count and its readings at the given percentiles, as ``p50`` and so on."""
    histogram = cpu_samples(samples).groupBy("hostname", "reading").count()
    flags = {
        f"p{percentile}": reaches_percentile(["hostname"], "reading", percentile)
        for percentile in percentiles
    }
    return (
        histogram.withColumns(flags)
        .groupBy("hostname")
        .agg(
            F.sum("count").alias("samples"),
            *[min_where("reading", name).alias(name) for name in flags],
        )
    )


def learned_thresholds(
    samples: DataFrame,
    test_start: date,
    percentile: int = 95,
    min_samples: int = 20,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Learn a day and a night threshold per host, and count the breaches from ``test_start`` onward.

    Each threshold is the given percentile of the training readings (those before ``test_start``) plus one.
    With fewer than ``min_samples`` training readings, it falls back to the rule's default.
    """
    group_cols = ["hostname", "is_night"]
    is_train = F.col("proc_ts") < start_of_day(test_start)
    histogram = (
        cpu_samples(samples)
        .groupBy("hostname", is_night(rule).alias("is_night"), "reading")
        .agg(F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test"))
    )
    window = Window.partitionBy(*group_cols)
    learned = F.when(
        F.sum("train").over(window) >= min_samples,
        min_where("reading", "reached").over(window) + 1,
    )
    return (
        histogram.withColumn(
            "reached",
            reaches_percentile(group_cols, "reading", percentile, weight="train"),
        )
        .withColumn("threshold", learned.otherwise(rule.default_threshold))
        .groupBy(*group_cols)
        .agg(
            F.sum("train").alias("train_samples"),
            F.max("threshold").alias("threshold"),
            F.sum("test").alias("test_samples"),
            F.sum(
                F.when(F.col("reading") >= F.col("threshold"), F.col("test")).otherwise(
                    0
                )
            ).alias("test_breaches"),
        )
    )


def reading_anomalies(
    samples: DataFrame,
    test_start: date,
    min_samples: int = 10,
    min_mad: int = 2,
    mad_multiplier: float = 5,
) -> DataFrame:
    """Return the CPU samples from ``test_start`` onward that are more than ``mad_multiplier`` MADs from the baseline.

    The baseline, ``usual``, is the host's training median for that quarter of the day. ``spread`` is the median
    absolute deviation (MAD), floored at ``min_mad``. Unlike the mean and standard deviation, both are robust to
    outliers from past overloads.
    """
    group_cols = ["hostname", "quarter"]
    cpu = cpu_samples(samples).withColumn("quarter", quarter_of_day(F.col("proc_ts")))
    is_train = F.col("proc_ts") < start_of_day(test_start)
    baselines = (
        cpu.filter(is_train)
        .groupBy(*group_cols, "reading")
        .count()
        .withColumn("reached", reaches_percentile(group_cols, "reading", 50))
        .withColumn(
            "usual",
            min_where("reading", "reached").over(Window.partitionBy(*group_cols)),
        )
        .withColumn("distance", F.abs(F.col("reading") - F.col("usual")))
        .withColumn("reached", reaches_percentile(group_cols, "distance", 50))
        .groupBy(*group_cols, "usual")
        .agg(
            F.greatest(min_where("distance", "reached"), F.lit(min_mad)).alias(
                "spread"
            ),
            F.sum("count").alias("trained"),
        )
        .filter(F.col("trained") >= min_samples)
    )
    return (
        lookup_join(cpu.filter(~is_train), baselines, group_cols, spread_by=["seq"])
        .filter(
            F.abs(F.col("reading") - F.col("usual")) > F.col("spread") * mad_multiplier
        )
        .select("seq", "hostname", "reading", "usual", "spread")
    )


def host_load_clusters(samples: DataFrame, k: int = 4) -> DataFrame:
    """Cluster hosts with k-means on their mean CPU usage in each quarter of the day.

    Clusters are numbered from 1 in order of their minimum hostname, and ``distance`` is the Euclidean distance
    to the cluster centroid. Hosts missing samples for any quarter are excluded.
    """
    quarter = quarter_of_day(F.col("proc_ts"))
    means = [
        F.avg(F.when(quarter == index, F.col("reading"))).alias(name)
        for index, name in enumerate(PROFILE)
    ]
    profiles = materialize(
        cpu_samples(samples).groupBy("hostname").agg(*means).dropna()
    )
    predictions, centroids = _fit_non_empty_clusters(
        profiles, profiles.select(*PROFILE).distinct().limit(k).count()
    )
    sorted_cluster_ids = F.lit([row.cluster for row in centroids]).cast("array<int>")
    cluster_no = F.array_position(sorted_cluster_ids, F.col("cluster")).cast("int")
    centroid = F.get(
        F.lit([row.centre for row in centroids]).cast("array<array<double>>"),
        cluster_no - 1,
    )
    distance = F.sqrt(
        sum((F.col(name) - centroid[index]) ** 2 for index, name in enumerate(PROFILE))
    )
    return predictions.select(
        "hostname", *PROFILE, cluster_no.alias("cluster_no"), distance.alias("distance")
    )


def _fit_non_empty_clusters(profiles: DataFrame, k: int) -> tuple[DataFrame, list[Row]]:
    """Return the profiles with their ``cluster``, and one ``centre`` row per cluster, sorted by minimum hostname.

    K-means can leave a cluster empty, in which case the fit is retried with a different seed.
    """
    agg_exprs = [
        F.min("hostname").alias("first_host"),
        F.array(*map(F.avg, PROFILE)).alias("centre"),
    ]
    for seed in _KMEANS_SEEDS:
        predictions = _fit_predict_kmeans(profiles, k, seed)
        centroids = predictions.groupBy("cluster").agg(*agg_exprs).collect()
        if len(centroids) == k:
            return predictions, sorted(centroids, key=lambda row: row.first_host)
    raise RuntimeError(f"k-means found no split into {k} non-empty clusters")


def _fit_predict_kmeans(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.array(*PROFILE)))
    # Seeded initialization depends on partitioning and row order, so derive both from the data for reproducibility.
    num_partitions = max(profiles.count() // _POINTS_PER_PARTITION, _MIN_PARTITIONS)
    repartitioned = points.repartition(num_partitions, "hostname").sortWithinPartitions(
        "hostname"
    )
    # When distances vary widely, each initialization step finds only one new centroid.
    kmeans = KMeans(
        k=k, seed=seed, initSteps=k, maxIter=200, tol=1e-3, predictionCol="cluster"
    )
    return kmeans.fit(repartitioned).transform(points)
