"""Cluster symbols by mean return and volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.series import clip
from quotelake.operators.indicators import with_log_return
from quotelake.session import materialize_with_metrics

# Clip daily returns to this magnitude so a stock split or bad tick does not dominate the statistics.
MAX_ABS_RETURN = 0.2
_SEED = 7


def risk_clusters(
    bars: DataFrame, num_clusters: int = 4, min_returns: int = 60
) -> DataFrame:
    """Return each symbol's mean daily return, volatility and k-means `cluster` on those standardized features."""
    clipped_return = clip(F.col("log_return"), MAX_ABS_RETURN)
    profiles_df = (
        with_log_return(bars)
        .groupBy("symbol")
        .agg(
            F.avg(clipped_return).alias("mean_return"),
            F.stddev_pop(clipped_return).alias("volatility"),
            F.count(clipped_return).alias("returns"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )
    profiles_df, stddevs = materialize_with_metrics(
        profiles_df,
        **{name: F.stddev_pop(name) for name in ("mean_return", "volatility")}
    )
    if not any(stddevs.values()):
        return profiles_df.withColumn("cluster", F.lit(0))
    # Distances are translation-invariant, so the features need scaling but not centering.
    scaled_features = F.array(
        *(F.col(name) / (stddev or 1.0) for name, stddev in stddevs.items())
    )
    features_df = profiles_df.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=num_clusters, seed=_SEED, tol=0.01, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
