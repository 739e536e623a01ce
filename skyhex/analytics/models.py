"""Regression, classification and clustering on weather and traffic, trained without sampling."""

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    covar_pop,
    exp,
    lit,
    max_by,
    stddev_pop,
    struct,
    when,
)

from skyhex.analytics.flights import states_in_wind
from skyhex.curation.weather import deduplicate_observations
from skyhex.functions import clock
from skyhex.functions.payload import is_precipitation
from skyhex.functions.values import clamp, is_finite
from skyhex.session import checkpoint_and_measure, create_small_df
from skyhex.settings import DEFAULTS, Settings

# Physically plausible range of each measurement at the Earth's surface.
PLAUSIBLE_RANGES = {
    "temp_k": (180.0, 335.0),
    "humidity": (0.0, 100.0),
    "pressure": (850.0, 1090.0),
    "wind_ms": (0.0, 115.0),
    "clouds": (0.0, 100.0),
    "visibility": (0.0, 100_000.0),
}
REGIME_FEATURES = ("temp_k", "humidity", "pressure", "wind_ms", "clouds")

_KMEANS_STARTS = 12
_EPSILON = 1e-12


def fit_speed_model(
    states: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression of ground speed (m/s) on altitude, headwind and precipitation."""
    examples = (
        states_in_wind(states, history, "label", settings=settings)
        .filter(is_finite("velocity") & is_finite("baro_altitude"))
        .withColumn("altitude_km", col("baro_altitude") / 1000)
        .withColumn("wet", is_precipitation("label").cast("double"))
    )
    coefficients, n = fit_least_squares(
        examples, "velocity", ["altitude_km", "headwind", "wet"]
    )
    return create_small_df(
        states.sparkSession,
        [(term, coefficient, n) for term, coefficient in coefficients.items()],
        "term string, coefficient double, n_examples bigint",
    )


def fit_least_squares(
    examples: DataFrame, target: str, features: Sequence[str]
) -> tuple[dict[str, float], int]:
    """Fit ordinary least squares and return the coefficients (with ``intercept``) and row count.

    The exact fit needs only means and covariances, which are computed in a single aggregation.
    If the features are collinear, one of the optimal solutions is returned.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n, means, pair_covariances = examples.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    if not n:
        return {}, 0

    covariance = np.empty((len(columns), len(columns)))
    for (i, j), value in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = value
    # Solve on standardised features. Near-constant features get a zero coefficient.
    stddevs = np.sqrt(covariance.diagonal()[:-1])
    scale = 1 / np.where(stddevs > _EPSILON * np.abs(means[:-1]), stddevs, np.inf)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    slopes = (
        scale
        * np.linalg.lstsq(correlation, scale * covariance[:-1, -1], rcond=_EPSILON)[0]
    )
    intercept = means[-1] - slopes @ means[:-1]
    return dict(zip(["intercept", *features], map(float, [intercept, *slopes]))), n


def classify_precipitation(history: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the precipitation probability ``p_wet`` for observations with no missing features.

    Trains a logistic regression on labelled observations before ``train_before``. ``subset`` marks
    each row as ``train``, ``test`` or ``unlabeled``. Features are clamped to their plausible range
    so that a faulty sensor cannot dominate the fit.
    """
    subset = (
        when(col("wet").isNull(), "unlabeled")
        .when(clock.before("fetched_at", train_before), "train")
        .otherwise("test")
    )
    is_training = col("subset") == "train"
    df, metrics = checkpoint_and_measure(
        deduplicate_observations(history, "condition", *PLAUSIBLE_RANGES)
        .dropna(subset=list(PLAUSIBLE_RANGES))
        .withColumn("wet", is_precipitation("condition"))
        .select("history_id", subset.alias("subset"), "wet", *PLAUSIBLE_RANGES),
        n=count_if(is_training),
        n_wet=count_if(is_training & col("wet")),
    )

    if 0 < metrics["n_wet"] < metrics["n"]:
        features = [clamp(name, *bounds) for name, bounds in PLAUSIBLE_RANGES.items()]
        examples = df.filter(is_training).select(
            array_to_vector(array(*features)).alias("features"),
            col("wet").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1 / metrics["n"], tol=1e-4, maxIter=50).fit(
            examples
        )
        log_odds = (
            sum(float(w) * x for w, x in zip(model.coefficients, features))
            + model.intercept
        )
        p_wet = 1 / (1 + exp(-log_odds))
    else:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        p_wet = lit((metrics["n_wet"] + 1) / (metrics["n"] + 2))
    return df.select("history_id", "subset", "wet", p_wet.alias("p_wet"))


def cluster_weather_regimes(history: DataFrame, k: int = 6) -> DataFrame:
    """Assign each complete observation a ``regime`` using k-means on standardised features."""
    df, metrics = checkpoint_and_measure(
        deduplicate_observations(history, *REGIME_FEATURES).dropna(
            subset=list(REGIME_FEATURES)
        ),
        n=count("*"),
        means=array(*map(avg, REGIME_FEATURES)),
        spreads=array(
            *(when(F.min(x) < F.max(x), stddev_pop(x)) for x in REGIME_FEATURES)
        ),
    )
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            REGIME_FEATURES, metrics["means"], metrics["spreads"]
        )
    ]
    df = df.withColumn("point", array(*scaled))
    total_sum_of_squares = metrics["n"] * sum(map(bool, metrics["spreads"]))
    centres = _kmeans_centres(df, k, good_enough=total_sum_of_squares / 2)
    regime = _nearest_centre(centres or [[0.0]])["number"]
    return df.select("history_id", "cell", "fetched_at", regime.alias("regime"))


def _kmeans_centres(df: DataFrame, k: int, good_enough: float) -> list[Sequence[float]]:
    """Return ``k`` non-empty clusters' centres, or all distinct points if there are at most ``k``.

    K-means can converge to a poor local optimum, so it restarts while cost exceeds ``good_enough``.
    """
    points, metrics = checkpoint_and_measure(df.groupBy("point").count(), n=count("*"))
    if metrics["n"] <= k:
        return sorted(row.point for row in points.collect())

    vectors, best_model = points.withColumn("features", array_to_vector("point")), None
    for seed in range(_KMEANS_STARTS):
        model = KMeans(k=k, weightCol="count", seed=seed, tol=0.02, maxIter=100).fit(
            vectors
        )
        if (
            best_model is None
            or model.summary.trainingCost < best_model.summary.trainingCost
        ):
            best_model = model
        if best_model.summary.trainingCost <= good_enough:
            break

    sizes = best_model.summary.clusterSizes
    centres = [
        centre for centre, size in zip(best_model.clusterCenters(), sizes) if size
    ]
    while len(centres) < k:
        centres.append(points.agg(max_by("point", _nearest_centre(centres))).first()[0])
        non_empty_ids = points.agg(
            collect_set(_nearest_centre(centres)["number"])
        ).first()[0]
        centres = [centres[cluster_id] for cluster_id in sorted(non_empty_ids)]
    return centres


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` and index (``number``) of the centre nearest to ``point``."""
    candidates = []
    for cluster_id, centre in enumerate(centres):
        distance = sum(
            (col("point")[i] - float(value)) ** 2 for i, value in enumerate(centre)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("number"))
        )
    return array_min(array(*candidates))
