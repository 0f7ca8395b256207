"""Estimate births from the female age structure, for slices where they are missing or withheld.

Births are modelled by Poisson regression, with women of fertile age as the exposure. Two features
are derived from the age table: the share of those women at peak fertility ages, and the number of
young girls per woman.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.ages import population_in_age_range
from censario.functions.measures import clamp, null_to_zero, safe_ratio
from censario.model.tables import BIRTHS, SLICE_KEYS
from censario.model.vocabulary import FERTILE_AGES
from censario.operators.reshape import union_all
from censario.plans.series import (
    filter_complete_age_tables,
    select_known_totals,
    build_age_tables_from_fact,
)
from censario.storage import materialise

PEAK_AGES = range(25, 40)
INFANT_AGES = range(0, 5)

# Ratios are noisy in small municipalities, so smooth them with this many women at baseline ratios.
BASELINE_WOMEN = 50
BASELINE_PEAK_SHARE = 0.43
BASELINE_GIRLS_PER_WOMAN = 0.09

# Counts are overdispersed, so sample weights cap each sample's effective exposure at this many
# women. This limits the influence of very large municipalities and data entry errors.
MAX_INFLUENCE = 1000

# The prior: pseudo-observations of this many women, with different features but the same rate.
# They shrink the model towards one overall rate, with less effect as the training set grows.
PRIOR_WOMEN = 50
PRIOR_FEATURES = ((1.0, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.0, -1.0))
BASELINE_BIRTHS_PER_WOMAN = 0.035


def build_birth_features(
    by_age_df: DataFrame, age_groups_df: DataFrame, births_df: DataFrame
) -> DataFrame:
    """Build features for each slice with a complete female age table, with its births if known."""
    age_tables_df = build_age_tables_from_fact(
        by_age_df, age_groups_df, {"counts": "mujeres"}
    )
    fertile_women = population_in_age_range("counts", FERTILE_AGES)

    def smoothed_log_ratio(ages: range, baseline: float) -> Column:
        smoothed = (
            population_in_age_range("counts", ages) + baseline * BASELINE_WOMEN
        ) / (fertile_women + BASELINE_WOMEN)
        return clamp(F.log(smoothed / baseline), -1.5, 1.5)

    features_df = filter_complete_age_tables(age_tables_df, "counts").select(
        *SLICE_KEYS,
        population_in_age_range("counts").alias("women"),
        (fertile_women + 0.5).alias("exposure"),
        F.array(
            smoothed_log_ratio(PEAK_AGES, BASELINE_PEAK_SHARE),
            smoothed_log_ratio(INFANT_AGES, BASELINE_GIRLS_PER_WOMAN),
        ).alias("traits"),
    )
    labels_df = select_known_totals(BIRTHS, births_df, "births").withColumn(
        "births", F.col("births").cast("int")
    )
    return materialise(
        features_df.join(labels_df, list(SLICE_KEYS), "left"), "birth-cases"
    )


def predict_births(features_df: DataFrame, first_year: int) -> DataFrame:
    """Predict births from ``first_year`` onward, training only on earlier years.

    ``simple_estimate`` is the baseline: the total number of women times one overall rate.
    """
    is_prediction_year = F.year("id_fecha") >= first_year
    train_df = features_df.filter(~is_prediction_year & F.isnotnull("births"))
    births_per_woman, total_births, total_exposure = train_df.agg(
        null_to_zero(safe_ratio(F.sum("births"), F.sum("women"))),
        *(
            null_to_zero(F.sum(F.when(_is_plausible(), F.col(name))))
            for name in ("births", "exposure")
        ),
    ).first()
    prior_rate = (total_births + BASELINE_BIRTHS_PER_WOMAN * PRIOR_WOMEN) / (
        total_exposure + PRIOR_WOMEN
    )
    prior_df = features_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([*map(list, PRIOR_FEATURES)])).alias("traits"),
        F.lit(PRIOR_WOMEN).alias("exposure"),
        F.lit(PRIOR_WOMEN * prior_rate).alias("births"),
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="births",
        offsetCol="log_exposure",
        weightCol="weight",
        predictionCol="estimate",
        regParam=1e-4,
        tol=1e-3,
    )
    input_cols = {
        "features": array_to_vector("traits"),
        "log_exposure": F.log("exposure"),
        "weight": MAX_INFLUENCE / (MAX_INFLUENCE + F.col("exposure")),
    }
    model = regression.fit(
        union_all([train_df.filter(_is_plausible()), prior_df]).withColumns(input_cols)
    )
    predictions_df = model.transform(
        features_df.filter(is_prediction_year).withColumns(input_cols)
    )
    baseline_estimate = (F.col("women") * births_per_woman).alias("simple_estimate")
    return predictions_df.select(
        *SLICE_KEYS, "women", "births", "estimate", baseline_estimate
    )


def build_training_report(features_df: DataFrame, first_year: int) -> DataFrame:
    """Count the training samples used and those excluded because births exceed the exposure."""
    return features_df.filter(F.year("id_fecha") < first_year).agg(
        F.count_if(_is_plausible()).alias("n_learned"),
        F.count_if(~_is_plausible()).alias("n_implausible"),
    )


def evaluate_estimates(estimates_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the baseline.

    Errors are computed on square roots, which stabilises the variance across municipality sizes.
    """

    def sqrt_scale_mae(column: str) -> Column:
        return F.avg(F.abs(F.sqrt(column) - F.sqrt("births")))

    return estimates_df.agg(
        F.count("births").alias("n_known"),
        sqrt_scale_mae("estimate").alias("model_error"),
        sqrt_scale_mae("simple_estimate").alias("simple_error"),
    )


def _is_plausible() -> Column:
    return F.col("births") <= F.col("exposure")
