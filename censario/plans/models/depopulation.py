"""Predict the probability that a municipality's population will be lower in five years."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import clamp, null_to_zero, safe_ratio
from censario.operators.ordered import apply_group_window
from censario.plans.series import (
    municipality_year_window,
    build_vital_series,
    get_yearly_population,
    value_at_year_offset,
)
from censario.storage import materialise

HORIZON_YEARS = 5

# Yearly rates are clamped to this; larger ones indicate a data error or a boundary change.
MAX_RATE = 0.05


def predict_decline_risk(
    population_df: DataFrame, births_df: DataFrame, deaths_df: DataFrame, base_year: int
) -> DataFrame:
    """Score each municipality inhabited in ``base_year``, returning ``risk`` and ``declined``.

    Later rows are excluded from training and scoring to prevent data leakage. They are used only
    for the actual outcome, ``declined``.
    """
    history_df = build_vital_series(population_df, births_df, deaths_df).filter(
        F.col("anio") <= base_year
    )
    features_df = materialise(_build_features(history_df), "decline-cases")
    scored_df = _fit_and_score(
        features_df.filter(F.isnotnull("label")),
        features_df.filter(F.col("anio") == base_year),
    )

    outcomes_df = get_yearly_population(population_df).filter(
        F.col("anio") == base_year + HORIZON_YEARS
    )
    outcomes_df = outcomes_df.select("id_municipio", F.col("population").alias("later"))
    return scored_df.join(outcomes_df, "id_municipio", "left").select(
        "id_municipio",
        F.col("population").cast("int"),
        (F.col("later") < F.col("population")).alias("declined"),
        "risk",
    )


def compute_auc(risks_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and the ROC AUC of ``risk`` against ``declined``."""
    counts_df = risks_df.groupBy("risk").agg(
        F.count_if("declined").alias("declined"),
        F.count_if(~F.col("declined")).alias("held"),
    )
    cumulative_df = apply_group_window(
        counts_df,
        [],
        ["risk"],
        lambda df, window: window.running_sum(df, "held_so_far", "held"),
    )
    u_statistic = F.sum(F.col("declined") * (F.col("held_so_far") - F.col("held") / 2))
    n_positive = null_to_zero(F.sum("declined"))
    n_negative = null_to_zero(F.sum("held"))
    return cumulative_df.agg(
        n_positive.alias("n_declined"),
        n_negative.alias("n_held"),
        safe_ratio(u_statistic, n_positive.cast("double") * n_negative).alias("auc"),
    )


def _build_features(history_df: DataFrame) -> DataFrame:
    """Build features as of 1 January per municipality and year, with the label where known."""
    rates_df = history_df.withColumns(
        {
            "growth": F.log(
                safe_ratio("population", value_at_year_offset("population", -1))
            ),
            "natural": safe_ratio(F.col("births") - F.col("deaths"), "population"),
        }
    )

    def rolling_mean(rate_col: str, start: int, end: int) -> Column:
        clamped = clamp(rate_col, -MAX_RATE, MAX_RATE)
        return null_to_zero(
            F.avg(clamped).over(municipality_year_window().rangeBetween(start, end))
        )

    features = F.array(
        rolling_mean("growth", -2, 0),
        rolling_mean("growth", -9, 0),
        rolling_mean("natural", -5, -1),
        F.log1p("population"),
    )
    declined = value_at_year_offset("population", HORIZON_YEARS) < F.col("population")
    features_df = rates_df.select(
        "id_municipio",
        "anio",
        "population",
        features.alias("traits"),
        declined.cast("double").alias("label"),
    )
    return features_df.filter(F.col("population") > 0)


def _fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    n_samples, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_samples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn("risk", F.lit((n_positive + 1) / (n_samples + 2)))
    train_df = train_df.withColumn("features", array_to_vector("traits"))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
    terms = (
        F.col("traits")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return scoring_df.withColumn("risk", 1 / (1 + F.exp(-sum(terms, model.intercept))))
