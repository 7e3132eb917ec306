"""KPI analytics: value quantiles, next-month forecasts and completion risk prediction."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.periods import (
    has_valid_month_number,
    month_from_ordinal,
    month_ordinal,
)
from tallyhouse.model import DEPARTMENT_FACT_KEY, DONE, MEASURE_TYPE
from tallyhouse.operators.rollup import SERIES_KEY
from tallyhouse.runtime import materialize, run_concurrently

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.15%.
QUANTILE_SKETCH_SIZE = 2000

MIN_FORECAST_POINTS = 3
TRAINING_MONTHS = 6

_RISK_FEATURES = ["unfinished_odds", "incomplete_month_odds"]


def compute_actual_quantiles(employee_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of employee actuals per month, active numeric KPI and department.

    Mergeable KLL sketches avoid sending all of a skewed department's values to one task. Values
    are scaled by 10,000 and stored as integers rather than doubles, so each estimate is exactly
    one of the group's values.
    """
    numeric_kpis = kpis.filter("is_active AND NOT is_checklist")
    scaled_actual = (F.col("actual") * 10_000).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(scaled_actual, QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(QUANTILES.values()))
    )
    aggregated = (
        employee_facts.filter("actual IS NOT NULL")
        .join(numeric_kpis, "kpi_id", "left_semi")
        .groupBy(*DEPARTMENT_FACT_KEY)
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
    )
    quantile_cols = {
        name: (F.get("estimates", index).cast("decimal(18,0)") / 10_000).cast(
            MEASURE_TYPE
        )
        for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantile_cols).drop("estimates")


def forecast_next_month(trend: DataFrame) -> DataFrame:
    """Forecast the month after each series' last point using least-squares linear regression.

    Time is measured relative to the forecast month, so the forecast equals the intercept. Sums
    use exact decimals to avoid catastrophic cancellation on large values.
    """
    month = F.col("month_key")
    points = trend.filter(
        F.isnotnull("actual") & has_valid_month_number(month)
    ).withColumn(
        "next_ordinal",
        F.max(month_ordinal(month)).over(Window.partitionBy(*SERIES_KEY)) + 1,
    )
    x = (month_ordinal(month) - F.col("next_ordinal")).cast("decimal(6,0)")
    y = F.col("actual")
    count = F.count("*")
    sum_x = F.sum(x).cast("decimal(8,0)")
    sum_xx = F.sum(x * x).cast("decimal(14,0)")
    sum_y = F.sum(y).cast("decimal(22,4)")
    sum_xy = F.sum(x * y).cast("decimal(28,4)")
    denominator = (count * sum_xx - sum_x * sum_x).cast("double")
    intercept = F.try_divide(
        (sum_y * sum_xx - sum_x * sum_xy).cast("double"), denominator
    )
    forecasts = points.groupBy("kpi_code", *SERIES_KEY).agg(
        count.alias("point_count"),
        month_from_ordinal(F.max("next_ordinal")).alias("forecast_month"),
        intercept.alias("forecast"),
    )
    return forecasts.filter(F.col("point_count") >= MIN_FORECAST_POINTS).drop("kpi_id")


def predict_completion_risk(
    employee_facts: DataFrame, month: int, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Predict each employee's probability of leaving a KPI unfinished in ``month``.

    Trains a logistic regression on the last ``training_months`` months before ``month``, using
    each employee's prior history as features. Data from ``month`` onwards is excluded from
    training to avoid leakage. The observed outcome is returned alongside the prediction.
    """
    month_key = F.col("month_key")
    examples = materialize(
        _with_history_features(employee_facts.filter(month_key <= month))
    )
    label_counts = (
        examples.filter(month_key < month)
        .groupBy("month_key")
        .agg(
            F.count("*").alias("employees"),
            F.count_if("incomplete").alias("incomplete"),
        )
        .orderBy(month_key.desc())
        .take(training_months)
    )
    if (
        0
        < sum(row.incomplete for row in label_counts)
        < sum(row.employees for row in label_counts)
    ):
        training = examples.filter(
            month_key.isin([row.month_key for row in label_counts])
        )
        log_odds = _fit_log_odds(training, _RISK_FEATURES)
    else:
        # Fitting needs both classes, so fall back to the employee's historical log-odds.
        log_odds = F.col("incomplete_month_odds")
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    holdout = examples.filter(month_key == month)
    return holdout.select("employee_id", "incomplete", "earlier_share", risk)


def _with_history_features(employee_facts: DataFrame) -> DataFrame:
    """Build features from prior months for each employee-month except the employee's first."""
    monthly = employee_facts.groupBy("employee_id", "month_key").agg(
        F.count("*").alias("facts"),
        F.count_if(F.col("completion_status") != DONE).alias("unfinished"),
    )
    employee_window = Window.partitionBy("employee_id").orderBy("month_key")
    history = employee_window.rowsBetween(Window.unboundedPreceding, -1)
    is_incomplete = F.col("unfinished") > 0
    prior_facts = F.sum("facts").over(history)
    prior_unfinished = F.sum("unfinished").over(history)
    prior_months = F.count("*").over(history)
    incomplete_months = F.count_if(is_incomplete).over(history)
    return monthly.select(
        "employee_id",
        "month_key",
        is_incomplete.alias("incomplete"),
        (prior_unfinished / prior_facts).alias("earlier_share"),
        _smoothed_log_odds(prior_unfinished, prior_facts).alias("unfinished_odds"),
        _smoothed_log_odds(incomplete_months, prior_months).alias(
            "incomplete_month_odds"
        ),
    ).filter("earlier_share IS NOT NULL")


def _smoothed_log_odds(positives: Column, trials: Column) -> Column:
    return F.log((positives + 0.5) / (trials - positives + 0.5))


def _fit_log_odds(training: DataFrame, feature_cols: Sequence[str]) -> Column:
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training)
    model = LogisticRegression(regParam=0.01, maxIter=25).fit(_with_label(assembled))
    # Six decimals are precise enough and mask floating-point noise from task summation order.
    weights = zip(
        feature_cols, model.coefficients.toArray().round(6).tolist(), strict=True
    )
    return sum(
        (F.col(name) * weight for name, weight in weights),
        F.lit(round(model.intercept, 6)),
    )


def _with_label(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", F.col("incomplete").cast("double"))


def evaluate_risk_model(predictions: DataFrame) -> dict[str, float | None]:
    """Evaluate :func:`predict_completion_risk` on its holdout month.

    ``earlier_share`` is scored as a baseline for comparison.
    """
    labelled = _with_label(predictions)
    mean_risk, positive_rate = labelled.agg(F.avg("risk"), F.avg("label")).first()

    def compute_auc(score_col: str) -> float | None:
        if positive_rate in (None, 0, 1):
            return None
        return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            labelled
        )

    auc_jobs = [
        partial(compute_auc, score_col) for score_col in ("risk", "earlier_share")
    ]
    risk_auc, earlier_share_auc = run_concurrently(predictions.sparkSession, *auc_jobs)
    return {
        "risk_auc": risk_auc,
        "earlier_share_auc": earlier_share_auc,
        "mean_risk": mean_risk,
        "incomplete_share": positive_rate,
    }
