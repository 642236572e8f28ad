"""Linear regression of customer spend and logistic regression of high-value customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.models import evaluation, linear, splits
from stallbook.models.evaluation import HoldoutResult
from stallbook.models.grouped import fit_each_group
from stallbook.models.linear import SPEND_MODEL, LinearModel
from stallbook.models.logistic import HIGH_VALUE_MODEL
from stallbook.operators.customers import customer_metrics, flag_high_value
from stallbook.plans import RUN_DATE
from stallbook.plans.customers import anonymous_profiles
from stallbook.sources.inputs import InputFolder


def spend_model_coefficients(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Regress total spend on customer profile features and return each coefficient with its significance."""
    return _coefficient_report(
        LinearModel.fit(_profiles(spark, data_dir)).coefficients(), run_date
    )


def spend_model_metrics(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return goodness-of-fit metrics for the spend model."""
    return (
        LinearModel.fit(_profiles(spark, data_dir))
        .metrics()
        .withColumn("run_date", F.lit(run_date))
    )


def spend_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's fitted spend, residual, leverage and standardised residual."""
    profiles = _profiles(spark, data_dir)
    return (
        LinearModel.fit(profiles)
        .diagnose(profiles)
        .select("customer_id", *linear.DIAGNOSTICS)
    )


def spend_model_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal QQ plot points and quartile line for the spend model's standardised residuals."""
    return linear.qq_points(spend_model_residuals(spark, data_dir))


def spend_model_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate spend model for each customer country."""
    valid_profiles = _profiles(spark, data_dir).dropna(subset=["country", "tenure"])
    coefficients = fit_each_group(valid_profiles, SPEND_MODEL, "country")
    return coefficients.select(
        "country", "term", "estimate", "std_error", "n_obs", "r_squared"
    )


def spend_model_trimmed_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the spend model without residual outliers to measure their influence on the coefficients."""
    return linear.refit_without_outliers(_profiles(spark, data_dir)).select(
        "round_no", "term", "estimate", "n_obs", "rmse"
    )


def spend_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend model's training and holdout errors to check for overfitting."""
    return linear.holdout_errors(_profiles(spark, data_dir))


def customer_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers deterministically, with exactly 70% in the training set and the rest in the test set."""
    return splits.split_customers(
        InputFolder(spark, data_dir).customers.select("customer_id")
    )


def high_value_model_coefficients(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each coefficient of the high-value logistic regression with its significance."""
    return _coefficient_report(
        HoldoutResult.fit(_profiles(spark, data_dir)).model.coefficients(), run_date
    )


def high_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's high-value probability and predicted class."""
    scored = HoldoutResult.fit(_profiles(spark, data_dir)).scored
    return scored.select("customer_id", "subset", "actual", "probability", "predicted")


def high_value_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-value model's confusion matrix on the test set."""
    return evaluation.confusion_matrix(
        HoldoutResult.fit(_profiles(spark, data_dir)).tested
    )


def high_value_model_metrics(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the high-value model's accuracy, sensitivity, specificity and AUC on the test set."""
    return (
        HoldoutResult.fit(_profiles(spark, data_dir))
        .metrics()
        .withColumn("run_date", F.lit(run_date))
    )


def high_value_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of the high-value model's ROC curve on the test set."""
    return evaluation.roc_curve(HoldoutResult.fit(_profiles(spark, data_dir)).tested)


def high_value_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics from five-fold cross-validation to assess the high-value model's stability."""
    return evaluation.cross_validate(_profiles(spark, data_dir))


def predictor_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the univariate AUC of each numeric predictor against the high-value flag."""
    inputs = InputFolder(spark, data_dir)
    predictors = HIGH_VALUE_MODEL.numeric
    labelled = flag_high_value(
        customer_metrics(inputs.orders, inputs.customers, ["total_spend", *predictors])
    )
    return evaluation.predictor_auc(labelled, predictors, HIGH_VALUE_MODEL.target)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return anonymous_profiles(InputFolder(spark, data_dir))


def _coefficient_report(coefficients: DataFrame, run_date: date) -> DataFrame:
    return coefficients.withColumns(
        {"p_value": F.round("p_value", 6), "run_date": F.lit(run_date)}
    )
