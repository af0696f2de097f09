"""Models over the cleaned products: a label consistency fit, an ultra-processed classifier and a NOVA imputer."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.config import materialize
from nutriframe.operators.cleaning import impute_medians
from nutriframe.operators.features import add_health_metrics
from nutriframe.operators.regression import least_squares
from nutriframe.plans.enrich import complete_first_arrivals, feed_to_raw

MACROS = ("carbohydrates_value", "proteins_value", "fat_value")
NOVA_FEATURES = tuple(c for c in schema.NUTRIENTS if c != "nova_group")


def energy_from_macros_fit(complete: DataFrame) -> DataFrame:
    """Least-squares fit of energy on carbohydrates, proteins and fat over rows with all four delivered.

    ``complete`` is the feed after first arrival, coercion and the drop of
    incomplete rows, before imputation. On clean labels the coefficients are
    close to 4, 4 and 9 kcal per gram; a poor r2 flags inconsistent labels.
    """
    fit = least_squares(complete, "energy_kcal_value", MACROS)
    row = (fit["intercept"], *fit["coef"], fit["r2"], fit["row_count"])
    return complete.sparkSession.createDataFrame(
        [row],
        "intercept double, coef_carbohydrates double, coef_proteins double, coef_fat double, r2 double, "
        "row_count bigint",
    )


def products_with_delivered_nova(rows: DataFrame) -> DataFrame:
    """Cleaned, imputed and enriched products plus ``nova_delivered`` (the group was in the feed)."""
    complete = complete_first_arrivals(feed_to_raw(rows)).withColumn(
        "nova_delivered", F.col("nova_group").isNotNull()
    )
    complete = materialize(complete.select(*schema.CLEAN_COLUMNS, "nova_delivered"))
    return add_health_metrics(impute_medians(complete, schema.NUTRIENTS))


def _model_input(products: DataFrame) -> DataFrame:
    # After median imputation only a column without any delivered value is still null; it carries no signal.
    return products.fillna(0.0, subset=list(NOVA_FEATURES))


def _features(columns) -> list:
    return [
        VectorAssembler(inputCols=list(columns), outputCol="_raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def ultra_processed_classifier(products: DataFrame, seed: int = 7) -> DataFrame:
    """Learn the ultra-processed flag from the 12 other nutrients; score products without a delivered NOVA group.

    Trained by logistic regression on the products whose NOVA group was
    delivered (label: group 4). Returns the products whose group was imputed,
    with the model's probability and flag next to the flag the median fill gave.
    """
    products = _model_input(products)
    labelled = products.where("nova_delivered").withColumn(
        "label", (F.col("nova_group") == schema.ULTRA_PROCESSED_NOVA_GROUP).cast("double")
    )
    model = Pipeline(stages=_features(NOVA_FEATURES) + [LogisticRegression(maxIter=30, regParam=1e-4)]).fit(labelled)
    scored = model.transform(products.where(~F.col("nova_delivered")))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "product_code",
        probability.alias("ultra_processed_probability"),
        F.when(probability >= 0.5, schema.FLAG_YES).otherwise(schema.FLAG_NO).alias("predicted_ultra_processed"),
        F.col("is_ultra_processed").alias("median_fill_ultra_processed"),
    )


def nova_group_imputer(products: DataFrame) -> DataFrame:
    """Fill a missing NOVA group with a multinomial logistic-regression prediction from the other nutrients.

    Trained on products whose group was delivered as 1, 2, 3 or 4. Returns
    every product with nova_group (delivered, or predicted where missing),
    nova_source ('delivered' or 'predicted') and the median the plain
    cleaning would have used.
    """
    products = _model_input(products)
    labelled = products.where(F.col("nova_delivered") & F.col("nova_group").isin(1.0, 2.0, 3.0, 4.0)).withColumn(
        "label", F.col("nova_group") - 1.0
    )
    classifier = LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial")
    model = Pipeline(stages=_features(NOVA_FEATURES) + [classifier]).fit(labelled)
    predicted = model.transform(products).select(
        "product_code",
        "nova_delivered",
        F.col("nova_group").alias("median_filled_nova_group"),
        (F.col("prediction") + 1.0).alias("_predicted"),
    )
    return predicted.select(
        "product_code",
        F.when(F.col("nova_delivered"), F.col("median_filled_nova_group")).otherwise(F.col("_predicted")).alias(
            "nova_group"
        ),
        F.when(F.col("nova_delivered"), F.lit("delivered")).otherwise(F.lit("predicted")).alias("nova_source"),
        F.col("median_filled_nova_group"),
    )
