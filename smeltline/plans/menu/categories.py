"""Predict menu item categories from item names and prices."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.scratch import materialize_and_measure

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
# Feature hashing keeps the model size independent of the menu size.
NUM_HASH_FEATURES = 2**12
PRICE_BANDS_PER_DOUBLING = 3


def _with_feature_text(menu: DataFrame) -> DataFrame:
    """Build ``description`` from the item name and a price band token.

    Sharp s is normalized to "ss" so that it matches its uppercase form, "SS".
    """
    price_band = f"floor(log2(least(price, 1e9) + 1) * {PRICE_BANDS_PER_DOUBLING})"
    return menu.selectExpr(
        "menu_item_id",
        "category",
        f"concat_ws(' ', replace(item_name, 'ß', 'ss'), if(price >= 0, 'band' || {price_band}, NULL))"
        " AS description",
    )


def train_category_model(training_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier, which is deterministic and trains in a single pass."""
    model = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
            ),
            StringIndexer(
                inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
            ),
            NaiveBayes(smoothing=0.1),
        ]
    ).fit(_with_feature_text(training_df))
    tokenizer, hashing_tf, indexer, classifier = model.stages
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=indexer.labelsArray[0],
    )
    return PipelineModel([tokenizer, hashing_tf, classifier, label_converter])


def predict_categories(menu: DataFrame) -> tuple[DataFrame, float | None]:
    """Predict categories for unlabelled items and a 20% holdout set of labelled items.

    Also returns the accuracy on the holdout set, if it is not empty.
    """
    is_training = F.col("category").isNotNull() & (
        F.col("menu_item_id") % HOLDOUT_MODULUS != 0
    )
    training_df = menu.filter(is_training)
    scoring_df = menu.filter(~is_training)
    if training_df.isEmpty():
        predicted = scoring_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        predicted = train_category_model(training_df).transform(
            _with_feature_text(scoring_df)
        )
    predictions, accuracy = materialize_and_measure(
        predicted.select("menu_item_id", "category", "predicted_category"),
        F.expr("avg(int(category = predicted_category))"),
    )
    logger.info("Accuracy on held-out menu items: %s", accuracy)
    return predictions, accuracy
