"""A sentiment model trained on hand-labelled passages."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.models.classifier import TextClassifier, accuracy
from feedlake.models.evaluation import clean_labelled_rows

log = logging.getLogger(__name__)

# Hold out every fifth passage. Splitting by ID keeps the split stable as labels are added.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class TrainedModel:
    """Logistic regression on word features, usable as the sentiment model for the gold load."""

    classifier: TextClassifier

    @classmethod
    def train(cls, train_df: DataFrame, path: str) -> TrainedModel:
        """Fit a model to predict ``label`` from ``passage``, save it to ``path`` and reload it.

        Unlike the freshly fitted model, the returned copy does not depend on the training data
        or the current session.
        """
        # Without standardisation, rare words such as names are regularised more than common ones.
        estimator = LogisticRegression(
            family="multinomial", regParam=0.002, standardization=False, maxIter=20
        )
        TextClassifier.train(train_df, "passage", "label", estimator).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> TrainedModel:
        """Load a model saved by :meth:`train`."""
        return cls(TextClassifier.load(path))

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``sentiment`` and ``score`` columns predicted from ``text_col``."""
        return self.classifier.predict(df, text_col, "sentiment", "score")


def train_and_test(labelled_df: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model, then return the saved model's predictions on the holdout set.

    If the training set is empty, no model is saved and every passage is labelled neutral with a
    score of 1/3.
    """
    valid_df = clean_labelled_rows(labelled_df)
    is_holdout = F.col("label_id") % HOLDOUT_MODULUS == 0
    if valid_df.filter(~is_holdout).isEmpty():
        log.warning("sentiment model: no labelled passages to learn from")
        return valid_df.withColumns(
            {"sentiment": F.lit("neutral"), "score": F.lit(1 / 3)}
        )
    model = TrainedModel.train(valid_df.filter(~is_holdout), model_path)
    predictions = model.label(valid_df.filter(is_holdout), "passage")
    log.info(
        "sentiment model: held-out accuracy %s",
        accuracy(predictions, "label", "sentiment"),
    )
    return predictions
