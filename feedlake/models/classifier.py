"""A bag-of-words text classifier on Spark ML, shared by the sentiment and section models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import extract_unicode_words

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 2**15


@dataclass(frozen=True)
class TextClassifier:
    """A trained model that predicts a label from one text column."""

    stages: PipelineModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        text_col: str,
        label_col: str,
        estimator: ProbabilisticClassifier,
        num_features: int = NUM_FEATURES,
    ) -> TextClassifier:
        """Fit ``estimator`` on all ``examples``. ``label_col`` must have low cardinality."""
        labels = sorted(
            name for (name,) in examples.select(label_col).distinct().collect()
        )
        if not labels:
            raise ValueError("There are no examples to train on")
        hashing_tf = HashingTF(
            inputCol="_words", outputCol="_x", numFeatures=num_features, binary=True
        )
        label_index = F.array_position(F.lit(labels), F.col(label_col)) - 1
        encoded = examples.select(
            _words(text_col).alias("_words"), label_index.alias("_y")
        )
        estimator = estimator.copy().setParams(
            featuresCol="_x",
            labelCol="_y",
            rawPredictionCol="_margins",
            probabilityCol="_probabilities",
            predictionCol="_index",
        )
        label_decoder = IndexToString(
            inputCol="_index", outputCol="_label", labels=labels
        )
        return cls(
            PipelineModel(
                [
                    hashing_tf,
                    estimator.fit(hashing_tf.transform(encoded)),
                    label_decoder,
                ]
            )
        )

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its labels to a new folder."""
        self.stages.save(path)

    def predict(
        self, df: DataFrame, text_col: str, prediction_col: str, confidence_col: str
    ) -> DataFrame:
        """Add ``prediction_col`` and ``confidence_col``; both are null for null text."""
        scored = self.stages.transform(df.withColumn("_words", _words(text_col)))
        has_text = F.isnotnull(text_col)
        output_cols = {
            prediction_col: F.when(has_text, F.col("_label")),
            confidence_col: F.when(
                has_text, F.array_max(vector_to_array("_probabilities"))
            ),
        }
        temp_cols = [name for name in scored.columns if name not in df.columns]
        return scored.withColumns(output_cols).drop(*temp_cols)


def accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or None if no rows are labelled."""
    return predictions.agg(
        F.avg((F.col(label_col) == F.col(prediction_col)).cast("int"))
    ).first()[0]


def _words(text_col: str) -> Column:
    return extract_unicode_words(F.coalesce(text_col, F.lit("")))
