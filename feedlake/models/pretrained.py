"""Distributed inference with a pretrained language model, such as a financial-tone BERT."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched
from pathlib import Path
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.schemas import DOUBLE, build_schema
from feedlake.sources.folder import Folder

# Maps a batch of texts to one (label, confidence) pair per text.
Classifier = Callable[[Sequence[str]], Sequence[tuple[str, float]]]

# Maps padded input_ids, attention_mask and token_type_ids to one row of logits per sequence.
Network = Callable[[Mapping[str, np.ndarray]], np.ndarray]

# The files of a sequence classifier exported to ONNX.
ONNX_FILES = ("model.onnx", "tokenizer.json", "config.json")

MAX_WINDOW_TOKENS = 512

_RESULT_SCHEMA = build_schema("sentiment", score=DOUBLE)


@dataclass(frozen=True)
class PretrainedModel:
    """Runs any Python classifier on the executors, ``batch_size`` texts at a time.

    ``load`` builds the classifier lazily, once per task and only if the task has text to label.
    Set ``tasks`` to repartition the input first: adaptive query execution sizes partitions by
    bytes, which is a poor estimate of inference cost.
    """

    load: Callable[[], Classifier]
    batch_size: int = 64
    tasks: int | None = None

    @classmethod
    def from_onnx(cls, spark: SparkSession, folder: str, **options) -> PretrainedModel:
        """Create a model from an ONNX export of any size, on any storage that Spark can read.

        Each executor downloads ``folder`` once, directly from storage. A local path is read in
        place, so on a cluster it must be a shared mount, like any other input.
        """
        location = urlsplit(Folder(spark, folder).uri())
        is_local = location.scheme == "file"
        path = Path(unquote(location.path))
        if not is_local:
            spark.sparkContext.addFile(folder, recursive=True)

        def load() -> Classifier:
            model_dir = path if is_local else Path(SparkFiles.get(path.name))
            model_path, *config_paths = (model_dir / name for name in ONNX_FILES)
            return load_onnx_classifier(model_path, *map(Path.read_bytes, config_paths))

        return cls(load, **options)

    @classmethod
    def from_transformers(cls, name_or_path: str, **options) -> PretrainedModel:
        """Create a model that executors load with ``transformers`` from a Hub name or folder."""
        return cls(lambda: load_transformers_classifier(name_or_path), **options)

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``sentiment`` and ``score`` columns."""
        load, batch_size = self.load, self.batch_size

        @F.pandas_udf(_RESULT_SCHEMA)
        def classify(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            get_classifier = cache(load)
            for texts in chunks:
                results = {}
                # Batch texts of similar length together to minimize padding.
                for batch in batched(
                    sorted(texts.dropna().unique(), key=len), batch_size
                ):
                    results.update(
                        zip(batch, get_classifier()(list(batch)), strict=True)
                    )
                predictions = [results.get(text, (None, None)) for text in texts]
                yield pd.DataFrame(predictions, columns=_RESULT_SCHEMA.names)

        if self.tasks:
            df = df.repartition(self.tasks)
        output_cols = {
            "sentiment": F.lower("_result.sentiment"),
            "score": F.col("_result.score"),
        }
        return (
            df.withColumn("_result", classify(text_col))
            .withColumns(output_cols)
            .drop("_result")
        )


class WindowedClassifier:
    """Applies a sequence classifier to texts of any length without truncation.

    Texts over the maximum sequence length are split into consecutive windows, whose probabilities
    are combined in a length-weighted average. ``tokenizer`` comes from the ``tokenizers`` package.
    """

    def __init__(
        self, network: Network, tokenizer, config: Mapping, windows_per_run: int = 64
    ):
        self._network = network
        self._windows_per_run = windows_per_run
        self._labels = {
            int(index): label for index, label in config["id2label"].items()
        }
        self._pad_id = config.get("pad_token_id") or 0
        self._tokenizer = tokenizer
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_length = min(
            config.get("max_position_embeddings", MAX_WINDOW_TOKENS), MAX_WINDOW_TOKENS
        )
        self._window = max_length - tokenizer.num_special_tokens_to_add(False)

    def __call__(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most probable label and its probability for each text."""
        totals = np.zeros((len(texts), len(self._labels)))
        windows = (
            (index, ids)
            for index, text in enumerate(texts)
            for ids in self._windows(text)
        )
        for batch in batched(windows, self._windows_per_run):
            text_indices, token_ids = zip(*batch)
            lengths = np.array([len(ids) for ids in token_ids])
            weights = np.maximum(lengths, 1)[:, None]
            np.add.at(
                totals,
                list(text_indices),
                self._probabilities(token_ids, lengths) * weights,
            )
        return [
            (self._labels[row.argmax()], float(row.max() / row.sum())) for row in totals
        ]

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._window)
        first_window = self._tokenizer.post_process(encoding)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _probabilities(
        self, windows: Sequence[list[int]], lengths: np.ndarray
    ) -> np.ndarray:
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.full(mask.shape, self._pad_id, dtype=np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        logits = self._network(inputs).astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def load_onnx_classifier(
    model_path: Path, tokenizer_json: bytes, config_json: bytes
) -> Classifier:
    """Load an ONNX Runtime classifier. Only the executors that run it need its dependencies."""
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs a task on every core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_path, options)

    def compute_logits(inputs: Mapping[str, np.ndarray]) -> np.ndarray:
        return session.run(
            None, {node.name: inputs[node.name] for node in session.get_inputs()}
        )[0]

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    return WindowedClassifier(compute_logits, tokenizer, json.loads(config_json))


def load_transformers_classifier(name_or_path: str) -> Classifier:
    """Load a PyTorch classifier. Only the executors that run it need its dependencies."""
    import torch
    from transformers import AutoModelForSequenceClassification, AutoTokenizer

    torch.set_num_threads(1)
    model = AutoModelForSequenceClassification.from_pretrained(name_or_path)

    def compute_logits(inputs: Mapping[str, np.ndarray]) -> np.ndarray:
        tensors = {
            name: torch.from_numpy(inputs[name])
            for name in ("input_ids", "attention_mask")
        }
        with torch.inference_mode():
            return model(**tensors).logits.float().numpy()

    tokenizer = AutoTokenizer.from_pretrained(name_or_path).backend_tokenizer
    return WindowedClassifier(compute_logits, tokenizer, model.config.to_dict())
