"""A quality classifier using gradient-boosted trees on document-level text statistics."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.boosting import BoostedTrees, BoostingSettings, fit_trees
from gaugeflow.llm.core.calibration import sigmoid
from gaugeflow.llm.core.frames import get_consistent_labels, select_id_and_text
from gaugeflow.llm.core.texts import Texts, split_batches_by_size, text_score
from gaugeflow.llm.filters.text_statistics import text_statistics

MIN_QUALITY = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_train_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a model to predict ``labels.quality`` (1 is good) from document text.

    At most ``max_train_rows`` labelled documents are sampled by a hash of their ID. Features are
    extracted on the executors and collected, without the texts, to the driver for training.

    Null IDs, null labels and IDs with conflicting labels are ignored, and rows are deduplicated.
    If no training rows remain, the model scores every text 0.5.
    """
    sample_key = F.xxhash64("doc_id")
    sample_df = (
        get_consistent_labels(labels, "quality")
        .orderBy(sample_key)
        .limit(max_train_rows)
    )
    train_table = (
        select_id_and_text(docs)
        .join(F.broadcast(sample_df), "doc_id")
        .mapInArrow(
            _extract_features, "doc_id long, label int, statistics array<double>"
        )
        .distinct()
        .orderBy(sample_key, "statistics")
        .limit(max_train_rows)
        .toArrow()
    )
    features = np.array(list(train_table["statistics"].to_numpy()))
    return fit_trees(features, train_table["label"].to_numpy(), settings)


def with_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace ``quality_score``, a value from 0 to 1 computed from the text alone.

    Scoring does not require a shuffle. Null text is scored as an empty string.
    """
    return docs.withColumn("quality_score", _quality_score(model))


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, without modifying them."""
    return docs.filter(_quality_score(model) >= threshold)


def _quality_score(model: BoostedTrees) -> Column:
    return text_score(lambda texts: sigmoid(model.margins(_feature_matrix(texts))))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(Texts.from_arrow(texts)).values()))


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        features = pa.array(list(_feature_matrix(batch["text"])))
        yield batch.select(["doc_id", "label"]).append_column("statistics", features)
