"""Toxicity classifier based on the per-word likelihood ratio of two Kneser-Ney language models."""

import math
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.arrays import segment_ids
from gaugeflow.llm.core.calibration import Calibration
from gaugeflow.llm.core.frames import (
    get_consistent_labels,
    broadcast_if_few,
    select_id_and_text,
)
from gaugeflow.llm.core.shards import Batches, Shards
from gaugeflow.llm.core.waves import (
    in_waves,
    scratch_folder,
    eager_shuffle_cleanup,
    wave_count,
)
from gaugeflow.llm.filters.kneser_ney import HALVES, WHOLE, LanguageModels
from gaugeflow.llm.filters.vocabulary import split_words

# Damp log ratios beyond this many nats per word so very short texts do not dominate calibration.
_TYPICAL_RATIO = 0.0005

# N-gram lookups shuffle several times the input size, so texts are scored in waves.
_CALIBRATION_WAVES, _SCORING_WAVES = 3, 9

# Selecting a wave's texts takes a full corpus scan, so each scan stores tokens for several waves.
_WAVES_PER_SCAN = 3

# Each distinct word is looked up once per shard, so larger shards need fewer lookups per byte.
_SHARD_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier hyperparameters. ``toxic_share`` is the mixture weight of the toxic model.

    Most words in a toxic text are harmless. Without the mixture, sampling noise in their counts
    would overwhelm the signal.
    """

    discount: float = 0.75
    toxic_share: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or not 0 < self.toxic_share <= 1:
            raise ValueError(
                f"Need a discount in (0, 1) and a share in (0, 1], not {self}."
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the calibration that maps their score to a probability."""

    classes: LanguageModels
    toxic_share: float
    calibration: Calibration


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a classifier for ``labels.toxic`` (1 is toxic) on the full text of all labelled documents.

    Calibration uses two folds, each scored by models trained only on the other. The n-gram counts
    are stored under the session's shared folder.

    Null ids, null labels and ids with conflicting labels are ignored. Duplicate documents count
    repeatedly in the calibration but only once in the n-grams. If no training data remains, every
    text with at least one word scores 0.5.
    """
    model_id = 2 * F.pmod(F.xxhash64("text"), F.lit(2)) + F.col("label")
    texts = (
        select_id_and_text(docs)
        .join(broadcast_if_few(get_consistent_labels(labels, "toxic")), "doc_id")
        .select(model_id.alias("doc_id"), F.make_valid_utf8("text").alias("text"))
    )
    with Shards.temporary(
        texts, len(HALVES) * _SHARD_BYTES, _tokenize_by_fold
    ) as labelled:
        models = LanguageModels.estimate(labelled, settings.discount)
        toxic_share = settings.toxic_share
        return ToxicityModel(
            models, toxic_share, _calibrate(labelled, models, toxic_share)
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity_score``, a value from 0 to 1 that depends only on the text.

    Scores are computed eagerly and joined back to ``docs``. Null texts and texts with no words
    score 0.
    """
    toxic_share = model.toxic_share
    calibration = model.calibration

    def score_batch(
        batch: pa.RecordBatch, offsets: np.ndarray, probabilities: np.ndarray
    ) -> pa.Table:
        scores = np.nan_to_num(
            calibration.probabilities(
                _log_likelihood_ratios(probabilities, offsets, toxic_share)
            )
        )
        return pa.table(
            {"id": batch["doc_id"], "digest": batch["digest"], "score": scores}
        )

    doc_id = docs["doc_id"].cast("long")
    text = F.make_valid_utf8(F.coalesce(docs["text"].cast("string"), F.lit("")))
    spark = docs.sparkSession
    schema = "id long, digest binary, score double"
    raw_text = docs["text"].cast("string")
    total_bytes = docs.agg(F.sum(F.octet_length(raw_text))).first()[0] or 0
    num_scans = math.ceil(wave_count(total_bytes, _SCORING_WAVES) / _WAVES_PER_SCAN)
    with scratch_folder(spark) as folder:
        for scan_docs in in_waves(docs, total_bytes, num_scans, doc_id, raw_text):
            texts = scan_docs.select(doc_id.alias("doc_id"), text.alias("text"))
            with eager_shuffle_cleanup(spark), Shards.temporary(
                texts, _SHARD_BYTES, _tokenize_with_digest
            ) as shards:
                for wave in shards.in_waves(_WAVES_PER_SCAN):
                    scores = model.classes.apply(wave, [WHOLE], score_batch, schema)
                    scores.write.parquet(folder, "append")
        scores = spark.read.schema(schema).parquet(folder)
        lookup = broadcast_if_few(
            scores.groupBy("id", "digest").agg(F.max("score").alias("score"))
        )
    join_condition = doc_id.eqNullSafe(lookup["id"]) & (
        F.unhex(F.sha2(text, 256)) == lookup["digest"]
    )
    scored = docs.join(lookup, join_condition, "left").withColumn(
        "toxicity_score", lookup["score"]
    )
    return scored.drop(*(lookup[column] for column in lookup.columns))


def _tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.set_column(1, "text", split_words(batch["text"]))


def _tokenize_by_fold(batches: Batches) -> Batches:
    """Tokenize labelled texts, yielding batches that each contain a single fold."""
    for batch in batches:
        folds = batch["doc_id"].to_numpy() // 2
        for fold in np.unique(folds):
            yield _tokenize_batch(batch.filter(folds == fold))


def _tokenize_with_digest(batches: Batches) -> Batches:
    """Tokenize texts and append the SHA-256 digest used as a join key for their scores."""
    for batch in batches:
        digests = [
            sha256(text).digest()
            for text in batch["text"].cast("large_binary").to_pylist()
        ]
        yield _tokenize_batch(batch).append_column("digest", pa.array(digests))


def _log_likelihood_ratios(
    probabilities: np.ndarray, offsets: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return each text's damped mean log-likelihood ratio per word, or NaN if it has no words.

    Words are scored both with and without context, so an insult still counts in a common passage.
    """
    (non_toxic, toxic), word_counts = probabilities.T, np.diff(offsets)
    log_ratios = np.log(
        1 - toxic_share + toxic_share * (toxic / non_toxic).mean(axis=1)
    )
    totals = np.bincount(segment_ids(offsets), log_ratios, len(word_counts))
    return np.arcsinh(
        totals / np.where(word_counts > 0, word_counts, np.nan) / _TYPICAL_RATIO
    )


def _calibrate(
    labelled: Shards, models: LanguageModels, toxic_share: float
) -> Calibration:
    def get_other_fold(batch: pa.RecordBatch) -> list[int]:
        return [1 - batch["doc_id"][0].as_py() // 2]

    def score_batch(
        batch: pa.RecordBatch, offsets: np.ndarray, probabilities: np.ndarray
    ) -> pa.Table:
        raw_scores = _log_likelihood_ratios(probabilities, offsets, toxic_share)
        return pa.table(
            {"leaning": raw_scores.round(2), "label": batch["doc_id"].to_numpy() % 2}
        )

    def count_scores(wave: Shards) -> pa.Table:
        raw_scores = models.apply(
            wave, get_other_fold, score_batch, "leaning double, label long"
        )
        # Safe to collect: damping and rounding leave at most a couple of thousand distinct scores.
        return raw_scores.dropna().groupBy("leaning", "label").count().toArrow()

    with eager_shuffle_cleanup(labelled.frame.sparkSession):
        partial_counts = pa.concat_tables(
            map(count_scores, labelled.in_waves(_CALIBRATION_WAVES))
        )
    histogram = (
        partial_counts.group_by(["leaning", "label"])
        .aggregate([("count", "sum")])
        .sort_by([("leaning", "ascending"), ("label", "ascending")])
    )
    return Calibration.fit(
        *(histogram[c].to_numpy() for c in ("leaning", "label", "count_sum"))
    )
