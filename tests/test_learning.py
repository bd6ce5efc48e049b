"""Tests for model training: exact row counts, held-out accuracy and model persistence."""

import csv
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from gaugeflow.jobs.train import train_model
from gaugeflow.model.baseline import fit_baseline
from gaugeflow.model.store import load_model
from gaugeflow.operators.sampling import train_test_split
from gaugeflow.plans.inputs import read_usable_training
from gaugeflow.schema import SENSOR_TAGS
from gaugeflow.sources.storage import HadoopStorage
from tests import brute_force
from tests.helpers import payload, read_rows, reading


@pytest.fixture(scope="module")
def sample(sample_dir):
    return brute_force.usable(read_rows(sample_dir, "training_readings"))


def split_train_test(rows):
    return [row for row in rows if row["bucket"] < 80], [
        row for row in rows if row["bucket"] >= 80
    ]


def make_separable_readings(count=200, labels=(0, 7)):
    """Build readings separable by the first sensor, with fewer distinct values than bins."""
    classes = [labels[i % len(labels)] for i in range(count)]
    return [
        reading(i, (label + i % 5 / 100, 2, 3, 4, 5), label)
        for i, label in enumerate(classes)
    ]


def test_training_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",".join(SENSOR_TAGS) + "\n1,2,3,4,5\n")
    with pytest.raises(ValueError, match="classe"):
        train_model(spark, f"{tmp_path}/export.csv", f"{tmp_path}/model")


def fit_softmax_regression(features, classes):
    """Fit L2-regularised softmax regression by gradient descent; return (weights, intercepts, objective)."""
    one_hot = np.eye(classes.max() + 1)[classes]
    weights = np.zeros((features.shape[1], one_hot.shape[1]))
    intercepts = np.log(one_hot.mean(axis=0))
    for _ in range(4000):
        exp_logits = np.exp(features @ weights + intercepts)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        weights -= 0.5 * (
            features.T @ (probs - one_hot) / len(one_hot) + 0.01 * weights
        )
        intercepts -= 0.5 * (probs - one_hot).mean(axis=0)
    return (
        weights,
        intercepts,
        -np.log(probs[one_hot > 0]).mean() + 0.005 * (weights**2).sum(),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_linear_baseline_converges_to_optimum(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    train, test = split_train_test(
        brute_force.usable(read_rows(data_dir, "training_readings"))
    )
    x_train, x_test = (
        np.array([row["values"] for row in split]) for split in (train, test)
    )
    mean = x_train.mean(axis=0)
    std = x_train.std(axis=0, ddof=1)
    labels, classes = np.unique([row["label"] for row in train], return_inverse=True)
    weights, intercepts, objective = fit_softmax_regression(
        (x_train - mean) / std, classes
    )
    predicted = labels[((x_test - mean) / std @ weights + intercepts).argmax(axis=1)]

    report = fit_baseline(
        read_usable_training(spark, data_dir), f"{tmp_path}/model"
    ).first()

    assert report[:3] == (len(train), len(test), pytest.approx(objective, rel=1e-4))
    accuracy = np.mean(predicted == [row["label"] for row in test])
    assert report.accuracy == pytest.approx(accuracy, abs=0.01)
    assert PipelineModel.load(f"{tmp_path}/model").stages[
        1
    ].mean.toArray() == pytest.approx(mean)
