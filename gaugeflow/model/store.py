"""Save models, load them for scoring and promote them to serving.

``load_model`` supports three layouts:

- a pipeline saved by ``save_model``, or by MLlib itself with the same three stages;
- a folder with the tables ``model_scaler`` and ``model_trees``;
- a serving folder, whose latest ``release_<n>`` file points to one of the above.
"""

import re
import uuid

import numpy as np
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.model.forest import Forest
from gaugeflow.model.scaling import Scaling
from gaugeflow.schema import SENSOR_OF_TAG, SENSORS
from gaugeflow.session import new_run_folder
from gaugeflow.sources.replacing import replace_output
from gaugeflow.sources.storage import HadoopStorage
from gaugeflow.sources.tables import read_table, table_path

# A model is held in memory and sent to every executor. 120 full trees of depth 12 take under
# a quarter of this limit on disk.
MAX_MODEL_BYTES = 128 * 2**20

_RELEASE_NAME = re.compile(r"release_(\d+)")


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the feature order, scaling and forest to ``path``, overwriting any existing model.

    The existing model is replaced only after the new one is fully written.
    """
    replace_output(spark, path, model.save)


def load_model(spark: SparkSession, path: str) -> Forest:
    """Load the model at ``path`` using only its saved files."""
    storage = HadoopStorage(spark, path)
    if release := _latest_release_number(storage, path):
        return load_model(spark, storage.read_text(f"{path}/release_{release}"))
    if storage.exists(table_path(path, "model_trees")):
        return _forest_from_tables(spark, path)
    if storage.exists(f"{path}/stages"):
        return _load_forest_from_pipeline(spark, path)
    raise FileNotFoundError(f"There is no model at {path}")


def to_serving_model(spark: SparkSession, model: PipelineModel) -> Forest:
    """Convert a fitted pipeline to the serving format, which scores many times faster than MLlib.

    MLlib exposes tree nodes only in saved models, so this round-trips through the shared folder.
    """
    temp_path = new_run_folder(spark, "model")
    model.save(temp_path)
    forest = load_model(spark, temp_path)
    HadoopStorage(spark, temp_path).remove_own(temp_path)
    return forest


def load_scaling(spark: SparkSession, path: str) -> Scaling:
    """Load the scaling from the ``model_scaler`` table under ``path`` (one row per sensor)."""
    rows = sorted(read_table(spark, path, "model_scaler").head(len(SENSORS) + 1))
    if [row.feature_no for row in rows] != list(range(len(SENSORS))):
        raise ValueError(
            f"model_scaler in {path} must hold exactly the features 0 to 4"
        )
    means, std_devs = np.array([(row.mean_value, row.std_dev) for row in rows]).T
    return Scaling(SENSORS, means, std_devs)


def promote(spark: SparkSession, model_path: str, serving_path: str) -> None:
    """Promote the model at ``model_path`` to serving.

    Promotion renames a single pointer file, so an interruption leaves either the old or the new
    model active. A release stores only the model's path, so save each model to a unique path.
    To roll back, promote an earlier model.
    """
    storage = HadoopStorage(spark, serving_path)
    pending_path = f"{serving_path}/_pending-{uuid.uuid4().hex}"
    storage.write_text(
        pending_path, HadoopStorage(spark, model_path).qualified(model_path)
    )
    storage.move(
        pending_path,
        f"{serving_path}/release_{_latest_release_number(storage, serving_path) + 1}",
    )


def _latest_release_number(storage: HadoopStorage, path: str) -> int:
    matches = (_RELEASE_NAME.fullmatch(entry.name) for entry in storage.entries(path))
    return max((int(match[1]) for match in matches if match), default=0)


def _forest_from_tables(spark: SparkSession, path: str) -> Forest:
    nodes = read_table(spark, path, "model_trees").select(
        "tree_id", F.posexplode("nodes")
    )
    nodes = nodes.select("tree_id", F.col("pos").alias("node_no"), "col.*")
    return _collect_forest(
        load_scaling(spark, path), nodes, table_path(path, "model_trees")
    )


def _load_forest_from_pipeline(spark: SparkSession, path: str) -> Forest:
    stages = sorted(
        entry.name for entry in HadoopStorage(spark, path).entries(f"{path}/stages")
    )
    if len(stages) != 3:
        raise ValueError(
            f"{path} must hold an assembler, a scaler and a forest; found {stages}"
        )
    assembler_path, scaler_path, forest_path = (
        f"{path}/stages/{name}" for name in stages
    )

    input_cols = VectorAssembler.load(assembler_path).getInputCols()
    scaler = StandardScalerModel.load(scaler_path)
    scaling = Scaling(
        sensors=tuple(SENSOR_OF_TAG.get(name, name) for name in input_cols),
        means=(
            scaler.mean.toArray() if scaler.getWithMean() else np.zeros(len(input_cols))
        ),
        std_devs=(
            scaler.std.toArray() if scaler.getWithStd() else np.ones(len(input_cols))
        ),
        by_reciprocal=True,
    )
    nodes = spark.read.parquet(f"{forest_path}/data").selectExpr(
        "treeID AS tree_id",
        "nodeData.id AS node_no",
        "nodeData.split.featureIndex AS feature_no",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.leftChild AS left_node",
        "nodeData.rightChild AS right_node",
        "nodeData.impurityStats AS class_counts",
    )
    return _collect_forest(scaling, nodes, f"{forest_path}/data")


def _collect_forest(scaling: Scaling, nodes: DataFrame, path: str) -> Forest:
    if HadoopStorage(nodes.sparkSession, path).is_larger(path, MAX_MODEL_BYTES):
        raise ValueError(f"The forest at {path} is larger than {MAX_MODEL_BYTES} bytes")
    table = nodes.toArrow().sort_by(
        [("tree_id", "ascending"), ("node_no", "ascending")]
    )
    if table.num_rows == 0:
        raise ValueError(f"The forest at {path} has no trees")

    def column_to_numpy(name: str) -> np.ndarray:
        return table[name].fill_null(-1).to_numpy()

    return Forest(
        scaling,
        bounds=np.append(
            np.flatnonzero(column_to_numpy("node_no") == 0), table.num_rows
        ),
        feature=column_to_numpy("feature_no"),
        threshold=column_to_numpy("threshold"),
        left=column_to_numpy("left_node"),
        right=column_to_numpy("right_node"),
        class_counts=pc.list_flatten(table["class_counts"])
        .to_numpy()
        .reshape(table.num_rows, -1),
    )
