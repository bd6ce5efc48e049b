"""Train/test splits and sampling that are reproducible across runs and clusters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from gaugeflow.functions.numbers import md5_to_long
from gaugeflow.operators.ordering import with_row_number
from gaugeflow.session import checkpoint_dataframe

SEED = 42
TRAIN_PERCENT = 80


def split_bucket(key: str = "reading_id", seed: int = SEED) -> Column:
    """Hash the seed and the row's ``key`` into a deterministic bucket from 0 to 99."""
    return md5_to_long(f"{seed}:", key, digits=8) % 100


def is_held_out(
    key: str = "reading_id", seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return whether the row belongs to the test set."""
    return split_bucket(key, seed) >= train_percent


def train_test_split(
    df: DataFrame,
    key: str = "reading_id",
    seed: int = SEED,
    train_percent: int = TRAIN_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Split into disjoint, unstratified training and test sets in roughly the given proportion.

    Without a ``key`` column, fall back to a seeded ``randomSplit``. That depends on partitioning,
    so the input is checkpointed to keep the sets disjoint. Null keys go to the training set.
    """
    if key not in df.columns:
        weights = [float(train_percent), 100.0 - train_percent]
        train, test = checkpoint_dataframe(df).randomSplit(weights, seed)
        return train, test
    held_out = is_held_out(key, seed, train_percent).eqNullSafe(True)
    return df.filter(~held_out), df.filter(held_out)


def sample_readings(
    df: DataFrame,
    draws: int | None = None,
    seed: int = SEED,
    key: Sequence[str] = ("reading_id",),
) -> DataFrame:
    """Sample exactly ``draws`` rows uniformly with replacement (default: the input row count).

    Rows are numbered by their unique ``key``, and each ``draw_no`` is hashed to a row number to
    join on. The hashes are uniform, so the join key is not skewed.
    """
    numbered = with_row_number(df, key, "_place")
    row_count = numbered.count()
    draws = row_count if draws is None or row_count == 0 else draws
    row_number = (
        md5_to_long(f"draw:{seed}:", "draw_no", digits=15) % max(row_count, 1) + 1
    )
    sample_indices = (
        df.sparkSession.range(draws).toDF("draw_no").withColumn("_place", row_number)
    )
    return sample_indices.join(numbered, "_place").drop("_place")
