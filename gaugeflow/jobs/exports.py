"""Process recorded CSV exports directly, without publishing them to the topic."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.model.scoring import with_predicted
from gaugeflow.model.store import load_model
from gaugeflow.operators import csv_files, recordings, typed_exports
from gaugeflow.sources.files import read_lines
from gaugeflow.sources.replacing import replace_output


def diagnose_exports(
    spark: SparkSession, source: str, model_path: str, output: str
) -> DataFrame:
    """Score the recordings in ``source`` and return a diagnosis for each file.

    Overwrites the table at ``output`` with one row per scored line, containing its file, line
    number, sensor values and prediction.
    """
    lines_df = read_lines(spark, source)
    scored_df = with_predicted(
        recordings.filter_scorable_lines(lines_df), load_model(spark, model_path)
    )
    replace_output(spark, output, scored_df.write.parquet)
    return recordings.diagnose_files(
        lines_df, spark.read.schema(scored_df.schema).parquet(output)
    )


def load_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the CSV files in ``source`` into one table with an inferred schema.

    Overwrites any existing table at ``output`` and returns the skipped files.
    """
    lines_df = read_lines(spark, source)
    replace_output(
        spark, output, typed_exports.build_typed_table(lines_df).write.parquet
    )
    return csv_files.find_unreadable_files(lines_df)
