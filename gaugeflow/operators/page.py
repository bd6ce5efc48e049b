"""Build the tables for the monitoring page."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators import csv_files, history, metrics, monitor
from gaugeflow.operators.ordering import with_row_number
from gaugeflow.operators.prepare import union_batches
from gaugeflow.schema import HISTORY_HEADER, SENSOR_FIELDS, SENSORS
from gaugeflow.session import create_small_dataframe

# Maps each prediction file column to its name after parsing.
_HEADER_TO_TYPED_COLUMN = dict(
    zip(HISTORY_HEADER, ("sent_at", *SENSORS, "predicted", "actual"))
)

_PANEL_FIELDS = (
    "panel string, seq_no bigint, actual int, predicted int, events bigint, max_events bigint, "
    f"strong boolean, file_path string, line_no bigint, sent_at timestamp_ntz, {SENSOR_FIELDS}"
)


def build_page_tables(
    lines: DataFrame, predictions: DataFrame, batch_ids: Sequence[int] | None = None
) -> dict[str, DataFrame]:
    """Build the page tables from the raw ``lines`` and parsed ``predictions`` of a set of files.

    If the files cover whole batches, pass ``batch_ids`` to prepend the batch count and ID range to
    ``kpis``.
    """
    is_readable = csv_files.is_readable()
    has_column = (
        F.bool_or(is_readable & F.array_contains("header", name))
        for name in _HEADER_TO_TYPED_COLUMN
    )
    files = lines.filter(~csv_files.is_data_line())
    counts = F.count_if(is_readable), F.count_if(~is_readable)
    files_read, files_skipped, *present = files.agg(*counts, *has_column).first()
    missing_cols = [
        name
        for name, is_present in zip(_HEADER_TO_TYPED_COLUMN.values(), present)
        if not is_present
    ]

    input_stats = {}
    if batch_ids is not None:
        min_id = min(batch_ids, default=None)
        max_id = max(batch_ids, default=None)
        input_stats.update(
            batches=len(batch_ids), min_batch_id=min_id, max_batch_id=max_id
        )
    input_stats.update(files_read=files_read, files_skipped=files_skipped)
    stat_cols = (
        F.lit(value).cast("bigint").alias(name) for name, value in input_stats.items()
    )
    kpis = monitor.summarize_kpis(predictions, history.LINE_ORDER).drop("labelled")
    return {
        "kpis": kpis.select(*stat_cols, "*"),
        "class_counts": metrics.compute_class_distribution(predictions),
        "confusion": metrics.build_confusion_heatmap(predictions),
        "recent_rows": monitor.recent_rows(predictions, history.LINE_ORDER).drop(
            *missing_cols
        ),
        "series": monitor.get_recent_series(predictions, history.LINE_ORDER),
        "skipped_files": csv_files.find_unreadable_files(lines),
    }


def union_panels(load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Union the four panel tables from ``load_table``, with each panel's rows numbered from 1."""
    panels = {
        "classes": with_row_number(load_table("class_counts"), ["predicted"], "seq_no"),
        "heatmap": with_row_number(
            load_table("confusion"), ["actual", "predicted"], "seq_no"
        ),
        "latest": load_table("recent_rows"),
        "series": load_table("series"),
    }
    schema_df = create_small_dataframe(panels["series"].sparkSession, [], _PANEL_FIELDS)
    panel_dfs = (df.withColumn("panel", F.lit(name)) for name, df in panels.items())
    return union_batches([schema_df, *panel_dfs])
