"""DuckDB SQL fragments and common table expressions (CTEs) shared across queries."""

from gaugeflow.schema import SENSORS, TAG_OF_SENSOR

SENSOR_LIST = ", ".join(SENSORS)
ALL_FINITE = " AND ".join(f"isfinite({sensor})" for sensor in SENSORS)
ALL_PRESENT = " AND ".join(
    f"coalesce(NOT isnan({sensor}), false)" for sensor in SENSORS
)
SPLIT_BUCKET = "CAST('0x' || substr(md5('42:' || reading_id), 1, 8) AS BIGINT) % 100"
NUMBER_PATTERN = r" *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *"
IS_BATCH_FILE = (
    r"regexp_full_match(file_path, 'batch_[^/]*/part-[^/]*\.csv') "
    "AND NOT contains(file_path, '_temporary')"
)


def to_class(expr: str) -> str:
    """Build SQL that truncates ``expr`` toward zero to an integer, or null if the cast fails."""
    return f"TRY_CAST(trunc({expr}) AS INTEGER)"


def send_time(expr: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp; null unless in the exact producer format."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )


def percent_text(ratio: str) -> str:
    """Build SQL that formats ``ratio`` as a percentage such as ``62.5%``, or ``N/A`` if null."""
    return f"coalesce(printf('%.1f%%', round_even(round({ratio} * 1000, 9), 0) / 10), 'N/A')"


def text_cell(col_name: str) -> str:
    """Build SQL that reads ``col_name`` from a ``csv_lines`` row as text, or null if empty."""
    return f"nullif(fields[list_position(header, '{col_name}')], '')"


def number_cell(col_name: str) -> str:
    """Build SQL that reads ``col_name`` from a ``csv_lines`` row as a double; null if invalid."""
    cell = text_cell(col_name)
    return f"if(regexp_full_match({cell}, '{NUMBER_PATTERN}'), CAST({cell} AS DOUBLE), NULL)"


def unpivot_sensors(source: str) -> str:
    """Build a subquery that unpivots ``source`` into ``sensor`` and ``sensor_value`` columns."""
    selects = (
        f"SELECT *, '{s}' AS sensor, {s} AS sensor_value FROM {source}" for s in SENSORS
    )
    return f"({' UNION ALL '.join(selects)})"


SENSOR_CELLS = ", ".join(
    f"{number_cell(tag)} AS {name}" for name, tag in TAG_OF_SENSOR.items()
)

READINGS_CTES = f"""
readings AS (SELECT *, {to_class("classe")} AS label FROM training_readings),
usable AS (SELECT * FROM readings WHERE {ALL_FINITE} AND label BETWEEN 0 AND 99)"""

LOG_CTES = f"""
typed_log AS (
    SELECT *, {send_time("timestamp_envio")} AS sent_at,
        {to_class("prediction")} AS predicted, classe_real AS actual
    FROM prediction_log),
labelled_log AS (SELECT * FROM typed_log WHERE predicted IS NOT NULL AND actual IS NOT NULL)"""

_JSON_SENSORS = ", ".join(
    f"""CASE WHEN json_type(body, '/{tag}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (body ->> '/{tag}') IN ('NaN', 'Infinity', '-Infinity')
        THEN CAST(body ->> '/{tag}' AS DOUBLE) END AS {sensor}"""
    for sensor, tag in TAG_OF_SENSOR.items()
)

MESSAGES_CTES = f"""
bodies AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM telemetry_messages)),
decoded AS (
    SELECT *, {_JSON_SENSORS},
        CASE WHEN json_type(body, '/classe_real') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '/classe_real' AS INTEGER) END AS classe_real,
        body ->> '/timestamp_envio' AS timestamp_envio
    FROM bodies),
messages AS MATERIALIZED (
    SELECT *, {send_time("timestamp_envio")} AS sent_at, {ALL_PRESENT} AS scorable,
        classe_real AS actual, CAST(appended_at AS DATE) AS arrival_day
    FROM decoded),
scorable_messages AS (SELECT * FROM messages WHERE scorable),
labelled_messages AS (SELECT * FROM scorable_messages WHERE actual IS NOT NULL)"""


def csv_files(source: str) -> str:
    """Build CTEs parsing a file table into ``csv_files`` and, for readable files, ``csv_lines``."""
    return rf"""
file_rows AS (
    SELECT *, [
        [CASE WHEN starts_with(field, '"')
            THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
            ELSE field END
         FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)]
        FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''] AS parsed
    FROM {source}),
csv_files AS MATERIALIZED (
    SELECT *, parsed[1] AS header, greatest(len(parsed) - 1, 0) AS data_lines,
        split_part(file_path, '/', 1) AS folder,
        CASE WHEN len(parsed) = 0 THEN 'empty'
            WHEN list_max([len(fields) FOR fields IN parsed]) > len(parsed[1]) THEN 'ragged'
        END AS unreadable
    FROM file_rows),
csv_lines AS (
    SELECT file_path, folder, header, unnest(parsed[2:]) AS fields,
        unnest(range(1, len(parsed))) AS line_no
    FROM csv_files WHERE unreadable IS NULL)"""


def scored(source: str) -> str:
    """Build the ``scored`` CTE, applying the deployed model to ``source``. Needs ``RECURSIVE``."""
    features = ", ".join(
        f"""(SELECT CASE WHEN std_dev = 0 THEN 0 ELSE ({sensor} - mean_value) / std_dev END
            FROM model_scaler WHERE feature_no = {feature_no}) AS z{feature_no}"""
        for feature_no, sensor in enumerate(SENSORS)
    )
    return f"""
cases AS MATERIALIZED (SELECT row_number() OVER () AS case_no, *, {features} FROM {source}),
tree_nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(nodes))) AS node_no, unnest(nodes, max_depth := 2)
    FROM model_trees),
walk AS (
    SELECT case_no, z0, z1, z2, z3, z4, tree_id, 0 AS node_no FROM cases, model_trees
    UNION ALL
    SELECT case_no, z0, z1, z2, z3, z4, tree_id,
        CASE WHEN [z0, z1, z2, z3, z4][feature_no + 1] <= threshold
            THEN left_node ELSE right_node END
    FROM walk JOIN tree_nodes USING (tree_id, node_no) WHERE left_node IS NOT NULL),
leaf_shares AS (
    SELECT tree_id, node_no, unnest(range(len(class_counts))) AS class_no,
        unnest(class_counts) / list_sum(class_counts) AS share
    FROM tree_nodes WHERE left_node IS NULL),
votes AS (
    SELECT case_no, tree_id, class_no, share FROM walk JOIN leaf_shares USING (tree_id, node_no)),
probabilities AS (
    SELECT case_no, list(mean_share ORDER BY class_no) AS probability
    FROM (SELECT case_no, class_no, avg(share) AS mean_share FROM votes GROUP BY ALL)
    GROUP BY ALL),
scored AS (
    SELECT *, list_max(probability) AS confidence, list_sum(probability[2:]) AS fault_probability,
        CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS predicted
    FROM cases JOIN probabilities USING (case_no))"""


def runs(source: str, partition_by: str, value_col: str, time_col: str) -> str:
    """Build the ``in_runs`` CTE, incrementing ``run_no`` on a value change or a gap over 60 s."""
    return f"""
run_starts AS (
    SELECT *, NOT coalesce({value_col} = lag({value_col}) OVER in_order
        AND {time_col} - lag({time_col}) OVER in_order <= INTERVAL 60 SECONDS, false) AS opens
    FROM {source} WINDOW in_order AS (PARTITION BY {partition_by} ORDER BY {time_col})),
in_runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {partition_by} ORDER BY {time_col}) AS run_no
    FROM run_starts)"""


def sample_cte(source: str, order_by: str) -> str:
    """Build the ``drawn`` CTE: a seeded bootstrap sample of ``source``, indexed by ``draw_no``."""
    return f"""
numbered AS (SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS row_no FROM {source}),
draws AS (
    SELECT row_no AS draw_no,
        CAST('0x' || substr(md5('draw:42:' || row_no), 1, 15) AS BIGINT) % count(*) OVER () AS pick
    FROM numbered),
drawn AS (SELECT * FROM draws JOIN numbered ON row_no = pick)"""
