"""Column names and table schemas shared by every job."""

# The five sensors in feature order: table column names, then the tags used in CSV and JSON.
SENSORS = ("p_tpt", "t_tpt", "p_mon_ckp", "t_jus_ckp", "p_jus_ckgl")
SENSOR_TAGS = ("P-TPT", "T-TPT", "P-MON-CKP", "T-JUS-CKP", "P-JUS-CKGL")

TAG_OF_SENSOR = dict(zip(SENSORS, SENSOR_TAGS))
SENSOR_OF_TAG = dict(zip(SENSOR_TAGS, SENSORS))

NORMAL_CLASS = 0

MESSAGE_KEY = ("partition_id", "offset_no")

# CSV headers for exports of labelled readings and for prediction files.
EXPORT_HEADER = (*SENSOR_TAGS, "classe")
HISTORY_HEADER = ("timestamp_envio", *SENSOR_TAGS, "prediction", "classe_real")

SENSOR_FIELDS = ", ".join(f"{sensor} double" for sensor in SENSORS)
PREDICTION_FIELDS = (
    f"timestamp_envio string, {SENSOR_FIELDS}, prediction double, classe_real int"
)
MESSAGE_FIELDS = (
    "partition_id bigint, offset_no bigint, appended_at timestamp_ntz, payload binary"
)

TABLE_FIELDS = {
    "training_readings": (
        "reading_id bigint, well_id bigint, measured_at timestamp_ntz, "
        f"{SENSOR_FIELDS}, classe double"
    ),
    "replay_files": "file_path string, file_text string",
    "telemetry_messages": MESSAGE_FIELDS,
    "history_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "prediction_log": (
        f"log_id bigint, batch_id bigint, written_at timestamp_ntz, {PREDICTION_FIELDS}"
    ),
    "model_scaler": "feature_no bigint, sensor string, mean_value double, std_dev double",
    "model_trees": (
        "tree_id bigint, nodes array<struct<feature_no: bigint, threshold: double, "
        "left_node: int, right_node: int, class_counts: array<double>>>"
    ),
}
