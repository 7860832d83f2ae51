"""Load named Parquet tables from a data directory and save job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CAR_DDL = "buying string, maint string, doors string, persons string, lug_boot string, safety string"
_NODE_DDL = "node_path string, kind string, attr_idx int, node_label string"

# Explicit schemas avoid a schema inference job on batch reads and are required for streaming.
TABLE_SCHEMAS = {
    "header_files": "dataset_id bigint, file_name string, file_text string",
    "data_lines": (
        "dataset_id bigint, file_id bigint, line_no bigint, written_at timestamp_ntz, line string"
    ),
    "report_files": (
        "report_id bigint, dataset_id bigint, written_at timestamp_ntz, file_text string"
    ),
    "weather_header": "file_name string, file_text string",
    "weather_lines": "line_no bigint, line string",
    "car_domains": "attr string, attr_idx int, is_target boolean, declared array<string>",
    "car_ratings": (
        "rating_id bigint, offer_id bigint, dealer_id bigint, rated_at timestamp_ntz, "
        f"arrived_at timestamp_ntz, {_CAR_DDL}, class_label string"
    ),
    "car_offers": (
        "offer_id bigint, revision int, dealer_id bigint, offered_at timestamp_ntz, "
        f"arrived_at timestamp_ntz, withdrawn boolean, {_CAR_DDL}"
    ),
    "car_trees": f"node_key string, model_name string, {_NODE_DDL}",
    "dealer_trees": f"node_key bigint, dealer_id bigint, {_NODE_DDL}",
    "inspections": (
        "inspection_id bigint, engine string, gearbox string, brakes string, tyres string, "
        "rust string, underside string, fuel string, shape string, owners int, key_count int, "
        "imported boolean, converted boolean, workshop string, model_code string, "
        "defect_code string, mileage_km int, age_months int, exhaust double, remark string, "
        "verdict string"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table stored at ``<data_dir>/<name>.parquet``."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and return the stored copy."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
