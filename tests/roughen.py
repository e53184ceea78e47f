"""Generate corrupted copies of the sample tables with nulls, duplicate rows, key collisions and a hot key."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Per table: (non-nullable columns, key columns for skew and collisions). Keys are set only if rows may be duplicated.
CORRUPTION_COLUMNS = {
    "bronze_status": (["_ingested_at", "_source_file"], ["station_id", "fetched_at"]),
    "bronze_info": (["_ingested_at", "_source_file"], ["station_id", "fetched_at"]),
    "archive_files": (["file_path", "modified_at", "body"], []),
    "prediction_log": (
        [
            "station_id",
            "prediction_time",
            "horizon_minutes",
            "model_version",
            "scored_at",
        ],
        [],
    ),
    "class_forecasts": (
        [],
        ["weather_request_class", "forecast_origin_utc", "forecast_horizon"],
    ),
    "subway_stops": (["stop_id", "station_complex_id"], []),
    "subway_alerts": (["alert_id"], []),
    "exposure_bins": (["kind"], ["station_complex_id", "bin_utc"]),
    "subway_intervals": (["kind"], ["kind", "start_at"]),
    "subway_coverage": (["kind", "day_ny"], ["kind", "day_ny"]),
    "billing_usage": (
        [
            "record_id",
            "sku_name",
            "usage_date",
            "usage_start_time",
            "usage_end_time",
            "usage_quantity",
        ],
        [],
    ),
    "list_prices": (["sku_name", "price_start_time"], []),
}
# In these tables, rows that share a key are exact duplicates and must remain so after corruption.
DUPLICATE_KEY_COLUMNS = {
    "prediction_log": ["station_id", "prediction_time", "horizon_minutes"],
    "subway_alerts": ["alert_id"],
}


def write_corrupted_tables(
    source_dir: Path, target_dir: Path, seed: int = 7, corruption_rate: float = 0.02
) -> str:
    """Write corrupted tables to ``target_dir``; ``corruption_rate`` controls the null and key collision rates."""
    rng = np.random.default_rng(seed)
    for name, (non_null_columns, key_columns) in CORRUPTION_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in DUPLICATE_KEY_COLUMNS:
            table = table.filter(
                ~table.select(DUPLICATE_KEY_COLUMNS[name])
                .to_pandas()
                .duplicated()
                .to_numpy()
            )
        row_indices = np.arange(len(table))
        # Lower the per-column null rate for wide tables so that most rows stay intact.
        null_rate = corruption_rate * min(1, 5 / table.num_columns) + 2 / len(table)
        key_indices = np.where(
            rng.random(len(table)) < corruption_rate,
            rng.permutation(row_indices),
            row_indices,
        )
        columns = {}
        for column in table.column_names:
            null_mask = (rng.random(len(table)) < null_rate) & (
                column not in non_null_columns
            )
            columns[column] = table[column].take(
                pa.array(
                    key_indices if column in key_columns else row_indices,
                    mask=null_mask,
                )
            )
        corrupted = pa.table(columns)
        if key_columns or name in DUPLICATE_KEY_COLUMNS:
            hot_key_indices = np.full(len(table) // 2, rng.choice(row_indices))
            duplicate_indices = rng.choice(row_indices, len(table) // 20)
            corrupted = corrupted.take(
                rng.permutation(
                    np.concatenate([row_indices, duplicate_indices, hot_key_indices])
                )
            )
        pq.write_table(corrupted, target_dir / f"{name}.parquet")
    return str(target_dir)
