"""Build a deliberately dirty copy of the tables for testing: missing values, ties, duplicates and a hot key."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from churnmill.schema import NUMERIC_COLUMNS, RAW_COLUMNS

HOT_CUSTOMER = "00000-RESEL"
UNCHANGED_TABLES = (
    "customer_csv",
    "customer_features",
    "feature_specs",
    "model_versions",
    "model_weights",
    "model_nodes",
)


def load(data_dir: str, name: str) -> pa.Table:
    """Read a Parquet table from the data directory as an Arrow table."""
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def load_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table from the data directory as a pandas DataFrame."""
    return load(data_dir, name).to_pandas()


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Write the dirty tables to the output directory and return its path."""
    rng = np.random.default_rng(7)

    def inject_value(table: pa.Table, columns, fraction: float, value) -> pa.Table:
        for name in columns:
            mask = pa.array(rng.random(len(table)) < fraction)
            updated = pc.if_else(mask, pa.scalar(value, table[name].type), table[name])
            table = table.set_column(table.column_names.index(name), name, updated)
        return table

    def make_dirty(
        name: str,
        id_col: str | None,
        nullable_cols,
        numeric_cols,
        time_col: str | None = None,
    ) -> pa.Table:
        table = load(data_dir, name)
        if id_col:
            table = table.take(np.unique(table[id_col], return_index=True)[1])
        if time_col:
            table = table.set_column(
                table.column_names.index(time_col),
                time_col,
                pc.floor_temporal(table[time_col], unit="day"),
            )
        if "customerid" in table.column_names:
            table = inject_value(table, ["customerid"], 1 / 3, HOT_CUSTOMER)
        return inject_value(
            inject_value(table, nullable_cols, 0.02, None),
            numeric_cols,
            0.01,
            float("nan"),
        )

    def add_duplicates(table: pa.Table) -> pa.Table:
        indices = [
            np.arange(len(table)),
            rng.choice(len(table), len(table) // 10),
            np.full(len(table) // 2, 5),
        ]
        return table.take(rng.permutation(np.concatenate(indices)))

    log_numeric_cols = [*NUMERIC_COLUMNS, "probability"]
    metric_cols = ["duration_s", "val_f1_score"]
    tables_to_duplicate = {
        "bronze_customers": make_dirty(
            "bronze_customers", None, RAW_COLUMNS, NUMERIC_COLUMNS
        ),
        "customer_updates": make_dirty(
            "customer_updates", "update_id", RAW_COLUMNS, NUMERIC_COLUMNS, "updated_at"
        ),
        "prediction_log": make_dirty(
            "prediction_log",
            "prediction_id",
            ["customerid", "churn", "predictions", *log_numeric_cols],
            log_numeric_cols,
            "scored_at",
        ),
        "registry_events": make_dirty(
            "registry_events", "event_id", ["event_message"], []
        ),
    }
    tables = {
        name: add_duplicates(table) for name, table in tables_to_duplicate.items()
    }
    tables["trial_runs"] = make_dirty(
        "trial_runs", "run_id", ["model_family", "params", *metric_cols], metric_cols
    )
    for name, table in (
        tables | {name: load(data_dir, name) for name in UNCHANGED_TABLES}
    ).items():
        # Parquet min/max statistics exclude NaN, which can make DuckDB return incorrect results.
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)
