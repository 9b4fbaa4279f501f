"""Load the raw lab tables (one Parquet dataset per table) from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("runs", "sweep_settings", "spectrum_files", "matrices", "matrix_lines", "instrument_files")

# Columns of the tables that are also read as streams, whose files may still be missing or empty.
STREAMED = {
    "spectrum_files": "file_id bigint, run_id bigint, folder string, file_name string, content string, "
                      "uploaded_at timestamp",
    "sweep_settings": "setting_id bigint, run_id bigint, entered_at timestamp, sweep string, t_eq double, e_begin double, "
                      "e_vertex1 double, e_vertex2 double, e_end double, scan_rate double, n_scans bigint",
    "instrument_files": "file_id bigint, run_id bigint, path string, content binary, modified_at timestamp",
    "matrix_lines": "matrix_id bigint, run_id bigint, line_no int, line string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
