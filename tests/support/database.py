"""Helper for running DuckDB SQL against a directory of Parquet tables."""

from pathlib import Path

import duckdb


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()
