"""Register published releases in the Spark catalog, exposing their data as tables and their rules as SQL functions.

Each release has its own database, built only from its manifest, so later sessions can register it without
recomputation. Switching releases sets the current database. The switch is atomic, so a query never mixes tables or
functions from two runs, and a run that published nothing cannot be selected.
"""

import hashlib
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from proofmill.errors import DataQualityError
from proofmill.functions.sql import quoted
from proofmill.sources.files import build_cast_expressions
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.releases import MANIFEST, Release, require_release
from proofmill.sources.split_csv import READ_OPTIONS
from proofmill.sources.tables import Table


def _build_table_ddl(
    release: Release, stored_name: str, qualified_name: str
) -> list[str]:
    """Build DDL for an external table, so dropping it keeps the files. CSV also needs a view to cast its strings."""
    metadata = release.manifest["tables"][stored_name]
    table = Table(stored_name, metadata["columns"])
    file_format = metadata["formats"][0]
    location = (
        f"LOCATION {quoted(SharedPath(release.spark, release.path(stored_name)).uri)}"
    )
    if file_format != "csv":
        return [
            f"TABLE IF NOT EXISTS {qualified_name} ({table.schema}) USING {'json' if file_format == 'jsonl' else file_format} {location}"
        ]
    raw_table = Table(stored_name, dict.fromkeys(table.columns, "string"))
    options = ", ".join(
        f"{option} {quoted(str(value).lower())}"
        for option, value in READ_OPTIONS.items()
    )
    return [
        f"TABLE IF NOT EXISTS {qualified_name}_text ({raw_table.schema}) USING csv OPTIONS ({options}) {location}",
        f"VIEW IF NOT EXISTS {qualified_name} AS SELECT {', '.join(build_cast_expressions(table, raw_table.columns))} FROM {qualified_name}_text",
    ]


def register_release(release: Release) -> str:
    """Register a published release in the session catalog and return its database name.

    Qualify tables with that name to join across releases. No table data is read or copied.
    """
    if not (release.folder / MANIFEST).exists():
        raise DataQualityError(f"{release.folder} was never published")
    digest = hashlib.sha256(release.folder.uri.encode()).hexdigest()
    database = f"spark_catalog.{release.manifest['job']}_{digest[:16]}"
    sql_metadata = release.manifest.get("sql", {})
    statements = [
        f"DATABASE IF NOT EXISTS {database} COMMENT {quoted(release.folder.uri)}"
    ]
    for stored_name in release.manifest["tables"]:
        name = sql_metadata.get("names", {}).get(stored_name, stored_name)
        statements += _build_table_ddl(release, stored_name, f"{database}.{name}")
    for name, definition in sql_metadata.get("functions", {}).items():
        statements.append(f"FUNCTION IF NOT EXISTS {database}.{name} {definition}")
    for statement in statements:
        release.spark.sql(f"CREATE {statement}")
    return database


def use_current_release(spark: SparkSession, output_path: str) -> Release:
    """Resolve the session's unqualified SQL names against the current release at `output_path` until called again."""
    release = require_release(spark, output_path)
    spark.sql(f"USE {register_release(release)}")
    return release


def query(
    release: Release, sql_text: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query against a release, binding named parameters from `args`.

    Names are resolved in an isolated session, so the caller's views cannot shadow them and the caller's current database
    is unchanged. The SQL is wrapped as a subquery, so statements that would modify the release fail to parse.
    """
    spark = release.spark
    isolated_session = release.spark.newSession()
    view_name = f"answer_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    isolated_session.sql(f"USE {register_release(release)}")
    isolated_session.sql(
        f"({sql_text.rstrip().rstrip(';')}\n)", args=dict(args or {})
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
