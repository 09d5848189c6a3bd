"""Readers for the Parquet tables the jobs work on.

Each table lives in one folder as ``<tables_dir>/<name>.parquet``. The
readers only declare scans; Catalyst prunes columns and pushes filters into
them when a query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mise.schema import ACTION_COLUMNS, STOP_WORD_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed action log (video_id, start_time, end_time, action, ingredient)."""
    return read_table(spark, tables_dir, "recipe_actions").select(*ACTION_COLUMNS)


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list: words such as measures and vessels that are not ingredients."""
    return read_table(spark, tables_dir, "stop_words").select("ingredient")


def read_stop_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """A stop list kept as a headerless CSV file: its first field is the word."""
    return spark.read.schema(STOP_WORD_SCHEMA).option("header", "false").csv(path)


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines with their source file and line number."""
    return read_table(spark, tables_dir, "csv_lines").select("file_name", "line_no", "line")


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered export file: name, export time, arrival time."""
    return read_table(spark, tables_dir, "csv_files").select(
        "file_name", "exported_at", "arrived_at"
    )


def read_all_exports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The delivery log and the raw lines of first exports and re-exports together."""
    files = read_table(spark, tables_dir, "reexport_files").select("file_name", "exported_at", "arrived_at")
    lines = read_table(spark, tables_dir, "reexport_lines").select("file_name", "line_no", "line")
    return (
        read_export_files(spark, tables_dir).unionByName(files),
        read_export_lines(spark, tables_dir).unionByName(lines),
    )


def read_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged ingredient searches as users typed them."""
    return read_table(spark, tables_dir, "search_requests").select(
        "request_id", "requested_at", "terms_text"
    )
