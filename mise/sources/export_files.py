"""Export files: headerless five-field CSV, as the source system delivers them.

Two entry points type the same text the same way:

* :func:`parse_action_lines` types lines that are already rows of a table
  (``file_name``, ``line_no``, ``line``), keeping their source.
* :func:`read_export_csv` reads a folder of export files. The fields are
  fixed, so a short or malformed first line never decides the column count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.parsing import export_fields, typed_action_columns


def parse_action_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Types every non-empty export line into an action row with its source.

    A header line is an ordinary row (its times are unreadable, so NULL).
    With ``keep_text`` the raw ``line`` stays beside the typed columns.
    """
    source = ["file_name", "line_no"] + (["line"] if keep_text else [])
    fields = export_fields(F.col("line")).alias("f")
    return (
        lines.where(F.col("line") != "")
        .select(*source, fields)
        .select(*source, *typed_action_columns(F.col("f")))
    )


def read_export_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every non-empty line of every export file under ``export_dir``, typed.

    Lines are read as text, since Spark's CSV source drops lines of spaces.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(export_dir)
    fields = export_fields(F.col("value")).alias("f")
    return lines.where(F.col("value") != "").select(fields).select(*typed_action_columns(F.col("f")))
