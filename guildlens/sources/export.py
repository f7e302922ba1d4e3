"""Text export of an ordered report, replacing the previous export.

The export is a CSV folder with a header row. Every value is written as
text: ids as full decimal digits, dates as YYYY-MM-DD, NULL as an empty
unquoted field. Fields holding the separator, quotes or newlines are
quoted (quotes doubled), and edge spaces are kept, so reading the folder
back with :func:`read_export` gives exactly the exported rows.

Row numbers follow the order of the files without collecting the rows: they
are checkpointed with their partition and in-partition position, and
per-partition counts give each partition's offset.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


_READ_NULL = "\u0000null\u0000"


def number_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``row_no``, the 1-based position of each row in ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint())
    first = F.col("_part").cast("long") * F.lit(1 << 33)
    local = ranked.withColumn("_pos", F.col("_id") - first)
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("row_no", (F.coalesce("_off", F.lit(0)) + F.col("_pos") + 1).cast("int"))
            .drop("_part", "_id", "_pos", "_off"))


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text (dates as YYYY-MM-DD, ids as digits)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_export(df: DataFrame, order: list[Column], path: str,
                 run_ts: _dt.datetime | str) -> None:
    """Replace the export at ``path`` with ``df`` in ``order``, labelled with run_ts.

    The files hold the rows in order, by file name and then line.
    """
    spark = df.sparkSession
    (as_text(df.orderBy(*order)).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path}/rows"))
    label = spark.range(1).select(F.lit(str(run_ts)).alias("run_ts"))
    label.write.mode("overwrite").json(f"{path}/label")


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text columns, with the place of each row as an integer ``row_no``."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the parser hands back nullValue for the first, so make it a token that
    # no text field can equal.
    opts = dict(CSV_OPTIONS, multiLine="true", emptyValue="", nullValue=_READ_NULL)
    rows = spark.read.options(**opts).schema(schema).csv(f"{path}/rows").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_line"))
    return number_rows(rows, [F.col("_file"), F.col("_line")]).select("row_no", *columns)


def export_label(spark: SparkSession, path: str) -> str:
    return spark.read.json(f"{path}/label").first()["run_ts"]
