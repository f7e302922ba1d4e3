"""The daily job: load the rosters that have landed since the last run, then publish the report.

Everything lies below one folder, the same on each day:

* ``user_guild``: the standing roster table, by date and batch;
* ``loaded_files``: which files each batch loaded. A batch counts once it is
  listed here, so rows of an interrupted run are neither read nor loaded twice;
* ``runs/<batch>``: rejected files with their reason, removed rows and counts;
* ``report``: the latest overlap report as text, labelled with its run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..functions.columns import PARTITION_DATE
from ..operators import report
from ..session import is_written
from ..session import stored as write_and_read
from ..tables import USER_GUILD
from . import export, roster_files, sinks

START = "start"
_STORED = StructType([*USER_GUILD.fields, StructField(PARTITION_DATE, DateType()), StructField("batch", StringType())])


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_path, batch) of all loaded files; none before the first run."""
    schema = "file_path string, batch string"
    path = f"{root}/loaded_files"
    return spark.read.schema(schema).parquet(path) if is_written(spark, path) else spark.createDataFrame([], schema)


def standing_rosters(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all batches that were loaded to the end, with their partition date."""
    done = loaded_files(spark, root).select("batch").distinct().union(spark.createDataFrame([(START,)], "batch string"))
    return spark.read.schema(_STORED).parquet(f"{root}/user_guild").join(done, "batch", "left_semi").drop("batch")


def load_new_files(roster_lines: DataFrame, run_ts: _dt.datetime, root: str) -> str | None:
    """Append the rosters of files not loaded before; return the batch, or None if no file was accepted."""
    spark = roster_lines.sparkSession
    known = loaded_files(spark, root)
    batch = f"load-{known.agg(F.countDistinct('batch')).first()[0] + 1:08d}"
    new = roster_lines.join(known.select("file_path"), "file_path", "left_anti")
    accepted = roster_files.roster_file_gate(new).filter("accepted").select("file_path").cache()
    try:
        roster_files.load_rosters(new, run_ts, f"{root}/runs/{batch}", f"{root}/user_guild", batch)
        if accepted.isEmpty():
            return None
        accepted.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{root}/loaded_files")
    finally:
        accepted.unpersist()
    return batch


def daily_roster_run(roster_lines: DataFrame, user_guild: DataFrame, voice_users: DataFrame, server_full_info: DataFrame,
                     root: str, home_id: int, excluded_id: int, run_ts: _dt.datetime) -> DataFrame:
    """Load new roster files and return the published overlap report over all rosters.

    ``user_guild`` starts the standing table on the first run and isn't read
    again. A later run with the same files loads nothing and returns the same
    report. The export of the run before is replaced in full.
    """
    spark = roster_lines.sparkSession
    sinks.start_table(user_guild.select(USER_GUILD.names), f"{root}/user_guild", START)
    load_new_files(roster_lines, run_ts, root)
    rows = write_and_read(report.overlap_report(
        standing_rosters(spark, root), voice_users, server_full_info, home_id, excluded_id, run_ts.date()), "daily-report")
    export.write_export(rows, report.report_order(), f"{root}/report", run_ts.isoformat())
    return rows.orderBy(*report.report_order())
