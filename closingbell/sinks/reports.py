"""Monthly reports as headerless CSV folders, one per exchange, month and report.

Records are ``xchange,month,symbol`` followed by the report's own fields:
the change (change reports), the total volume (volume reports) or the trade
date, open, close and gain (day report). Decimals print plainly with two
places, dates as ``yyyy-MM-dd``, NULL as an empty field; nothing is quoted.

All reports are written by one job: rows are clustered by folder and sorted
by rank inside each task, so every folder gets one file in rank order. A rerun
replaces the folders it has rows for (dynamic partition overwrite) and empties
those of the exchange months it was run for but has no rows for any more.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.functions.text import csv_field
from closingbell.session import has_partitions

REPORT_FIELDS = {
    "high_change_month": ["change_pct"],
    "low_change_month": ["change_pct"],
    "high_volume": ["total_volume"],
    "low_volume": ["total_volume"],
    "high_change_day": ["trade_date", "open", "close", "prcchgpct"],
}


def report_records(reports: DataFrame) -> DataFrame:
    """(report, xchange, month, rank, line) for rows of the combined report table."""
    def line_for(fields: list[str]):
        return F.concat_ws(",", *[csv_field(F.col(c)) for c in ["xchange", "month", "symbol", *fields]])

    line = None
    for name, fields in REPORT_FIELDS.items():
        branch = line_for(fields)
        line = (F.when(F.col("report") == name, branch) if line is None
                else line.when(F.col("report") == name, branch))
    return reports.select("report", "xchange", "month", "rank", line.alias("line"))


def write_report_folders(reports: DataFrame, root: str, months: Iterable[tuple[str, str]] = ()) -> None:
    """Write every report as ``root/xchange=X/month=M/report=R`` text in rank order.

    ``months`` names the (exchange, month) pairs that the run covers: reports of
    theirs that are stored but have no rows now end up empty.
    """
    records = report_records(reports)
    (records.repartition("xchange", "month", "report")
     .sortWithinPartitions("xchange", "month", "report", "rank")
     .select("line", "xchange", "month", "report")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("xchange", "month", "report").text(root))
    if not (months := set(months)):
        return
    spark = reports.sparkSession
    folder = ["xchange", "month", "report"]
    # At most five folders for each pair.
    covered = spark.createDataFrame(list(months), "xchange string, month string")
    stored = read_report_folders(spark, root).select(*folder).distinct().join(covered, ["xchange", "month"])
    for old in stored.join(records.select(*folder).distinct(), folder, "left_anti").collect():
        (records.where("false").select("line").coalesce(1).write.mode("overwrite")
         .text(f"{root}/xchange={old.xchange}/month={old.month}/report={old.report}"))


def read_report_folders(spark: SparkSession, root: str) -> DataFrame:
    """Written records with their folder's names and their 1-based position in the folder.

    Each folder holds one small file that one task reads in order, so the
    position follows from a per-task increasing id.
    """
    if not has_partitions(spark, root):  # nothing but runs without rows so far
        return spark.createDataFrame([], "report string, xchange string, month string, rank int, line string")
    text = (spark.read.schema("value string, xchange string, month string, report string")
            .text(root))
    w = Window.partitionBy("xchange", "month", "report").orderBy("_pos")
    return (text.withColumn("_pos", F.monotonically_increasing_id())
            .select("report", "xchange", "month", F.row_number().over(w).alias("rank"),
                    F.col("value").alias("line")))
