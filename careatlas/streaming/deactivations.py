"""Streaming jobs for deactivation notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.concurrency import run_together
from careatlas.operators.joins import grid_join
from careatlas.operators.rows import sum_columns, union_all, within_bounds_of
from careatlas.sources.dataset import GEOGRAPHY_TABLES, DataFolder
from careatlas.storage.keyed_table import get_or_create_baseline
from careatlas.storage.paths import join_path
from careatlas.storage.scratch import output_folder
from careatlas.storage.table import Table
from careatlas.streaming.runner import read_table_stream, for_each_batch


def stream_county_deactivations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain active and deactivated provider counts per county. Only an npi's first notice affects the counts."""
    data = DataFolder(spark, data_dir)
    job_dir = output_folder(spark, out_dir, "county_deactivations")
    notified_table, counts_table = (
        Table(spark, join_path(job_dir, name)) for name in ("notified", "counts")
    )
    provider_counties = (
        data.geography().locate(data.read("providers")).select("npi", "county_fips")
    )
    providers = get_or_create_baseline(
        provider_counties,
        f"{job_dir}_origins",
        data.edition("providers", *GEOGRAPHY_TABLES),
    )

    def update_county_counts(notices: DataFrame, load_name: str) -> None:
        newly_deactivated = notified_table.write_unseen(
            notices.select("npi"), ["npi"], load_name
        )
        deltas = [
            newly_deactivated.selectExpr("npi", "-1 AS active", "1 AS deactivated"),
            notices.groupBy("npi").agg(F.max("received_at").alias("last_notice_at")),
        ]
        previous_loads = counts_table.others(load_name)
        previous_counts = (
            counts_table.read(previous_loads[-1:])
            if previous_loads
            else providers.selectExpr("county_fips", "1 AS active")
        )
        by_county = union_all(
            [previous_counts, union_all(deltas).join(providers, "npi")]
        ).groupBy("county_fips")
        last_notice_at = F.max("last_notice_at").alias("last_notice_at")
        counts_table.write(
            by_county.agg(*sum_columns("active", "deactivated"), last_notice_at),
            load_name,
        )

    for_each_batch(
        read_table_stream(data, "deactivations").select("npi", "received_at"),
        job_dir,
        update_county_counts,
    )
    return counts_table.read_latest()


def join_updates_to_recent_notices(
    updates: DataFrame, notices: DataFrame, days: int
) -> DataFrame:
    """Join each update to the notices for its npi received at most ``days`` * 24 hours before it.

    Rows are binned by arrival ``day`` into periods of that length. An update can only match notices in the same
    or the previous period, so the range condition becomes part of the join key.
    """
    period_expr = f"unix_date(day) div {days}"
    candidate_pairs = grid_join(
        updates.selectExpr("*", f"{period_expr} AS period"),
        notices.selectExpr(
            "npi",
            "notice_at",
            f"explode(array({period_expr}, {period_expr} + 1)) AS period",
        ),
        ["npi", "period"],
    )
    matches = candidate_pairs.filter(
        f"update_at BETWEEN notice_at AND notice_at + INTERVAL {days} DAYS"
    )
    return matches.select("update_id", "notice_at", "npi", "update_at", "file_date")


def stream_updates_after_deactivation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Write an alert for each update that arrives within ``days`` days after its provider's deactivation notice.

    A match is emitted by the batch containing the later of its two rows, so either stream may run ahead.
    """
    data = DataFolder(spark, data_dir)
    job_dir = output_folder(spark, out_dir, "deactivation_alerts")
    updates_table, notices_table, alerts_table = (
        Table(spark, join_path(job_dir, name))
        for name in ("updates", "notices", "alerts")
    )

    def write_alerts(batch_df: DataFrame, load_name: str) -> None:
        batch_updates = batch_df.filter("notice_at IS NULL").drop("notice_at")
        batch_notices = batch_df.filter("notice_at IS NOT NULL").select(
            "npi", "notice_at", "day"
        )
        new_updates, new_notices = run_together(
            spark,
            lambda: updates_table.write_unseen(batch_updates, ["update_id"], load_name),
            lambda: notices_table.write_unseen(
                batch_notices, batch_notices.columns, load_name
            ),
        )
        in_date_range = within_bounds_of("day", new_updates, f"day - {days}", "day")
        new_alerts = join_updates_to_recent_notices(
            new_updates, notices_table.read().filter(in_date_range), days
        )
        if previous_loads := updates_table.others(load_name):
            in_date_range = within_bounds_of("day", new_notices, "day", f"day + {days}")
            new_alerts = new_alerts.unionByName(
                join_updates_to_recent_notices(
                    updates_table.read(previous_loads).filter(in_date_range),
                    new_notices,
                    days,
                )
            )
        alerts_table.write(new_alerts, load_name)

    common_columns = ("npi", "date(received_at) AS day")
    streams = [
        read_table_stream(data, "provider_updates").selectExpr(
            *common_columns, "update_id", "file_date", "received_at AS update_at"
        ),
        read_table_stream(data, "deactivations").selectExpr(
            *common_columns, "received_at AS notice_at"
        ),
    ]
    for_each_batch(union_all(streams), job_dir, write_alerts)
    return alerts_table.read()
