"""The daily run with its writes: report datasets, history upsert and run log.

A warehouse folder holds everything a run writes::

    <warehouse>/reports/<table>/report_date=YYYY-MM-DD/   one folder per report day
    <warehouse>/history/date=YYYY-MM-DD/                  the history store
    <warehouse>/run_log/                                  one row per run start

Re-running a day replaces that day's report partitions and upserts the same
history keys again, so a re-run is idempotent. Backfills run the same steps
for every missing day in date order; a restart skips the days the run log
already records as successful.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG, ReportConfig, resolve_now, resolve_report_date
from spendlens.functions.money import exact_sum
from spendlens.operators import history as hist
from spendlens.operators.audit import resume_missing_report_days, stale_report_costs
from spendlens.operators.costs import daily_costs, empty_costs, in_days
from spendlens.operators.insights import insight_count_by_account
from spendlens.operators.summary import report_days, with_account_rank
from spendlens.plans.ingest import clean_table, ingest_new_files, read_clean
from spendlens.plans.report import ReportRun
from spendlens.session import checkpointed, scratch_path
from spendlens.sources.pages import active_accounts
from spendlens.sources.store import HistoryStore, RunLog, days_of, read_dataset, staged, write_day, write_days
from spendlens.sources.tables import read_table, table_path

REPORT_TABLES = (
    "drop_idle_services",
    "account_rollup",
    "insight_feed",
    "org_daily_trend",
    "account_daily_trend",
    "account_digest",
    "account_documents",
)
# The kept service summary, stored first; other outputs are built from its stored rows.
SUMMARY_TABLE = "drop_idle_services"


class Warehouse:
    """Locations of the datasets a run writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.history = HistoryStore(spark, os.path.join(root, "history"))
        self.run_log = RunLog(spark, os.path.join(root, "run_log"))

    def report_root(self, table: str) -> str:
        return os.path.join(self.root, "reports", table)

    def seed_history(self, items: DataFrame) -> None:
        """Create the history store from an export when the warehouse has none yet."""
        if not self.history.exists():
            self.history.seed(items)

    def read_report(self, table: str, schema) -> DataFrame:
        return read_dataset(self.spark, self.report_root(table), schema)


def open_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> Warehouse:
    """The warehouse at ``warehouse_dir`` (a new folder under the shared checkpoint folder when not given).

    A warehouse without a history store gets one seeded from the history
    export in ``data_dir``.
    """
    warehouse = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"))
    warehouse.seed_history(read_table(spark, data_dir, "cost_history"))
    return warehouse


def write_report_tables(run: ReportRun, warehouse: Warehouse) -> DataFrame:
    """Store every report dataset of the run's days; return rows stored per table and day, read back.

    Each dataset is derived from the run's stored daily costs, so a write
    re-reads a small table rather than raw line items. The kept service
    summary is written first; the outputs built on it then read its stored
    rows of the run's days rather than aggregating the lookback window again.
    The report header ``org_headline`` is stored with them but not counted. A range of days is written with one job per dataset.
    """
    in_run = F.col("report_date").between(F.lit(run.report_date), F.lit(run.last_date))

    def write(table: str, df: DataFrame) -> None:
        if run.single_day:
            write_day(df, warehouse.report_root(table), "report_date", run.report_date)
        else:
            write_days(df, warehouse.report_root(table), "report_date", run.days())

    write(SUMMARY_TABLE, run.kept)
    stored_summary = read_dataset(run.spark, warehouse.report_root(SUMMARY_TABLE), run.kept.schema).where(in_run)
    tables = run.with_summary(stored_summary).report_tables()
    for table, df in tables.items():
        if table != SUMMARY_TABLE:
            write(table, df)
    write("org_headline", run.with_summary(stored_summary).org_headline)
    days = report_days(run.spark, run.report_date, run.last_date)
    counts = []
    for table, df in tables.items():
        stored = read_dataset(run.spark, warehouse.report_root(table), df.schema).where(in_run)
        per_day = stored.groupBy("report_date").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(days.join(per_day, "report_date", "left").select(
            F.lit(table).alias("table"), "report_date", F.coalesce("row_count", F.lit(0)).alias("row_count")
        ))
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def upsert_history(warehouse: Warehouse, new: DataFrame) -> None:
    """Merge history slices into the store; an empty slice writes nothing.

    A slice's keys all lie in its day's partition, so only the partitions of
    the slice days are read, merged and rewritten. Slices of different days
    share no key, so merging several days at once equals upserting them one
    after another.
    """
    with staged(new, "history-slice") as items:
        days = days_of(items, "date")
        if days:
            warehouse.history.replace_days(hist.merge_history(warehouse.history.read_days(days), items), days)


def expire_history(warehouse: Warehouse, now: dt.datetime) -> None:
    """Rewrite the partitions that hold expired items, without them."""
    days = days_of(hist.expired_items(warehouse.history.read(), now), "date")
    if days:
        warehouse.history.replace_days(hist.live_history(warehouse.history.read_days(days), now), days)


def _rollup_with_ranks(warehouse: Warehouse, run: ReportRun) -> DataFrame:
    """The stored rollup with account ranks and insight counts; it reads only stored reports."""
    in_run = F.col("report_date").between(F.lit(run.report_date), F.lit(run.last_date))
    rollup = warehouse.read_report("account_rollup", run.account_rollup.schema).where(in_run)
    feed = warehouse.read_report("insight_feed", run.insight_feed.schema).where(in_run)
    measures = ["report_date", "is_total", "account_id", "account_name", "account_rank", "day_cost", "prev_cost", "avg_30d", "avg_90d", "dod_pct"]
    insights = F.coalesce(F.col("insight_count"), F.lit(0)).cast("int").alias("insight_count")
    accounts = with_account_rank(rollup.where(~F.col("is_total")))
    accounts = accounts.join(insight_count_by_account(feed), ["report_date", "account_id"], "left").select(*measures, insights)
    # Only listed accounts have insights, so the day's total is that of its feed.
    per_day = feed.groupBy("report_date").agg(F.count(F.lit(1)).alias("insight_count"))
    total = rollup.where(F.col("is_total")).withColumn("account_rank", F.lit(None).cast("int"))
    return accounts.unionByName(total.join(per_day, "report_date", "left").select(*measures, insights))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def run_report_day(run: ReportRun, warehouse: Warehouse, started: dt.datetime, trigger: str = "manual") -> DataFrame:
    """One run over the run's report days: store their reports, upsert their history slices, log them.

    ``started`` is a time before the run's input was read: later charges may be
    missing from the report. Each day is logged under an id of its own. Returns
    the stored summary table rows with account ranks and insight counts.
    """
    first_id = time.time_ns()

    def log(status: str, error: str | None = None) -> None:
        url = lambda day: f"reports/{day.isoformat()}/" if status == "success" else None
        days = enumerate(run.days(), first_id)
        warehouse.run_log.append([(run_id, day, trigger, status, started, utc_now(), url(day), error) for run_id, day in days])

    try:
        write_report_tables(run, warehouse)
        upsert_history(warehouse, run.history_rows)
    except Exception:
        log("error", traceback.format_exc())
        raise
    log("success")
    return _rollup_with_ranks(warehouse, run)


def daily_cost_report(
    spark: SparkSession,
    data_dir: str,
    report_date: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
    warehouse_dir: str | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
    clean_line_items: str | None = None,
) -> DataFrame:
    """The whole daily run from line items and account listings.

    Without ``warehouse_dir`` a new warehouse is made under the shared
    checkpoint folder and its history seeded from ``data_dir``. With
    ``clean_line_items`` (the day-partitioned table the ingest job writes) the
    run reads only its lookback days from that table and skips the
    de-duplication shuffle; otherwise it reads raw line items from ``data_dir``.
    """
    started = utc_now()
    day = resolve_report_date(report_date, config)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    if clean_line_items:
        items, deduplicated = read_clean(spark, clean_line_items), True
    else:
        items, deduplicated = read_table(spark, data_dir, "line_items"), False
    run = ReportRun.from_line_items(
        items,
        read_table(spark, data_dir, "account_pages"),
        day,
        resolve_now(now, day),
        config,
        deduplicated=deduplicated,
    )
    with run.stored() as stored:
        return run_report_day(stored, warehouse, started)


def daily_cost_report_from_clean_table(
    spark: SparkSession,
    data_dir: str,
    report_date: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
    warehouse_dir: str | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the new line-item files of ``data_dir`` into the warehouse's clean table, then run the day from it.

    The load appends new charges into the day-partitioned clean table (unusable
    rows go to the quarantine), so charges are de-duplicated once per load
    instead of once per report. The report then prunes the clean table to its
    lookback days and aggregates without a de-duplication shuffle.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    ingest_new_files(spark, table_path(data_dir, "line_items"), warehouse.root)
    return daily_cost_report(
        spark, data_dir, report_date, now, warehouse.root, config, clean_line_items=clean_table(warehouse.root)
    )


def daily_cost_report_from_pages(
    spark: SparkSession,
    data_dir: str,
    report_date: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
    warehouse_dir: str | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The whole daily run fed by saved cost, usage and account pages."""
    from spendlens.operators.page_costs import daily_costs_from_pages

    started = utc_now()
    day = resolve_report_date(report_date, config)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    costs = daily_costs_from_pages(read_table(spark, data_dir, "cost_pages"), read_table(spark, data_dir, "usage_pages"))
    first = day - dt.timedelta(days=config.lookback_days - 1)
    # An account can be billed by several organizations on one day.
    window = in_days(costs, first, day).groupBy("date", "account_id", "service").agg(exact_sum("cost").alias("cost"))
    active = active_accounts(read_table(spark, data_dir, "account_pages"))
    with ReportRun(window, active, day, resolve_now(now, day), config).stored() as run:
        return run_report_day(run, warehouse, started)


def write_report_tables_job(
    spark: SparkSession,
    data_dir: str,
    report_date: dt.date | str | None = None,
    output_dir: str | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Store the report datasets of T under ``output_dir`` (a new folder when not given)."""
    day = resolve_report_date(report_date, config)
    warehouse = Warehouse(spark, output_dir or scratch_path(spark, "reports"))
    run = ReportRun.from_line_items(
        read_table(spark, data_dir, "line_items"), read_table(spark, data_dir, "account_pages"), day, None, config
    )
    with run.stored() as stored:
        return write_report_tables(stored, warehouse)


def upsert_history_job(
    spark: SparkSession,
    data_dir: str,
    report_date: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
    warehouse_dir: str | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert the history slice of T into the store; return the whole store after the write."""
    day = resolve_report_date(report_date, config)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    items = read_table(spark, data_dir, "line_items")
    window = in_days(items, day, day, "usage_date")
    slice_rows = hist.history_rows(daily_costs(window, config), day, resolve_now(now, day), config)
    upsert_history(warehouse, slice_rows)
    return warehouse.history.read()


def expire_history_job(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime | str | None = None,
    report_date: dt.date | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Remove expired items from the store and return the store as written back."""
    clock = resolve_now(now, resolve_report_date(report_date) if report_date is not None else None)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    expire_history(warehouse, clock)
    return warehouse.history.read()


def contiguous_chunks(days: list[dt.date], size: int) -> list[tuple[dt.date, dt.date]]:
    """Ordered days grouped into runs of consecutive days, each at most ``size`` days long."""
    chunks: list[tuple[dt.date, dt.date]] = []
    for day in sorted(days):
        if chunks:
            start, end = chunks[-1]
            if day == end + dt.timedelta(days=1) and (day - start).days < size:
                chunks[-1] = (start, day)
                continue
        chunks.append((day, day))
    return chunks


def backfill_reports(
    spark: SparkSession,
    data_dir: str,
    first: dt.date | str,
    last: dt.date | str,
    now: dt.datetime | str | None = None,
    warehouse_dir: str | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
    chunk_days: int = 7,
    days: DataFrame | None = None,
) -> DataFrame:
    """Run the daily report for every day ``first..last`` that lacks a successful run.

    ``days`` names other days of the range by their ``report_date``, such as
    those that ``resume_missing_report_days`` lists; by default the warehouse's
    own log decides. They are processed in date order, in chunks of up to
    ``chunk_days`` consecutive days. A chunk computes every report output for
    all its days in one plan per output, writes them with one job per dataset,
    merges its history slices and logs its days. If a chunk fails, its days run
    one by one, so that only the day at fault and those after it stay open; a
    restart resumes there. Without ``now``, each day's history is written as at
    its scheduled run. Returns the stored insight feed of all days in the range.
    """
    started = utc_now()
    first_day, last_day = resolve_report_date(first), resolve_report_date(last)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    if days is None:
        days = resume_missing_report_days(warehouse.run_log.read(), first_day, last_day)
    wanted = days_of(days.where(F.col("report_date").between(F.lit(first_day), F.lit(last_day))), "report_date")
    active = active_accounts(read_table(spark, data_dir, "account_pages"))
    if wanted:
        items = in_days(
            read_table(spark, data_dir, "line_items"), wanted[0] - dt.timedelta(days=config.lookback_days - 1), wanted[-1], "usage_date"
        )
        clock = resolve_now(now) if now is not None else None
        # Sorted by day, the stored costs let each output of a chunk skip most of the other days.
        costs = daily_costs(items, config).sortWithinPartitions("date")
        with ReportRun(costs, active, wanted[0], clock, config, wanted[-1]).stored() as whole:
            for chunk_first, chunk_last in contiguous_chunks(wanted, chunk_days):
                run = ReportRun(whole.costs, whole.active, chunk_first, clock, config, chunk_last)
                try:
                    run_report_day(run, warehouse, started, "backfill")
                except Exception:
                    if run.single_day:
                        raise
                    for day in run.days():
                        run_report_day(ReportRun(whole.costs, whole.active, day, clock, config), warehouse, started, "backfill")
    schema = ReportRun(empty_costs(spark), active, first_day).insight_feed.schema
    return warehouse.read_report("insight_feed", schema).where(F.col("report_date").between(F.lit(first_day), F.lit(last_day)))


def correct_stale_reports(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime | str | None = None,
    warehouse_dir: str | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the report days again whose costs changed through charges loaded after their report; return the changes.

    Runs count from the log in ``data_dir`` and from the warehouse's own, so a
    second call without new charges finds nothing.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    log = read_table(spark, data_dir, "run_log").unionByName(warehouse.run_log.read())
    changes = checkpointed(stale_report_costs(read_table(spark, data_dir, "line_items"), log, config))
    days = days_of(changes, "report_date")
    if days:
        backfill_reports(spark, data_dir, days[0], days[-1], now, warehouse.root, config, chunk_days=31, days=changes)
    return changes
