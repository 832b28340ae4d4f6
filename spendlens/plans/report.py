"""One report day's plan: from daily costs and the account list to every report output.

``ReportRun`` wires the operators together lazily. Each output is a
DataFrame over the same daily-cost input; nothing runs until an output is
written or collected. A full run that writes many outputs stores the small
daily-cost window first (``stored``), so that each output re-reads a few columns
instead of raw line items.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import DEFAULT_CONFIG, ReportConfig
from spendlens.operators import history as hist
from spendlens.operators import insights as ins
from spendlens.operators import outputs as out
from spendlens.operators import summary as summ
from spendlens.operators import trends
from spendlens.operators.costs import daily_costs, in_days, lookback_window
from spendlens.operators.windows import backfill_summaries
from spendlens.session import checkpointed
from spendlens.sources.pages import active_accounts
from spendlens.sources.store import staged


class ReportRun:
    """All outputs of report day ``report_date`` (or of every day up to ``last_date``) over one daily-cost table.

    ``costs`` is the daily fact table of all accounts (lump services included)
    covering at least the lookback ending on each report day; ``active`` lists
    the active accounts (``account_id, account_name``). Every output carries
    ``report_date``; a range of days is computed in one plan per output, not
    one plan per day.
    """

    def __init__(
        self,
        costs: DataFrame,
        active: DataFrame,
        report_date: dt.date,
        now: dt.datetime | None = None,
        config: ReportConfig = DEFAULT_CONFIG,
        last_date: dt.date | None = None,
        summary: DataFrame | None = None,
    ):
        self.costs = costs
        self.active = active
        self.report_date = report_date
        self.last_date = last_date or report_date
        self.now = now  # None: each day's history is written at its scheduled run
        self.config = config
        self._summary = summary

    @property
    def single_day(self) -> bool:
        return self.last_date == self.report_date

    def days(self) -> list[dt.date]:
        """The report days of the run, in order."""
        count = (self.last_date - self.report_date).days + 1
        return [self.report_date + dt.timedelta(days=i) for i in range(count)]

    @classmethod
    def from_line_items(
        cls,
        items: DataFrame,
        account_pages: DataFrame,
        report_date: dt.date,
        now: dt.datetime | None = None,
        config: ReportConfig = DEFAULT_CONFIG,
        deduplicated: bool = False,
    ) -> "ReportRun":
        """Report of T from raw line items, reading only the lookback window."""
        window = lookback_window(items, report_date, config.lookback_days)
        costs = daily_costs(window, config, deduplicated=deduplicated)
        return cls(costs, active_accounts(account_pages), report_date, now, config)

    @contextmanager
    def stored(self) -> Iterator["ReportRun"]:
        """The same run over stored copies of the daily costs and account list, deleted when the block ends."""
        first = self.report_date - dt.timedelta(days=self.config.lookback_days - 1)
        with staged(in_days(self.costs, first, self.last_date), "daily-costs") as costs:
            with staged(self.active, "active-accounts") as active:
                yield ReportRun(costs, active, self.report_date, self.now, self.config, self.last_date)

    def computed_once(self) -> "ReportRun":
        """The same run over checkpointed daily costs, for an output that uses them more than once."""
        return ReportRun(checkpointed(self.costs), self.active, self.report_date, self.now, self.config, self.last_date)

    @property
    def spark(self) -> SparkSession:
        return self.costs.sparkSession

    @cached_property
    def report_costs(self) -> DataFrame:
        return summ.report_costs(self.costs, self.active, self.config)

    @cached_property
    def service_summary(self) -> DataFrame:
        """All measured services of one report day, idle ones included (single-day runs)."""
        if not self.single_day:
            raise ValueError("the unfiltered service summary is defined for one report day")
        return summ.service_summary(self.report_costs, self.report_date)

    def with_summary(self, summary: DataFrame) -> "ReportRun":
        """The same run with its kept service summary taken from ``summary``, e.g. the stored table.

        The outputs derived from the summary then read the report days' rows
        instead of re-aggregating the whole lookback window each.
        """
        return ReportRun(self.costs, self.active, self.report_date, self.now, self.config, self.last_date, summary)

    @cached_property
    def kept(self) -> DataFrame:
        if self._summary is not None:
            return self._summary
        if self.single_day:
            return summ.drop_idle_services(self.service_summary)
        return backfill_summaries(self.costs, self.active, self.report_date, self.last_date, self.config)

    @cached_property
    def account_summary(self) -> DataFrame:
        return summ.account_summary(self.kept, self.active, self.report_date, self.last_date)

    @cached_property
    def org_totals(self) -> DataFrame:
        return summ.org_totals(self.account_summary, self.report_date, self.last_date)

    @cached_property
    def org_headline(self) -> DataFrame:
        return summ.org_headline(self.org_totals)

    @cached_property
    def account_rollup(self) -> DataFrame:
        return summ.account_rollup(self.account_summary, self.report_date, self.last_date)

    @cached_property
    def ranked_accounts(self) -> DataFrame:
        return summ.rank_accounts(checkpointed(self.account_summary))

    @cached_property
    def insight_feed(self) -> DataFrame:
        return ins.insight_feed(self.kept, self.config)

    @cached_property
    def org_daily_trend(self) -> DataFrame:
        return trends.org_daily_trend(self.costs, self.report_date, self.config, self.last_date)

    @cached_property
    def account_daily_trend(self) -> DataFrame:
        return trends.account_daily_trend(self.report_costs, self.report_date, self.config, self.last_date)

    @cached_property
    def account_digest(self) -> DataFrame:
        return out.account_digest(self.kept, self.account_summary, self.config)

    @cached_property
    def account_documents(self) -> DataFrame:
        return out.account_documents(self.account_summary, self.kept, self.account_daily_trend, self.config)

    @cached_property
    def history_rows(self) -> DataFrame:
        return hist.history_rows(self.costs, self.report_date, self.now, self.config, self.last_date)

    def report_tables(self) -> dict[str, DataFrame]:
        """The datasets stored for one report day, by table name."""
        return {
            "drop_idle_services": self.kept,
            "account_rollup": self.account_rollup,
            "insight_feed": self.insight_feed,
            "org_daily_trend": self.org_daily_trend,
            "account_daily_trend": self.account_daily_trend,
            "account_digest": self.account_digest,
            "account_documents": self.account_documents,
        }
