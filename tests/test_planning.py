"""Jobs behind the daily report, against the report's own outputs and plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG
from spendlens.operators.costs import daily_costs
from spendlens.operators.planning import BASELINES, find_lump_services
from spendlens.operators.windows import backfill_summaries
from spendlens.operators.insights import insight_feed
from spendlens.plans import jobs
from spendlens.plans.report import ReportRun
from spendlens.sources.tables import read_table

DAY = "2026-04-01"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_parts_of_insights_add_up(spark, request, tables):
    folder = request.getfixturevalue(tables)
    feed = {(row.account_id, row.service, row.rule): row for row in jobs.insight_feed(spark, folder, DAY).collect()}
    parts = defaultdict(list)
    for row in jobs.explain_insights(spark, folder, DAY).collect():
        parts[row.account_id, row.service, row.rule].append(row)
    assert parts.keys() == feed.keys() and feed
    for key, rows in parts.items():
        rows.sort(key=lambda row: row.driver_rank)
        assert [row.driver_rank for row in rows] == list(range(1, len(rows) + 1))
        assert len({(row.usage_type, row.record_type) for row in rows}) == len(rows)
        assert sum(row.value for row in rows) == feed[key].value
        if feed[key].baseline is not None:
            assert sum(row.baseline for row in rows) == pytest.approx(feed[key].baseline)
        moves = [float(row.value) - row.baseline for row in rows]
        assert moves == pytest.approx(sorted(moves, reverse=sum(moves) > 0), abs=1e-6)
    assert {key[2] for key in feed} <= set(BASELINES)


def test_lump_services(spark, sf0001):
    costs = daily_costs(read_table(spark, sf0001, "line_items")).collect()
    days = Counter((row.service, row.account_id, row.date.month) for row in costs if row.cost and dt.date(2026, 1, 1) <= row.date <= dt.date(2026, 3, 31))
    expected = defaultdict(lambda: [0, 0])
    for (service, _, _), count in days.items():
        expected[service][0] += 1
        expected[service][1] += count == 1
    config = replace(DEFAULT_CONFIG, lump_services=())
    kept = backfill_summaries(daily_costs(read_table(spark, sf0001, "line_items")), jobs.active_accounts(spark, sf0001), dt.date(2026, 1, 1), dt.date(2026, 3, 31), config)
    insights = Counter(row.service for row in insight_feed(kept, config).collect())
    rows = jobs.find_lump_services(spark, sf0001, "2026-01", "2026-03").collect()
    assert {row.service: [row.account_months, row.lump_months] for row in rows} == expected
    assert {row.service: row.insights for row in rows if row.insights} == {x: count for x, count in insights.items() if x in expected}
    assert {row.service for row in rows if row.listed} == set(DEFAULT_CONFIG.lump_services) & expected.keys()
    assert all(row.lump_share == row.lump_months / row.account_months for row in rows)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_lump_services_read_each_charge_once(spark, request, tables, monkeypatch):
    folder, read, seen = request.getfixturevalue(tables), jobs.read_table, spark.sparkContext.accumulator(0)
    costs, months = daily_costs(read(spark, folder, "line_items")), (dt.date(2026, 1, 1), dt.date(2026, 3, 31))
    expected = find_lump_services(costs, jobs.active_accounts(spark, folder), *months).collect()

    @F.udf("boolean", useArrow=False)
    def passed(_):
        seen.add(1)
        return True

    def counted(spark, data_dir, name):
        table = read(spark, data_dir, name)
        return table.where(passed("line_item_id")) if name == "line_items" else table

    monkeypatch.setattr(jobs, "read_table", counted)
    found = jobs.find_lump_services(spark, folder, "2026-01", "2026-03").collect()
    assert sorted(found) == sorted(expected) and found
    assert 0 < seen.value <= read(spark, folder, "line_items").count()


@pytest.mark.parametrize("day", ["2026-03-10", "2026-02-19", "2026-03-25"])
def test_forecasts_are_about_as_good_as_the_30_day_average(spark, sf001, day):
    day = dt.date.fromisoformat(day)
    last = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    costs = defaultdict(dict)
    for row in jobs.exclude_lump_services(spark, sf001).groupBy("account_id", "date").agg(F.sum("cost").alias("cost")).collect():
        costs[row.account_id][row.date] = float(row.cost)
    total = lambda account, first, end: sum(x for date, x in costs[account].items() if first <= date <= end)
    errors, plain = 0, 0
    for row in jobs.forecast_month_end(spark, sf001, day).collect():
        so_far = total(row.account_id, day.replace(day=1), day)
        whole = total(row.account_id, day.replace(day=1), last)
        assert float(row.month_to_date) == pytest.approx(so_far, abs=1e-6)
        errors += abs(row.forecast - whole)
        plain += abs(so_far + (last - day).days * total(row.account_id, day - dt.timedelta(days=29), day) / 30 - whole)
    assert 0 < errors <= 1.2 * plain


def test_forecast_on_the_last_day_is_the_cost_so_far(spark, sf0001):
    rows = jobs.forecast_month_end(spark, sf0001, "2026-03-31").collect()
    assert len(rows) == jobs.active_accounts(spark, sf0001).count()
    assert all(row.forecast == float(row.month_to_date) for row in rows)


def test_report_lags_equal_reports_over_what_was_loaded(spark, sf0001):
    first, days = dt.date(2026, 3, 31), 2
    items, active = read_table(spark, sf0001, "line_items"), jobs.active_accounts(spark, sf0001)

    def report(day, lag):
        run = dt.datetime.combine(day + dt.timedelta(days=lag), dt.time(3, 30), tzinfo=dt.timezone.utc) if lag else None
        costs = daily_costs(items.where(F.col("loaded_at") <= F.lit(run)) if run else items)
        cost = costs.where(F.col("date") == F.lit(day)).agg(F.sum("cost")).first()[0] or 0
        return cost, {(day, row.account_id, row.service, row.rule) for row in ReportRun(costs, active, day).insight_feed.collect()}

    def reports(lag):
        found = [report(first + dt.timedelta(days=x), lag) for x in range(days)]
        return sum(cost for cost, _ in found), set().union(*(hits for _, hits in found))

    final_cost, final = reports(None)
    rows = jobs.tune_report_lag(spark, sf0001, first, first + dt.timedelta(days=days - 1), (1, 2, 5)).collect()
    assert sorted(row.lag_days for row in rows) == [1, 2, 5]
    for row in rows:
        cost, hits = reports(row.lag_days)
        assert (row.seen_cost, row.final_cost) == (cost, final_cost)
        assert (row.insights, row.false_insights, row.missed_insights) == (len(hits), len(hits - final), len(final - hits))


def test_report_lags_read_the_charges_for_costs_and_insights_only(spark, sf0001):
    found = jobs.tune_report_lag(spark, sf0001, "2026-03-31", DAY)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [line_item_id#" in line for line in plan.splitlines()) == 2
