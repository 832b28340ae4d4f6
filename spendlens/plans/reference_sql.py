"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant computes one query over the input tables registered as views
under their own names. The SQL is deliberately written in another form than
the Spark plans (outer joins per measure instead of one conditional
aggregate, range joins instead of window frames, row numbers instead of max
structs), so agreement between the two is a real check. Parameters appear as
``$report_date``, ``$now``, ``$first``, ``$last``, ``$resume_first`` and
``$resume_last`` and are filled by ``oracle_queries``.
"""

from __future__ import annotations

from string import Template

# Usage-type category of the catch-all service, first match wins.
_CATEGORY = """CASE WHEN contains(upper({col}), 'EBS:') THEN 'EC2 - Other (EBS Volumes)'
     WHEN contains(upper({col}), 'DATATRANSFER') THEN 'EC2 - Other (Data Transfers)'
     ELSE 'EC2 - Other (Misc)' END"""

_LUMPS = "('AWS Support (Developer)', 'AWS Support (Business)', 'AWS Support (Enterprise)')"

_T = "DATE '$report_date'"

ITEMS_CTE = """items AS (
  SELECT DISTINCT * FROM line_items
  WHERE record_type IS NULL OR record_type NOT IN ('Tax', 'Refund', 'Credit'))"""

DAILY_CTE = (
    ITEMS_CTE
    + """,
daily AS (
  SELECT usage_date AS date, account_id,
         CASE WHEN service = 'EC2 - Other' THEN """
    + _CATEGORY.format(col="usage_type")
    + """ ELSE service END AS service,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(24,10)) AS cost
  FROM items GROUP BY ALL)"""
)

ACTIVE_CTE = """entries AS (
  SELECT payer_account_id, fetched_at, page_no,
         unnest(Accounts) AS a, generate_subscripts(Accounts, 1) AS pos
  FROM account_pages),
current_entry AS (
  SELECT a.Id AS account_id, a.Name AS account_name, a.Status AS status, payer_account_id
  FROM entries WHERE a.Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.Id ORDER BY fetched_at DESC, page_no DESC, pos DESC) = 1),
active AS (SELECT account_id, account_name, payer_account_id FROM current_entry WHERE status = 'ACTIVE')"""

REPORT_COSTS_CTE = (
    DAILY_CTE
    + ",\n"
    + ACTIVE_CTE
    + """,
rc AS (SELECT d.* FROM daily d JOIN active a USING (account_id) WHERE d.service NOT IN """
    + _LUMPS
    + ")"
)


def _measure(name: str, lo: int, hi: int) -> str:
    return (
        f"{name} AS (SELECT account_id, service, sum(cost) AS v FROM rc "
        f"WHERE date BETWEEN {_T} - {hi} AND {_T} - {lo} GROUP BY ALL)"
    )


SUMMARY_CTE = (
    REPORT_COSTS_CTE
    + ",\nseries AS (SELECT DISTINCT account_id, service FROM rc WHERE date BETWEEN "
    + _T
    + " - 89 AND "
    + _T
    + "),\n"
    + ",\n".join(
        [
            _measure("m_day", 0, 0),
            _measure("m_prev", 1, 1),
            _measure("m_30", 0, 29),
            _measure("m_90", 0, 89),
            _measure("m_prior", 1, 30),
        ]
    )
    + """,
summary AS (
  SELECT """
    + _T
    + """ AS report_date, s.account_id, s.service,
         CAST(coalesce(m_day.v, 0) AS DECIMAL(24,10)) AS day_cost,
         CAST(coalesce(m_prev.v, 0) AS DECIMAL(24,10)) AS prev_cost,
         CAST(coalesce(m_30.v, 0) AS DECIMAL(24,10)) AS sum_30d,
         CAST(coalesce(m_90.v, 0) AS DECIMAL(24,10)) AS sum_90d,
         CAST(coalesce(m_30.v, 0) AS DOUBLE) / 30 AS avg_30d,
         CAST(coalesce(m_90.v, 0) AS DOUBLE) / 90 AS avg_90d,
         CAST(coalesce(m_prior.v, 0) AS DECIMAL(24,10)) AS prior_sum
  FROM series s
  LEFT JOIN m_day USING (account_id, service)
  LEFT JOIN m_prev USING (account_id, service)
  LEFT JOIN m_30 USING (account_id, service)
  LEFT JOIN m_90 USING (account_id, service)
  LEFT JOIN m_prior USING (account_id, service)),
kept AS (SELECT * FROM summary WHERE day_cost <> 0 OR prev_cost <> 0 OR sum_30d <> 0 OR sum_90d <> 0),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY day_cost DESC, service) AS INTEGER) AS service_rank
  FROM kept),
totals AS (
  SELECT report_date, account_id,
         CAST(sum(day_cost) AS DECIMAL(24,10)) AS day_cost, CAST(sum(prev_cost) AS DECIMAL(24,10)) AS prev_cost,
         CAST(sum(sum_30d) AS DECIMAL(24,10)) AS sum_30d, CAST(sum(sum_90d) AS DECIMAL(24,10)) AS sum_90d,
         CAST(sum(sum_30d) AS DOUBLE) / 30 AS avg_30d, CAST(sum(sum_90d) AS DOUBLE) / 90 AS avg_90d,
         CAST(count(*) AS INTEGER) AS service_count
  FROM kept GROUP BY ALL),
acct AS (
  SELECT """
    + _T
    + """ AS report_date, a.account_id, a.account_name,
         coalesce(t.day_cost, 0)::DECIMAL(24,10) AS day_cost, coalesce(t.prev_cost, 0)::DECIMAL(24,10) AS prev_cost,
         coalesce(t.sum_30d, 0)::DECIMAL(24,10) AS sum_30d, coalesce(t.sum_90d, 0)::DECIMAL(24,10) AS sum_90d,
         coalesce(t.avg_30d, 0.0) AS avg_30d, coalesce(t.avg_90d, 0.0) AS avg_90d,
         coalesce(t.service_count, 0)::INTEGER AS service_count
  FROM active a LEFT JOIN totals t USING (account_id)),
org AS (
  SELECT """
    + _T
    + """ AS report_date,
         coalesce(sum(day_cost), 0)::DECIMAL(24,10) AS day_cost, coalesce(sum(prev_cost), 0)::DECIMAL(24,10) AS prev_cost,
         coalesce(sum(sum_30d), 0)::DECIMAL(24,10) AS sum_30d, coalesce(sum(sum_90d), 0)::DECIMAL(24,10) AS sum_90d,
         CAST(coalesce(sum(sum_30d), 0) AS DOUBLE) / 30 AS avg_30d, CAST(coalesce(sum(sum_90d), 0) AS DOUBLE) / 90 AS avg_90d,
         count(*)::BIGINT AS account_count
  FROM acct),
gated AS (
  SELECT r.*, sum(day_cost) OVER (PARTITION BY account_id) <> 0 AS passes
  FROM ranked r),
hits AS (
  SELECT report_date, account_id, service, service_rank, passes,
         CASE WHEN day_cost > prev_cost THEN 'dod_up' ELSE 'dod_down' END AS rule, 1 AS rule_order,
         day_cost AS value, CAST(prev_cost AS DOUBLE) AS baseline,
         CAST(abs(day_cost - prev_cost) AS DOUBLE) / CAST(prev_cost AS DOUBLE) * 100 AS magnitude
  FROM gated
  WHERE prev_cost > 0 AND abs(day_cost - prev_cost) * 100 >= 30 * prev_cost AND abs(day_cost - prev_cost) >= 5
  UNION ALL
  SELECT report_date, account_id, service, service_rank, passes, 'anomaly', 2, day_cost,
         CAST(sum_30d AS DOUBLE) / 30, CAST(day_cost AS DOUBLE) * 30 / CAST(sum_30d AS DOUBLE)
  FROM gated WHERE day_cost >= 5 AND sum_30d > 0 AND day_cost * 30 >= 2 * sum_30d
  UNION ALL
  SELECT report_date, account_id, service, service_rank, passes, 'appeared', 3, day_cost, NULL, NULL
  FROM gated WHERE prior_sum < 0.01 AND day_cost >= 1
  UNION ALL
  SELECT report_date, account_id, service, service_rank, passes, 'disappeared', 3, day_cost,
         CAST(prior_sum AS DOUBLE) / 30, NULL
  FROM gated WHERE NOT (prior_sum < 0.01 AND day_cost >= 1) AND day_cost < 0.01 AND prior_sum >= 30),
feed AS (
  SELECT report_date, account_id, service, rule, value, baseline, magnitude,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY service_rank, rule_order) AS INTEGER) AS seq
  FROM hits WHERE passes)"""
)


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes + "\n" + select


def _pct(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN CAST({a} - {b} AS DOUBLE) / CAST({b} AS DOUBLE) * 100 END"


def _pct_double(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN (CAST({a} AS DOUBLE) - {b}) / {b} * 100 END"


def _direction(pct: str) -> str:
    return f"CASE WHEN {pct} > 0 THEN 'up' WHEN {pct} IS NOT NULL THEN 'down' END"


_SUMMARY_COLS = "report_date, account_id, service, day_cost, prev_cost, sum_30d, sum_90d, avg_30d, avg_90d, prior_sum"
_LINE_ITEM_COLS = (
    "line_item_id, usage_date, payer_account_id, account_id, service, usage_type, record_type, amount, "
    "currency, description, loaded_at"
)

DAILY_COSTS_SQL = _with(DAILY_CTE, "SELECT date, account_id, service, cost FROM daily")

DAILY_SERVICE_COSTS_SQL = _with(
    ITEMS_CTE,
    "SELECT usage_date AS date, account_id, service, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,10)) AS cost "
    "FROM items GROUP BY ALL",
)

DAILY_USAGE_COSTS_SQL = _with(
    ITEMS_CTE,
    "SELECT usage_date AS date, account_id, usage_type, "
    + _CATEGORY.format(col="usage_type")
    + " AS category, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,10)) AS cost "
    "FROM items WHERE service = 'EC2 - Other' GROUP BY usage_date, account_id, usage_type",
)

USAGE_CATEGORY_COSTS_SQL = _with(
    ITEMS_CTE,
    "SELECT usage_date AS date, account_id, "
    + _CATEGORY.format(col="usage_type")
    + " AS category, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,10)) AS cost "
    "FROM items WHERE service = 'EC2 - Other' GROUP BY ALL",
)

CATEGORIZE_USAGE_SQL = (
    "SELECT usage_type, "
    + _CATEGORY.format(col="usage_type")
    + " AS category FROM (SELECT DISTINCT usage_type FROM line_items WHERE service = 'EC2 - Other')"
)

EXCLUDE_RECORD_TYPES_SQL = (
    "SELECT line_item_id, usage_date, account_id, service, usage_type, record_type, amount FROM line_items "
    "WHERE record_type IS NULL OR record_type NOT IN ('Tax', 'Refund', 'Credit')"
)

LOOKBACK_WINDOW_SQL = f"SELECT {_LINE_ITEM_COLS} FROM line_items WHERE usage_date BETWEEN {_T} - 94 AND {_T}"

EXCLUDE_LUMP_SERVICES_SQL = _with(DAILY_CTE, f"SELECT * FROM daily WHERE service NOT IN {_LUMPS}")

ACTIVE_ACCOUNTS_SQL = _with(ACTIVE_CTE, "SELECT account_id, account_name, payer_account_id FROM active")

_MEASURE_SQL = (
    "SELECT {t} AS report_date, account_id, service, {expr} AS {name} FROM rc "
    "WHERE date BETWEEN {t} - {hi} AND {t} - {lo} GROUP BY account_id, service"
)


def _measure_sql(name: str, lo: int, hi: int, expr: str = "CAST(sum(cost) AS DECIMAL(24,10))") -> str:
    return _with(REPORT_COSTS_CTE, _MEASURE_SQL.format(t=_T, expr=expr, name=name, lo=lo, hi=hi))


REPORT_DAY_COST_SQL = _measure_sql("day_cost", 0, 0)
PREVIOUS_DAY_COST_SQL = _measure_sql("prev_cost", 1, 1)
TRAILING_AVG_30D_SQL = _measure_sql("avg_30d", 0, 29, "CAST(sum(cost) AS DOUBLE) / 30")
TRAILING_AVG_90D_SQL = _measure_sql("avg_90d", 0, 89, "CAST(sum(cost) AS DOUBLE) / 90")
PRIOR_30D_SUM_SQL = _measure_sql("prior_sum", 1, 30)

SERVICE_SUMMARY_SQL = _with(SUMMARY_CTE, f"SELECT {_SUMMARY_COLS} FROM summary")
DROP_IDLE_SERVICES_SQL = _with(SUMMARY_CTE, f"SELECT {_SUMMARY_COLS} FROM kept")
RANK_SERVICES_SQL = _with(SUMMARY_CTE, f"SELECT {_SUMMARY_COLS}, service_rank FROM ranked")
TOP_SERVICES_SQL = _with(SUMMARY_CTE, f"SELECT {_SUMMARY_COLS}, service_rank FROM ranked WHERE service_rank <= 15")
SHARE_OF_DAY_SQL = _with(
    SUMMARY_CTE,
    f"SELECT {_SUMMARY_COLS}, CASE WHEN sum(day_cost) OVER w > 0 "
    "THEN CAST(day_cost AS DOUBLE) / CAST(sum(day_cost) OVER w AS DOUBLE) * 100 END AS share "
    "FROM kept WINDOW w AS (PARTITION BY account_id)",
)
ACCOUNT_TOTALS_SQL = _with(SUMMARY_CTE, "SELECT * FROM totals")
ACCOUNT_SUMMARY_SQL = _with(SUMMARY_CTE, "SELECT * FROM acct")
ORG_TOTALS_SQL = _with(SUMMARY_CTE, "SELECT * FROM org")
RANK_ACCOUNTS_SQL = _with(
    SUMMARY_CTE,
    "SELECT report_date, account_id, account_name, day_cost, prev_cost, avg_30d, avg_90d, "
    "CAST(row_number() OVER (ORDER BY day_cost DESC, account_id) AS INTEGER) AS account_rank FROM acct",
)
ACCOUNT_ROLLUP_SQL = _with(
    SUMMARY_CTE,
    "SELECT report_date, false AS is_total, account_id, account_name, day_cost, prev_cost, avg_30d, avg_90d, "
    + _pct("day_cost", "prev_cost")
    + " AS dod_pct FROM acct UNION ALL "
    "SELECT report_date, true, NULL, 'TOTAL', day_cost, prev_cost, avg_30d, avg_90d, "
    + _pct("day_cost", "prev_cost")
    + " FROM org",
)
ORG_HEADLINE_SQL = _with(
    SUMMARY_CTE,
    "SELECT report_date, day_cost, prev_cost, avg_30d, avg_90d, "
    + _pct("day_cost", "prev_cost")
    + " AS dod_pct, "
    + _pct_double("day_cost", "avg_30d")
    + " AS vs30_pct, CASE WHEN prev_cost = 0 THEN NULL WHEN day_cost > prev_cost THEN 'up' ELSE 'down' END "
    "AS direction FROM org",
)


def _delta_select(level: str, account: str, service: str, source: str) -> str:
    dod = _pct("day_cost", "prev_cost")
    vs30 = _pct_double("day_cost", "avg_30d")
    return (
        f"SELECT report_date, '{level}' AS level, {account} AS account_id, {service} AS service, day_cost, "
        f"{dod} AS dod_pct, {_direction(dod)} AS dod_direction, {vs30} AS vs30_pct, "
        f"{_direction(vs30)} AS vs30_direction FROM {source}"
    )


COST_DELTAS_SQL = _with(
    SUMMARY_CTE,
    _delta_select("service", "account_id", "service", "kept")
    + " UNION ALL "
    + _delta_select("account", "account_id", "CAST(NULL AS VARCHAR)", "acct")
    + " UNION ALL "
    + _delta_select("org", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)", "org"),
)

ACCOUNT_SERVICE_TABLE_SQL = _with(
    SUMMARY_CTE,
    "SELECT r.report_date, r.account_id, a.account_name, r.service_rank, r.service, r.day_cost, r.prev_cost, "
    "r.avg_30d, r.avg_90d, CASE WHEN sum(r.day_cost) OVER w > 0 "
    "THEN CAST(r.day_cost AS DOUBLE) / CAST(sum(r.day_cost) OVER w AS DOUBLE) * 100 END AS share, "
    + _pct("r.day_cost", "r.prev_cost")
    + " AS dod_pct, "
    + _pct_double("r.day_cost", "r.avg_30d")
    + " AS vs30_pct FROM ranked r JOIN active a USING (account_id) "
    "WINDOW w AS (PARTITION BY r.account_id) QUALIFY r.service_rank <= 15",
)

ORG_DAILY_TREND_SQL = _with(
    DAILY_CTE,
    f"SELECT {_T} AS report_date, date, CAST(sum(cost) AS DECIMAL(24,10)) AS cost FROM daily "
    f"WHERE service NOT IN {_LUMPS} AND date BETWEEN {_T} - 29 AND {_T} GROUP BY date",
)

ACCOUNT_DAILY_TREND_SQL = _with(
    REPORT_COSTS_CTE,
    f"SELECT {_T} AS report_date, account_id, date, CAST(sum(cost) AS DECIMAL(24,10)) AS cost FROM rc "
    f"WHERE date BETWEEN {_T} - 29 AND {_T} GROUP BY account_id, date",
)

INSIGHT_CANDIDATES_SQL = _with(SUMMARY_CTE, f"SELECT {_SUMMARY_COLS} FROM gated WHERE passes")

_INSIGHT_COLS = "report_date, account_id, service, rule, value, baseline, magnitude"


def _rule_sql(rules: str) -> str:
    return _with(SUMMARY_CTE, f"SELECT {_INSIGHT_COLS} FROM hits WHERE passes AND rule IN {rules}")


DOD_MOVES_SQL = _rule_sql("('dod_up', 'dod_down')")
BASELINE_ANOMALIES_SQL = _rule_sql("('anomaly')")
APPEARED_SERVICES_SQL = _rule_sql("('appeared')")
DISAPPEARED_SERVICES_SQL = _rule_sql("('disappeared')")

ACCOUNTS_WITH_INSIGHTS_SQL = _with(
    SUMMARY_CTE,
    "SELECT a.*, CAST(f.n AS INTEGER) AS insight_count FROM acct a "
    "JOIN (SELECT account_id, count(*) AS n FROM feed GROUP BY ALL) f USING (account_id)",
)

INSIGHT_COUNTS_SQL = _with(
    SUMMARY_CTE + ",\nrules(rule) AS (VALUES ('dod_up'), ('dod_down'), ('anomaly'), ('appeared'), ('disappeared'))",
    f"""SELECT {_T} AS report_date, r.rule,
       count(h.account_id) FILTER (WHERE h.passes)::BIGINT AS hits,
       count(DISTINCT h.account_id) FILTER (WHERE h.passes)::BIGINT AS accounts,
       count(h.account_id) FILTER (WHERE NOT h.passes)::BIGINT AS suppressed
FROM rules r LEFT JOIN hits h USING (rule) GROUP BY r.rule""",
)

HISTORY_ROWS_SQL = _with(
    DAILY_CTE,
    f"""SELECT account_id, strftime(date, '%Y-%m-%d') || '#' || service AS history_key, date, service,
       CAST(round_even(cost, 6) AS DECIMAL(20,6)) AS cost,
       TIMESTAMPTZ '$now' AS ingested_at,
       CAST(floor(epoch(TIMESTAMPTZ '$now')) AS BIGINT) + 400 * 86400 AS expires_at
FROM daily WHERE date = {_T}""",
)

UPSERT_HISTORY_SQL = (
    "WITH new_rows AS ("
    + HISTORY_ROWS_SQL.replace("WITH ", "WITH ", 1)
    + ")\nSELECT h.* FROM cost_history h WHERE NOT EXISTS (SELECT 1 FROM new_rows n "
    "WHERE n.account_id = h.account_id AND n.history_key = h.history_key)\nUNION ALL SELECT * FROM new_rows"
)

EXPIRE_HISTORY_SQL = (
    "SELECT * FROM cost_history WHERE expires_at IS NULL OR expires_at > CAST(floor(epoch(TIMESTAMPTZ '$now')) AS BIGINT)"
)

HISTORY_ACCOUNT_TREND_SQL = (
    "SELECT account_id, date, CAST(sum(cost) AS DECIMAL(30,6)) AS cost, count(*)::BIGINT AS services "
    "FROM cost_history WHERE expires_at IS NULL OR expires_at > CAST(floor(epoch(TIMESTAMPTZ '$now')) AS BIGINT) "
    "GROUP BY account_id, date"
)

INACTIVE_ACCOUNT_COSTS_SQL = _with(
    DAILY_CTE + ",\n" + ACTIVE_CTE,
    f"""SELECT {_T} AS report_date, d.account_id, c.status, c.account_id IS NOT NULL AS listed,
       CAST(sum(d.cost) AS DECIMAL(24,10)) AS day_cost
FROM daily d LEFT JOIN current_entry c USING (account_id)
WHERE d.date = {_T} AND d.account_id NOT IN (SELECT account_id FROM active)
GROUP BY d.account_id, c.status, c.account_id""",
)

RESUME_MISSING_REPORT_DAYS_SQL = """WITH days AS (
  SELECT CAST(d AS DATE) AS report_date FROM range(DATE '$resume_first', DATE '$resume_last' + 1, INTERVAL 1 DAY) t(d))
SELECT d.report_date, count(r.run_id)::BIGINT AS attempts,
       (arg_max({'status': r.status}, (r.started_at, r.run_id))).status AS last_status
FROM days d LEFT JOIN run_log r ON r.report_date = d.report_date
GROUP BY d.report_date
HAVING count(*) FILTER (WHERE r.status = 'success') = 0"""

_PAGE_ROWS = """{name} AS (
  SELECT fetch_id, payer_account_id, fetched_at, CAST(r.TimePeriod.Start AS DATE) AS date,
         g.Keys[1] AS account_id, g.Keys[2] AS {key},
         CAST(g.Metrics['AmortizedCost'].Amount AS DECIMAL(24,10)) AS cost
  FROM (SELECT fetch_id, payer_account_id, fetched_at, unnest(ResultsByTime) AS r
        FROM (SELECT DISTINCT ON (fetch_id, page_no) * FROM {table})),
       unnest(r.Groups) AS u(g))"""

COST_ROWS_CTE = _PAGE_ROWS.format(name="cost_rows", key="service", table="cost_pages")
USAGE_ROWS_CTE = _PAGE_ROWS.format(name="usage_rows", key="usage_type", table="usage_pages")

SCAN_COST_PAGES_SQL = _with(
    COST_ROWS_CTE, "SELECT fetch_id, payer_account_id, fetched_at, date, account_id, service, cost FROM cost_rows"
)
SCAN_USAGE_PAGES_SQL = _with(
    USAGE_ROWS_CTE, "SELECT fetch_id, payer_account_id, fetched_at, date, account_id, usage_type, cost FROM usage_rows"
)
CONFORM_COSTS_SQL = _with(COST_ROWS_CTE, "SELECT date, account_id, service, cost FROM cost_rows")

SPLICED_CTE = (
    COST_ROWS_CTE
    + ",\n"
    + USAGE_ROWS_CTE
    + """,
spliced AS (
  SELECT fetch_id, payer_account_id, date, account_id, service, cost FROM cost_rows c
  WHERE service <> 'EC2 - Other' OR fetch_id NOT IN (SELECT fetch_id FROM usage_rows)
  UNION ALL
  SELECT fetch_id, payer_account_id, date, account_id, """
    + _CATEGORY.format(col="usage_type")
    + """, cost FROM usage_rows)"""
)

SPLICE_BREAKDOWN_SQL = _with(
    SPLICED_CTE,
    "SELECT fetch_id, date, account_id, service, CAST(coalesce(sum(cost), 0) AS DECIMAL(24,10)) AS cost "
    "FROM spliced GROUP BY ALL",
)

PAGE_COSTS_CTE = (
    SPLICED_CTE
    + """,
fetch_time AS (SELECT fetch_id, min(fetched_at) AS t FROM cost_pages GROUP BY fetch_id),
covered AS (
  SELECT DISTINCT p.fetch_id, p.payer_account_id, CAST(r.TimePeriod.Start AS DATE) AS date
  FROM (SELECT fetch_id, payer_account_id, unnest(ResultsByTime) AS r FROM cost_pages) p),
chosen AS (
  SELECT c.payer_account_id, c.date, c.fetch_id FROM covered c JOIN fetch_time f USING (fetch_id)
  QUALIFY row_number() OVER (PARTITION BY c.payer_account_id, c.date ORDER BY f.t DESC, c.fetch_id DESC) = 1),
page_costs AS (
  SELECT s.date, s.account_id, s.service, CAST(coalesce(sum(s.cost), 0) AS DECIMAL(24,10)) AS cost,
         s.payer_account_id, s.fetch_id
  FROM spliced s JOIN chosen USING (payer_account_id, date, fetch_id)
  GROUP BY s.date, s.account_id, s.service, s.payer_account_id, s.fetch_id)"""
)

DAILY_COSTS_FROM_PAGES_SQL = _with(PAGE_COSTS_CTE, "SELECT * FROM page_costs")

RECONCILE_PAGE_AND_LINE_COSTS_SQL = _with(
    PAGE_COSTS_CTE
    + ",\n"
    + ITEMS_CTE
    + """,
scope AS (SELECT DISTINCT payer_account_id, date FROM page_costs),
line_side AS (
  SELECT i.payer_account_id, i.usage_date AS date, i.account_id,
         CASE WHEN i.service = 'EC2 - Other' THEN """
    + _CATEGORY.format(col="i.usage_type")
    + """ ELSE i.service END AS service,
         coalesce(sum(i.amount), 0) AS line_cost
  FROM items i JOIN scope s ON s.payer_account_id = i.payer_account_id AND s.date = i.usage_date
  GROUP BY ALL),
page_side AS (SELECT payer_account_id, date, account_id, service, sum(cost) AS page_cost FROM page_costs GROUP BY ALL)""",
    """SELECT payer_account_id, date, account_id, service,
       CAST(coalesce(l.line_cost, 0) AS DECIMAL(24,10)) AS line_cost,
       CAST(coalesce(p.page_cost, 0) AS DECIMAL(24,10)) AS page_cost,
       CAST(coalesce(p.page_cost, 0) - coalesce(l.line_cost, 0) AS DECIMAL(24,10)) AS diff
FROM line_side l FULL OUTER JOIN page_side p USING (payer_account_id, date, account_id, service)
WHERE coalesce(l.line_cost, 0) <> coalesce(p.page_cost, 0)""",
)

PAGE_RESTATEMENTS_SQL = _with(
    COST_ROWS_CTE
    + """,
fetch_time AS (SELECT fetch_id, min(fetched_at) AS t FROM cost_pages GROUP BY fetch_id),
per_fetch AS (
  SELECT payer_account_id, date, account_id, service, fetch_id, f.t,
         CAST(coalesce(sum(cost), 0) AS DECIMAL(24,10)) AS cost
  FROM cost_rows JOIN fetch_time f USING (fetch_id) GROUP BY ALL)""",
    """SELECT payer_account_id, date, account_id, service,
       arg_min(cost, (t, fetch_id)) AS first_cost, arg_max(cost, (t, fetch_id)) AS last_cost,
       count(*)::BIGINT AS fetches
FROM per_fetch GROUP BY ALL
HAVING count(*) >= 2 AND arg_min(cost, (t, fetch_id)) <> arg_max(cost, (t, fetch_id))""",
)

BACKFILL_SUMMARIES_SQL = _with(
    REPORT_COSTS_CTE
    + """,
days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '$first', DATE '$last' + 1, INTERVAL 1 DAY) t(d)),
joined AS (
  SELECT d.report_date, c.account_id, c.service, c.cost, d.report_date - c.date AS age
  FROM days d JOIN rc c ON c.date BETWEEN d.report_date - 89 AND d.report_date),
summary AS (
  SELECT report_date, account_id, service,
         CAST(coalesce(sum(cost) FILTER (WHERE age = 0), 0) AS DECIMAL(24,10)) AS day_cost,
         CAST(coalesce(sum(cost) FILTER (WHERE age = 1), 0) AS DECIMAL(24,10)) AS prev_cost,
         CAST(coalesce(sum(cost) FILTER (WHERE age <= 29), 0) AS DECIMAL(24,10)) AS sum_30d,
         CAST(coalesce(sum(cost), 0) AS DECIMAL(24,10)) AS sum_90d,
         CAST(coalesce(sum(cost) FILTER (WHERE age <= 29), 0) AS DOUBLE) / 30 AS avg_30d,
         CAST(coalesce(sum(cost), 0) AS DOUBLE) / 90 AS avg_90d,
         CAST(coalesce(sum(cost) FILTER (WHERE age BETWEEN 1 AND 30), 0) AS DECIMAL(24,10)) AS prior_sum
  FROM joined GROUP BY ALL)""",
    f"SELECT {_SUMMARY_COLS} FROM summary WHERE day_cost <> 0 OR prev_cost <> 0 OR sum_30d <> 0 OR sum_90d <> 0",
)

INGEST_LINE_ITEMS_SQL = (
    f"SELECT DISTINCT {_LINE_ITEM_COLS} FROM line_items "
    "WHERE regexp_full_match(account_id, '[0-9]{12}') AND currency = 'USD'"
)

STREAM_DAILY_COSTS_SQL = DAILY_COSTS_SQL

INCREMENTAL_HISTORY_SQL = """WITH items AS (
  SELECT account_id, history_key, date, service, cost, ingested_at, expires_at, 0 AS precedence, NULL::BIGINT AS run_id
  FROM cost_history
  UNION ALL
  SELECT account_id, strftime(report_date, '%Y-%m-%d') || '#' || service, report_date, service,
         CAST(round_even(cost, 6) AS DECIMAL(20,6)), ingested_at,
         CAST(floor(epoch(ingested_at)) AS BIGINT) + 400 * 86400, 1, run_id
  FROM history_slices)
SELECT account_id, history_key, date, service, cost, ingested_at, expires_at FROM items
QUALIFY row_number() OVER (PARTITION BY account_id, history_key
                           ORDER BY ingested_at DESC, precedence DESC, run_id DESC NULLS LAST) = 1"""

RUN_LOG_REPORT_SQL = """SELECT run_id, report_date, trigger, status, started_at, finished_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s,
       first_value(status) OVER (PARTITION BY report_date ORDER BY started_at DESC, run_id DESC) AS latest_status,
       report_url, error
FROM run_log"""

MONTHLY_STATEMENT_SQL = f"""WITH charges AS (
  SELECT *, CASE WHEN record_type IN ('Tax', 'Refund', 'Credit') THEN lower(record_type)
                 WHEN service IN {_LUMPS} THEN 'lump' ELSE 'everyday' END AS kind
  FROM (SELECT DISTINCT * FROM line_items)),
sums AS (
  SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, payer_account_id, account_id, currency, kind, sum(amount) AS amount
  FROM charges GROUP BY ALL)
SELECT month, payer_account_id, account_id, currency,
       {", ".join(f"CAST(coalesce(sum(amount) FILTER (WHERE kind = '{kind}'), 0) AS DECIMAL(24,10)) AS {name}" for kind, name in (
           ("everyday", "everyday_cost"), ("lump", "lump_cost"), ("tax", "tax"), ("refund", "refund"), ("credit", "credit")))},
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,10)) AS total
FROM sums GROUP BY ALL"""

CHECK_SAVED_FETCHES_SQL = _with(
    COST_ROWS_CTE + ", " + USAGE_ROWS_CTE + "," + ",".join(f"""
{side}_state AS (
  SELECT fetch_id, list(page_no ORDER BY page_no) = range(1, count(*) + 1) AND list(page_no) FILTER (WHERE ends) = [max(page_no)] AS complete
  FROM (SELECT DISTINCT fetch_id, page_no, NextPageToken IS NULL AS ends FROM {side}_pages) GROUP BY fetch_id)""" for side in ("cost", "usage")) + """,
fetch_days AS (
  SELECT fetch_id, count(DISTINCT d.TimePeriod."Start") AS days
  FROM (SELECT fetch_id, unnest(ResultsByTime) AS d FROM cost_pages) GROUP BY fetch_id),
other AS (SELECT fetch_id, coalesce(sum(cost), 0) AS cost FROM cost_rows WHERE service = 'EC2 - Other' GROUP BY fetch_id),
breakdown AS (SELECT fetch_id, CAST(coalesce(sum(cost), 0) AS DECIMAL(24,10)) AS cost FROM usage_rows GROUP BY fetch_id),
fetches AS (SELECT fetch_id FROM cost_pages UNION SELECT fetch_id FROM usage_pages)""",
    """SELECT fetch_id, coalesce(c.complete, false) AS cost_complete, coalesce(u.complete, false) AS usage_complete,
       coalesce(days, 0) AS days, coalesce(c.complete AND u.complete AND days = 95, false) AS usable,
       CAST(coalesce(o.cost, 0) AS DECIMAL(24,10)) AS ec2_other_cost, b.cost AS breakdown_cost,
       CAST(b.cost - coalesce(o.cost, 0) AS DECIMAL(24,10)) AS gap
FROM fetches LEFT JOIN cost_state c USING (fetch_id) LEFT JOIN usage_state u USING (fetch_id)
LEFT JOIN fetch_days USING (fetch_id) LEFT JOIN other o USING (fetch_id) LEFT JOIN breakdown b USING (fetch_id)""",
)

_SQL_BY_QUERY = {
    "run_log_report": RUN_LOG_REPORT_SQL,
    "monthly_statement": MONTHLY_STATEMENT_SQL,
    "check_saved_fetches": CHECK_SAVED_FETCHES_SQL,
    "daily_costs": DAILY_COSTS_SQL,
    "daily_service_costs": DAILY_SERVICE_COSTS_SQL,
    "daily_usage_costs": DAILY_USAGE_COSTS_SQL,
    "usage_category_costs": USAGE_CATEGORY_COSTS_SQL,
    "categorize_usage": CATEGORIZE_USAGE_SQL,
    "exclude_record_types": EXCLUDE_RECORD_TYPES_SQL,
    "lookback_window": LOOKBACK_WINDOW_SQL,
    "exclude_lump_services": EXCLUDE_LUMP_SERVICES_SQL,
    "active_accounts": ACTIVE_ACCOUNTS_SQL,
    "report_day_cost": REPORT_DAY_COST_SQL,
    "previous_day_cost": PREVIOUS_DAY_COST_SQL,
    "trailing_avg_30d": TRAILING_AVG_30D_SQL,
    "trailing_avg_90d": TRAILING_AVG_90D_SQL,
    "prior_30d_sum": PRIOR_30D_SUM_SQL,
    "service_summary": SERVICE_SUMMARY_SQL,
    "drop_idle_services": DROP_IDLE_SERVICES_SQL,
    "rank_services": RANK_SERVICES_SQL,
    "top_services": TOP_SERVICES_SQL,
    "share_of_day": SHARE_OF_DAY_SQL,
    "account_totals": ACCOUNT_TOTALS_SQL,
    "account_summary": ACCOUNT_SUMMARY_SQL,
    "org_totals": ORG_TOTALS_SQL,
    "rank_accounts": RANK_ACCOUNTS_SQL,
    "account_rollup": ACCOUNT_ROLLUP_SQL,
    "org_headline": ORG_HEADLINE_SQL,
    "cost_deltas": COST_DELTAS_SQL,
    "account_service_table": ACCOUNT_SERVICE_TABLE_SQL,
    "org_daily_trend": ORG_DAILY_TREND_SQL,
    "account_daily_trend": ACCOUNT_DAILY_TREND_SQL,
    "insight_candidates": INSIGHT_CANDIDATES_SQL,
    "dod_moves": DOD_MOVES_SQL,
    "baseline_anomalies": BASELINE_ANOMALIES_SQL,
    "appeared_services": APPEARED_SERVICES_SQL,
    "disappeared_services": DISAPPEARED_SERVICES_SQL,
    "accounts_with_insights": ACCOUNTS_WITH_INSIGHTS_SQL,
    "insight_counts": INSIGHT_COUNTS_SQL,
    "history_rows": HISTORY_ROWS_SQL,
    "upsert_history": UPSERT_HISTORY_SQL,
    "expire_history": EXPIRE_HISTORY_SQL,
    "history_account_trend": HISTORY_ACCOUNT_TREND_SQL,
    "inactive_account_costs": INACTIVE_ACCOUNT_COSTS_SQL,
    "resume_missing_report_days": RESUME_MISSING_REPORT_DAYS_SQL,
    "scan_cost_pages": SCAN_COST_PAGES_SQL,
    "scan_usage_pages": SCAN_USAGE_PAGES_SQL,
    "conform_costs": CONFORM_COSTS_SQL,
    "splice_breakdown": SPLICE_BREAKDOWN_SQL,
    "daily_costs_from_pages": DAILY_COSTS_FROM_PAGES_SQL,
    "reconcile_page_and_line_costs": RECONCILE_PAGE_AND_LINE_COSTS_SQL,
    "page_restatements": PAGE_RESTATEMENTS_SQL,
    "backfill_summaries": BACKFILL_SUMMARIES_SQL,
    "ingest_line_items": INGEST_LINE_ITEMS_SQL,
    "stream_daily_costs": STREAM_DAILY_COSTS_SQL,
    "incremental_history": INCREMENTAL_HISTORY_SQL,
}


def oracle_queries(**params: str) -> dict[str, str]:
    """Every reference query with its parameters filled in (``report_date``, ``now``, ``first``...)."""
    return {name: Template(sql).substitute(params) for name, sql in _SQL_BY_QUERY.items()}
