"""The audits in DuckDB SQL over the warehouse tables, for cross-checking."""

from __future__ import annotations

from drawledger.functions.duckdb_sql import parse_money_sql, sum_or_zero_sql

REPORT_SUMMARY_LOAD = """
WITH report AS (
    SELECT *, concat(if(provinceid = '40', '50', provinceid), '$', provincename) AS area
    FROM draw_reports
)
SELECT datadate AS cur_date, gameid,
    CASE gamename WHEN '快乐8(新)' THEN '快乐8' WHEN '3D' THEN '福彩3D' ELSE gamename END AS gamename,
    concat('第', drawnumber, '期') AS drawnumber, area AS provinceid, sales
FROM report WHERE gameid <> '01000' AND gamename <> '快乐8'
UNION ALL
SELECT DISTINCT datadate, '64', gamename, concat('第', replace(datadate, '-', ''), '期'), area, sales
FROM report WHERE gameid = '01000'
"""


def labelled_fact_sql(fact: str) -> str:
    return f"""(
    SELECT f.*, s_code, s_province AS province,
        replace(replace(replace(issue_dayofyear, '年', '-'), '月', '-'), '日', '') AS cur_date,
        if(issue_playmode = '即开型-即开票', issue_dayofyear, issue_name) AS title,
        if(contains(title, '第'), regexp_extract(title, '^[^第]*'), '即开票') AS game_name,
        if(contains(title, '第'), regexp_extract(title, '第[^第]*'),
            '第' || regexp_replace(title, '[年月日]', '', 'g') || '期') AS draw_number
    FROM {fact} f JOIN dim_issue ON issue_pk = cs_issue_fk JOIN dim_station ON s_pk = cs_s_fk
)"""


def fact_summary_sql(fact: str) -> str:
    return f"""
SELECT cur_date, game_name, draw_number, province, sum(cs_ticket_mark)::BIGINT AS tickets,
    sum({parse_money_sql("cs_total_price")})::DECIMAL(28, 2) AS total_price,
    sum(cs_ticket_price)::DECIMAL(28, 2) AS ticket_price
FROM {labelled_fact_sql(fact)}
GROUP BY ALL
"""


def audit_join_condition(report: str, fact: str) -> str:
    return f"""{report}.cur_date = {fact}.cur_date AND {report}.gamename = {fact}.game_name
    AND {report}.drawnumber = {fact}.draw_number AND {report}.provinceid = {fact}.province"""


FACT_SUMMARY_LOAD = fact_summary_sql("cs_fact")

_AUDIT = f"""
reported AS ({REPORT_SUMMARY_LOAD}),
loaded AS ({FACT_SUMMARY_LOAD}),
daily AS (
    SELECT r.cur_date, gamename, drawnumber, provinceid, sales, game_name AS fact_game_name,
        draw_number AS fact_draw_number, province AS fact_province, tickets AS fact_tickets,
        total_price AS fact_total_price, ticket_price AS fact_ticket_price,
        if(sales = ticket_price, 'true', 'false') AS result
    FROM reported r LEFT JOIN loaded f ON {audit_join_condition("r", "f")}
)"""

DAILY_AUDIT = f"WITH {_AUDIT} FROM daily"


def _period_audit_sql(length: int) -> str:
    return f"""(
    SELECT r.period, gamename, provinceid, sales, fact_tickets, fact_sales,
        if(sales = fact_sales, 'true', 'false') AS result, failed_rows
    FROM (
        SELECT left(cur_date, {length}) AS period, gamename, provinceid,
            sum(sales)::DECIMAL(28, 2) AS sales, count(*) FILTER (result = 'false') AS failed_rows
        FROM daily GROUP BY ALL
    ) r LEFT JOIN (
        SELECT left(cur_date, {length}) AS period, game_name, province,
            sum(tickets)::BIGINT AS fact_tickets, sum(ticket_price)::DECIMAL(28, 2) AS fact_sales
        FROM loaded GROUP BY ALL
    ) f ON r.period = f.period AND gamename = game_name AND provinceid = province
)"""


MONTHLY_AUDIT = f"WITH {_AUDIT} FROM {_period_audit_sql(7)}"

YEARLY_AUDIT = f"""
WITH {_AUDIT}
SELECT y.* EXCLUDE (failed_rows), count(*) AS months,
    count(*) FILTER (m.result = 'false') AS failed_months
FROM {_period_audit_sql(4)} y JOIN {_period_audit_sql(7)} m
    ON y.period = left(m.period, 4) AND y.gamename IS NOT DISTINCT FROM m.gamename
    AND y.provinceid = m.provinceid
GROUP BY ALL
"""

AUDIT_TWO_WAY = f"""
WITH {_AUDIT}
SELECT coalesce(r.cur_date, f.cur_date) AS cur_date, coalesce(gamename, game_name) AS gamename,
    coalesce(drawnumber, draw_number) AS drawnumber, coalesce(provinceid, province) AS provinceid,
    coalesce(n, 0) AS report_rows, low_sales, high_sales, ticket_price AS fact_sales,
    CASE WHEN n IS NULL THEN 'only_fact' WHEN f.cur_date IS NULL THEN 'only_report'
        WHEN low_sales < high_sales THEN 'conflict' WHEN high_sales = ticket_price THEN 'match'
        ELSE 'mismatch' END AS status,
    (coalesce(high_sales, 0) - coalesce(ticket_price, 0))::DECIMAL(28, 2) AS difference
FROM (
    SELECT cur_date, gamename, drawnumber, provinceid, count(*) AS n, min(sales) AS low_sales,
        max(sales) AS high_sales
    FROM reported GROUP BY ALL
) r FULL JOIN loaded f ON {audit_join_condition("r", "f")}
"""

AUDIT_FAILURE_CAUSES = f"""
WITH {_AUDIT}
SELECT a.cur_date, gamename, drawnumber, provinceid, sales, fact_ticket_price AS fact_sales,
    d.ticket_price AS distinct_sales, (sales - fact_ticket_price)::DECIMAL(28, 2) AS difference,
    CASE WHEN sales IS NULL THEN 'no_figure' WHEN fact_province IS NULL THEN 'not_loaded'
        WHEN sales = d.ticket_price THEN 'double_load'
        WHEN EXISTS (
            FROM daily o WHERE o.result = 'true' AND o.cur_date = a.cur_date
                AND o.gamename = a.gamename AND o.drawnumber = a.drawnumber
                AND o.provinceid = a.provinceid
        ) THEN 'restated' ELSE 'unexplained' END AS cause
FROM daily a LEFT JOIN ({fact_summary_sql("(SELECT DISTINCT * FROM cs_fact)")}) d
    ON {audit_join_condition("a", "d")}
WHERE a.result = 'false'
"""

AUDIT_STATION_DRILLDOWN = f"""
WITH {_AUDIT}
SELECT cur_date, game_name, draw_number, province, s_code, etl_date, count(*) AS n_lines,
    count(*) - count(DISTINCT line) AS repeated_lines,
    count(*) - count(cs_ticket_price) AS unpriced_lines, {sum_or_zero_sql("cs_ticket_price")} AS sales
FROM {labelled_fact_sql("cs_fact")} line
WHERE EXISTS (FROM daily a WHERE a.result = 'false' AND {audit_join_condition("a", "line")})
GROUP BY ALL
"""

LATE_LOAD_REAUDIT = f"""
WITH runs(run_no, cut_off) AS (
    VALUES (1, '2019-12-09'), (2, '2019-12-23'), (3, '2020-01-06'), (4, NULL)
),
figures AS (SELECT DISTINCT * EXCLUDE (gameid) FROM ({REPORT_SUMMARY_LOAD})),
audited AS (
    SELECT r.*, run_no, sum(cs_ticket_price)
        FILTER (cut_off IS NULL OR etl_date <= cut_off)::DECIMAL(28, 2) AS fact_sales
    FROM figures r JOIN runs ON cut_off IS NULL OR r.cur_date < cut_off
    LEFT JOIN {labelled_fact_sql("cs_fact")} f ON {audit_join_condition("r", "f")}
    GROUP BY ALL
)
SELECT *, lag(result) OVER figure AS previous_result
FROM (SELECT *, if(sales = fact_sales, 'true', 'false') AS result FROM audited)
WINDOW figure AS (PARTITION BY cur_date, gamename, drawnumber, provinceid, sales ORDER BY run_no)
QUALIFY previous_result IS NULL OR fact_sales IS DISTINCT FROM lag(fact_sales) OVER figure
"""
