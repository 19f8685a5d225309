"""DuckDB reference queries over the warehouse tables for cross-checking batch job output."""

from __future__ import annotations

from drawledger.audit.duckdb_sql import (
    REPORT_SUMMARY_LOAD,
    fact_summary_sql,
    audit_join_condition,
)
from drawledger.functions import duckdb_sql as sql

TERMINAL_KENO_LOAD = f"""
WITH {sql.with_boards(sql.DISTINCT_TICKETS)}
SELECT {sql.TICKET_ID} AS id, trasn AS serial, traagt AS station_id, traagt || '01' AS machine_id,
    externaldraw AS sell_issue, externaldraw AS valid_issue, tratime AS order_datetime,
    entry AS order_method, {sql.AMOUNT_YUAN} AS total_cost, total_cost // 2 AS order_num,
    iscancel::VARCHAR AS status, ismancan::VARCHAR AS cancel_flag, bet_numbers, bet_cost
FROM tickets
WHERE traprod = '22' AND left(tratime, 10) < '2020-01-01' AND {sql.is_whole_number_sql("externaldraw")}
    AND {sql.IS_VALID_AMOUNT} AND decodes
"""

TERMINAL_PRODUCT_LOAD = f"""
WITH {sql.with_draw_rows(sql.DISTINCT_TICKETS)}
SELECT {sql.TICKET_ID} AS id, game_code, serial, station_id, machine_id, sell_issue, valid_issue,
    order_datetime, total_cost, order_num, status, ismancan::VARCHAR AS cancel_flag, bet_numbers,
    bet_cost
FROM draw_rows
"""

TICKET_CSV_INGEST = f"""
SELECT file_id, line_no, outcome, trasn, tratime, traagt, traprod, indraw, draws, traamt, iscancel,
    CASE WHEN outcome = 'loaded' THEN len(
        [b FOR b IN [brd1_1, brd2_1, brd3_1, brd4_1, brd5_1] IF b <> 'null'])::INT
    END AS filled_slots
FROM {sql.FILE_LINES}
"""

TICKET_CSV_DECODE = f"""
WITH {sql.with_draw_rows(f"(FROM {sql.FILE_LINES} WHERE traprod = '9')")}
SELECT file_id, line_no, valid_issue, serial, station_id, machine_id, sell_issue, order_datetime,
    total_cost, order_num, status, bet_numbers, bet_cost
FROM draw_rows
"""

YUNNAN_TICKET_LOAD = f"""
WITH {sql.with_parsed_bets("(SELECT *, content AS bet_text FROM yn_tickets)")}
SELECT etl_date, game_code, valid_issue, '53' AS province, '1' AS ticket_id, '0' AS status,
    stationid AS station_id, stationid AS machine_id, sales_issue AS sell_issue,
    if(src_table = 'sales_1', strftime({sql.parse_timestamp_sql("sales_time")}, '%Y/%m/%d %H:%M:%S'),
        sales_time) AS order_datetime,
    ordermethod::INT AS order_method, ordernum::BIGINT AS order_num, 2 * order_num AS total_cost,
    bet_count, bet_numbers, bet_cost
FROM tickets
WHERE decodes AND {sql.is_whole_number_sql("ordermethod")} AND {sql.is_whole_number_sql("ordernum")}
    AND {sql.is_whole_number_sql("valid_issue")}
    AND (src_table <> 'sales_1' OR {sql.parse_timestamp_sql("sales_time")} IS NOT NULL)
"""

_FUJIAN_LOADABLE = f"""
WITH {sql.with_parsed_bets(f"(SELECT *, {sql.REPAIRED_BET_TEXT} AS bet_text FROM fj_tickets)")},
loadable AS (
    SELECT *, '35' AS province, serial AS ticket_id, agent_id AS station_id,
        2 * bet_total::BIGINT AS total_cost, if(cancel_flag::INT = 0, '0', '1') AS status
    FROM tickets
    WHERE decodes AND {sql.is_whole_number_sql("cancel_flag")} AND {sql.is_whole_number_sql("serial_number")}
        AND {sql.is_whole_number_sql("bet_type")} AND {sql.is_whole_number_sql("bet_total")}
        AND {sql.is_whole_number_sql("valid_issue")}
)"""

FUJIAN_TICKET_LOAD = f"""{_FUJIAN_LOADABLE}
SELECT etl_date, game_code, sell_issue, valid_issue, cancel_flag, cancel_time, print_flag,
    operator_id, province, ticket_id, station_id, agent_id AS machine_id,
    serial_number::INT AS station_order, sale_time AS order_datetime, bet_type::INT AS order_method,
    bet_total::BIGINT AS order_num, total_cost, status, bet_numbers, bet_cost
FROM loadable
"""

FUJIAN_NEW_CATEGORY_LOAD = f"""{_FUJIAN_LOADABLE}
SELECT etl_date, game_code, valid_issue, province, ticket_id, station_id, total_cost, status,
    bet_text AS shop_serial, {sql.IS_GARBLED}::VARCHAR AS issue_serial,
    play_serial_number AS draw_time, play_types
FROM loadable
"""


def _fact_lines_sql(predicate: str, station_code: str) -> str:
    return f"""
    SELECT province, dt AS etl_date, b.game_code, serial AS cs_ticket_code, bet_index AS cs_index,
        (bet_index = 0)::INT AS cs_ticket_mark,
        if(bet_index = 0, total_cost, 0)::DECIMAL(28, 2) AS cs_total_price,
        bet_cost::BIGINT AS cs_ticket_price, times AS cs_multiple_fk,
        coalesce(strftime({sql.parse_timestamp_sql("order_datetime")}, '%Y%m%d')::INT, -1) AS cs_date_fk,
        coalesce(strftime({sql.parse_timestamp_sql("order_datetime")}, '%H%M')::INT, -1) AS cs_time_fk,
        coalesce(played.issue_pk, -1) AS cs_issue_fk,
        coalesce(on_sale.issue_pk, -1) AS cs_issue_sell_fk,
        coalesce(cp_pk, -1) AS cs_cp_fk, coalesce(s_pk, -1) AS cs_s_fk
    FROM {sql.STORED_BETS} b
    LEFT JOIN dim_issue played ON played.game_code = b.game_code AND played.issue_no = valid_issue
    LEFT JOIN dim_issue on_sale ON on_sale.game_code = b.game_code AND on_sale.issue_no = sell_issue
    LEFT JOIN dim_play ON cp_pk::VARCHAR = play_type
    LEFT JOIN dim_station ON s_code = {station_code}
    WHERE {predicate}"""


_BEIJING_SCOPE = (
    "province = '11' AND status = '0' AND valid_issue BETWEEN '2019001' AND '2020999'"
)
BEIJING_FACT_LOAD = f"""
SELECT * EXCLUDE (province) FROM ({_fact_lines_sql(_BEIJING_SCOPE, "station_id || '01'")})
"""

YUNNAN_FUJIAN_FACT_LOAD = f"""
SELECT province, etl_date, game_code, nullif(substr(cs_issue_fk::VARCHAR, 4), '') AS issue,
    * EXCLUDE (province, etl_date, game_code)
FROM ({_fact_lines_sql("province IN ('53', '35') AND status IN ('0', '2')", "station_id")})
"""

FACT_LEVEL_KEYS = f"""
SELECT province, serial, b.game_code, valid_issue, bet_index AS cs_index,
    {sql.price_level("bet_cost")} AS cs_pl_fk, {sql.price_level("total_cost")} AS cs_ticket_pl_fk,
    if(sold_at <= sale_end, floor(epoch(sale_end - sold_at) / 3600), -1)::INT AS cs_to_fk,
    coalesce(isoyear(sold_at) * 100 + week(sold_at), -1) AS cs_w_fk
FROM (
    SELECT *, {sql.parse_timestamp_sql("order_datetime")} AS sold_at FROM {sql.STORED_BETS} WHERE {sql.IS_LIVE}
) b LEFT JOIN dim_issue i ON i.game_code = b.game_code AND issue_no = valid_issue
"""

BET_MAPS_TO_LIST = f"""
SELECT id, serial, province, dt, game_code, valid_issue, bet_index, play_type, bet_number, times,
    total_num, bet_cost
FROM {sql.STORED_BETS}
"""

INSTANT_PACK_LOAD = f"""
SELECT batchnumber || '_' || unit || '_' || unnest(generate_series(1, z.piecesinunit::INT))
        AS jkp_code,
    fromtype AS jkp_from_type, fromtratrm AS jkp_from_station, fromtratrm AS jkp_from_machine,
    totype AS jkp_to_type, totraagt AS jkp_to_station, totratrm AS jkp_to_machine,
    settletype AS jkp_sold_type, g.startdate AS jkp_start_date, g.enddate AS jkp_end_date,
    tratime AS jkp_date, batchnumber AS jkp_serial, gamenumber AS jkp_game, z.price AS jkp_cost
FROM pack_sales
JOIN instant_games g ON g.list_name = 'game' AND g.traprod = product
JOIN instant_games m ON m.list_name = 'master' AND m.traprod = product
JOIN instant_games z ON z.list_name = 'size' AND z.traprod = product
WHERE {sql.parse_whole_number_sql("z.piecesinunit")} BETWEEN 1 AND 10000
"""

STATION_CODE_MIGRATION = f"""
SELECT id, serial, {sql.station("station_id")} AS station_id,
    CASE WHEN regexp_full_match(machine_id, '[0-9]{{6}}01') THEN '11' || left(machine_id, 6)
        WHEN regexp_full_match(machine_id, '[0-9]{{8}}01') THEN left(machine_id, 8)
        ELSE machine_id END AS machine_id,
    status, total_cost, dt, game_code, nullif(valid_issue, '') AS issue,
    cardinality(play_type_map)::INT AS bet_count
FROM d2_sell
WHERE province = '11' AND dt >= '2019-01-01' AND dt < '2021-01-01'
"""

STATION_CODE_SAFE_MIGRATION = f"""
SELECT old_station, old_machine, {sql.station("old_station")} AS new_station,
    CASE WHEN regexp_full_match(old_machine, '11[0-9]{{6}}01') THEN left(old_machine, 8)
        WHEN regexp_full_match(old_machine, '[0-9]{{6}}01') AND old_machine NOT LIKE '11%'
            THEN '11' || left(old_machine, 6)
        ELSE old_machine END AS new_machine,
    n_rows,
    new_station IS DISTINCT FROM old_station OR new_machine IS DISTINCT FROM old_machine AS changed
FROM (
    SELECT station_id AS old_station, machine_id AS old_machine, count(*) AS n_rows
    FROM d2_sell WHERE province = '11' GROUP BY ALL
)
"""

SQL_FILE_EXPORT = """
SELECT s_province, cp_play_mode, count(*) AS n_lines, sum(cs_ticket_mark)::BIGINT AS tickets,
    sum(cs_ticket_price)::BIGINT AS sales
FROM cs_fact JOIN dim_station ON s_pk = cs_s_fk JOIN dim_play ON cp_pk = cs_cp_fk
GROUP BY ALL
"""

FILES_ARRIVED_BY_DAY = f"""
SELECT mtime::DATE AS run_date, folder, file_name, file_id, mtime, strlen(body) AS n_bytes,
    len([l FOR l IN string_split(body, chr(10)) IF l NOT IN ('', chr(13))]) AS n_lines,
    count(*) OVER rivals AS deliveries
FROM {sql.FEED_FILES}
WINDOW rivals AS (PARTITION BY mtime::DATE, folder, file_name)
QUALIFY row_number() OVER (rivals ORDER BY mtime DESC, file_id DESC) = 1
"""

FILES_ARRIVED_RECENTLY = f"""
SELECT run_time, file_id, folder, file_name, epoch(run_time - cut)::INT AS age_seconds,
    run_time > min(run_time) OVER (PARTITION BY file_id) AS taken_before
FROM (
    SELECT *, date_trunc('second', mtime) AS cut,
        time_bucket(INTERVAL 5 MINUTES, mtime) + to_minutes(unnest([-5, 0, 5, 10])) AS run_time
    FROM {sql.FEED_FILES}
)
WHERE cut > run_time - INTERVAL 5 MINUTES AND cut < run_time + INTERVAL 1 MINUTE
"""

_RULES = """rules AS (
    SELECT rule_no, (rule ->> '_c0')::BIGINT AS code, rule ->> 'cp_play_mode' AS label,
        regexp_extract(label, '[$]([^$]*)$', 1) AS phrase
    FROM (
        SELECT unnest(listed) AS rule, generate_subscripts(listed, 1)::INT AS rule_no
        FROM (
            SELECT CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS listed
            FROM landed_files WHERE folder = '/rules' ORDER BY mtime DESC, file_id DESC LIMIT 1
        )
    )
)"""

PLAY_RULES_LOAD = f"""
WITH {_RULES}
SELECT *, (
    SELECT min(e.rule_no) FROM rules e WHERE e.rule_no < r.rule_no AND contains(r.phrase, e.phrase)
) AS shadowed_by
FROM rules r
"""

PLAY_CODE_LOOKUP = f"""
WITH {_RULES}
SELECT cp_pk, cp_play_mode,
    (SELECT first(code ORDER BY rule_no) FROM rules WHERE contains(cp_play_mode, phrase))
        AS first_code,
    (SELECT first(code ORDER BY length(phrase) DESC, rule_no) FROM rules
        WHERE contains(cp_play_mode, phrase)) AS longest_code,
    (SELECT count(*) FROM cs_fact WHERE cs_cp_fk = cp_pk) AS n_lines,
    (SELECT {sql.sum_or_zero_sql("cs_ticket_price")} FROM cs_fact WHERE cs_cp_fk = cp_pk) AS sales
FROM dim_play
"""

NATIONAL_TICKET_TABLE = f"""
SELECT '11' AS province, trasn AS serial, {sql.station("traagt")} AS station_id, indraw AS issue,
    {sql.parse_timestamp_sql("tratime")} AS sold_at, {sql.AMOUNT_YUAN} AS amount, iscancel <> 0 AS cancelled,
    {sql.GAME_CODE} AS game_code
FROM {sql.DISTINCT_TICKETS}
UNION ALL
SELECT '53', NULL, stationid, valid_issue, {sql.parse_timestamp_sql("sales_time")},
    2 * {sql.parse_whole_number_sql("ordernum")}, false, game_code
FROM yn_tickets
UNION ALL
SELECT '35', serial, agent_id, valid_issue, {sql.parse_timestamp_sql("sale_time")},
    2 * {sql.parse_whole_number_sql("bet_total")}, {sql.parse_whole_number_sql("cancel_flag")} <> 0, game_code
FROM (SELECT DISTINCT * FROM fj_tickets)
"""

TICKET_STATUS_UPSERT = f"""
SELECT game_code, serial, if(bool_or(flag <> 0), '1', '0') AS status,
    min(cancel_time) FILTER (flag <> 0 AND cancel_time <> '') AS cancel_time,
    min(etl_date) AS first_etl_date, max(etl_date) AS last_etl_date,
    2 * first(stakes ORDER BY etl_date DESC, stakes DESC) AS total_cost,
    first(agent_id ORDER BY etl_date DESC, stakes DESC, agent_id DESC NULLS LAST) AS station_id
FROM (
    SELECT *, {sql.parse_whole_number_sql("cancel_flag")} AS flag, {sql.parse_whole_number_sql("bet_total")} AS stakes FROM fj_tickets
)
WHERE serial <> '' AND flag IS NOT NULL AND stakes IS NOT NULL
GROUP BY ALL
"""

TERMINAL_TO_AUDIT_RUN = f"""
WITH {sql.with_draw_rows(sql.DISTINCT_TICKETS)},
ticket_facts AS (
    SELECT issue_pk AS cs_issue_fk, s_pk AS cs_s_fk, 1 AS cs_ticket_mark,
        total_cost::VARCHAR AS cs_total_price, bet_cost AS cs_ticket_price
    FROM draw_rows t
    JOIN dim_issue i ON i.game_code = t.game_code AND issue_no = valid_issue
    JOIN dim_station ON s_code = {sql.station("station_id")} || '01'
    WHERE status = '0' AND row_no NOT IN (SELECT row_no FROM boards WHERE cost >= 1000000000)
)
SELECT *, if(report_sales = ticket_price, 'true', 'false') AS result
FROM (
    SELECT f.*, sum(sales)::DECIMAL(28, 2) AS report_sales
    FROM ({fact_summary_sql("ticket_facts")}) f
    LEFT JOIN ({REPORT_SUMMARY_LOAD}) r ON {audit_join_condition("r", "f")}
    GROUP BY ALL
)
"""

TERMINAL_RANGE_RELOAD = f"""
WITH {sql.with_draw_rows(sql.DISTINCT_TICKETS)}
SELECT {sql.parse_timestamp_sql("t.tratime")}::DATE AS sale_date, t.game_code,
    CASE WHEN sale_date >= '2020-01-01' THEN '2020-01-20'
        WHEN sale_date >= '2019-12-12' THEN '2020-01-01' ELSE '2019-12-16' END AS dt,
    count(*) - count(d.row_no) AS rejected_rows, count(d.row_no) AS n_rows,
    {sql.sum_or_zero_sql("d.total_cost")} AS total_cost, {sql.sum_or_zero_sql("d.bet_cost")} AS bet_cost
FROM tickets t LEFT JOIN draw_rows d ON d.row_no = t.row_no
WHERE t.game_code IS NOT NULL
GROUP BY 1, 2
"""

INSTANT_FACT_LOAD = f"""
WITH moved AS (
    SELECT *, {sql.parse_timestamp_sql("jkp_date")} AS moved_at, {sql.parse_money_sql("jkp_cost")} AS cost
    FROM ({INSTANT_PACK_LOAD}) WHERE jkp_sold_type IN ('1', '3')
),
deciding AS (
    FROM moved WHERE jkp_code IS NOT NULL AND moved_at IS NOT NULL AND cost IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY jkp_code
        ORDER BY moved_at DESC, jkp_sold_type DESC, jkp_to_machine DESC NULLS LAST, cost DESC) = 1
)
SELECT jkp_code AS cs_ticket_code, 0 AS cs_index, 1 AS cs_ticket_mark, 1 AS cs_multiple_fk,
    cost::DECIMAL(28, 2) AS cs_total_price, floor(cost)::BIGINT AS cs_ticket_price,
    strftime(moved_at, '%Y%m%d')::INT AS cs_date_fk, strftime(moved_at, '%H%M')::INT AS cs_time_fk,
    coalesce((SELECT min(issue_pk) FROM dim_issue
        WHERE game_code = '64' AND issue_no = strftime(moved_at, '%Y%m%d')), -1) AS cs_issue_fk,
    coalesce((SELECT min(cp_pk) FROM dim_play WHERE game_code = '64'), -1) AS cs_cp_fk,
    coalesce((SELECT min(s_pk) FROM dim_station WHERE s_code = jkp_to_machine), -1) AS cs_s_fk
FROM deciding WHERE jkp_sold_type = '1'
"""

_SCREENED_FEEDS = f"""(
    SELECT '53' AS province, NULL::VARCHAR AS serial, stationid AS station_id, game_code, etl_date,
        valid_issue, {sql.parse_whole_number_sql("ordernum")} AS stakes, 0 AS flag, content AS bet_text,
        {sql.is_whole_number_sql("ordermethod")}
            AND (src_table <> 'sales_1' OR {sql.parse_timestamp_sql("sales_time")} IS NOT NULL) AS readable
    FROM yn_tickets
    UNION ALL
    SELECT '35', nullif(serial, ''), agent_id, game_code, etl_date, valid_issue,
        {sql.parse_whole_number_sql("bet_total")}, {sql.parse_whole_number_sql("cancel_flag")}, {sql.REPAIRED_BET_TEXT},
        {sql.is_whole_number_sql("serial_number")} AND {sql.is_whole_number_sql("bet_type")}
    FROM fj_tickets
)"""

PROVINCIAL_DAILY_RUN = f"""
WITH {sql.with_parsed_bets(_SCREENED_FEEDS)},
screened AS (
    SELECT *, coalesce(decodes AND readable AND stakes + flag >= 0
        AND {sql.is_whole_number_sql("valid_issue")}, false) AS loadable
    FROM tickets
),
fated AS (
    SELECT *, CASE WHEN NOT loadable THEN 'rejected' WHEN flag <> 0 THEN 'cancelled'
        WHEN EXISTS (FROM screened c WHERE c.loadable AND c.flag <> 0 AND c.serial = t.serial
            AND c.game_code = t.game_code) THEN 'withdrawn'
        WHEN row_no IN (SELECT row_no FROM pieces WHERE cost >= 1000000000) THEN 'rejected'
        ELSE 'kept' END AS fate,
        EXISTS (FROM dim_issue i WHERE i.game_code = t.game_code AND issue_no = valid_issue)
            AND EXISTS (FROM dim_station WHERE s_code = station_id) AS keyed
    FROM screened t
)
SELECT province, etl_date, game_code, count(*) AS raw_rows,
    count(*) FILTER (fate = 'cancelled') AS cancelled_rows,
    count(*) FILTER (fate = 'withdrawn') AS withdrawn_rows,
    count(*) FILTER (fate = 'kept') AS tickets,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    {sql.sum_or_zero_sql("bet_count", "fate = 'kept'")} AS n_lines,
    {sql.sum_or_zero_sql("2 * stakes", "fate = 'kept'")}::DECIMAL(28, 2) AS total_price,
    {sql.sum_or_zero_sql("bet_cost", "fate = 'kept'")}::DECIMAL(28, 2) AS ticket_price,
    {sql.sum_or_zero_sql("bet_count", "fate = 'kept' AND NOT keyed")} AS unkeyed_lines
FROM fated GROUP BY ALL
"""
