"""DuckDB SQL equivalents of the exact reports over the warehouse tables, for cross-checking."""

from __future__ import annotations

from drawledger.functions import duckdb_sql as sql
from drawledger.quality.duckdb_sql import PACK_MOVES

_SALES = f"{sql.sum_or_zero_sql('cs_ticket_price')} AS sales"
_TICKETS = f"{sql.sum_or_zero_sql('cs_ticket_mark')} AS tickets"

BOARD_DECODE = f"""
WITH {sql.with_boards(sql.DISTINCT_TICKETS)}
SELECT trasn AS serial, game_code, slot,
    (row_number() OVER (PARTITION BY row_no ORDER BY slot) - 1)::INT AS bet_index,
    bettype, numbers, cp_pk, times, total_num, cost AS total_cost
FROM boards
"""


def _extract_labelled_value(label: str) -> str:
    values = f"[p[{len(label) + 2}:] FOR p IN pieces IF starts_with(p, '{label}:')]"
    return f"nullif({values}[1], 'null')"


BOARD_TEXT_ROUND_TRIP = f"""
SELECT serial, slot, board_text, {_extract_labelled_value("bettyp")} AS bettype,
    {_extract_labelled_value("multiple")} AS multiple, {_extract_labelled_value("system")} AS system_flag,
    {_extract_labelled_value("board")} AS numbers
FROM (
    SELECT trasn AS serial, slot,
        'bettyp:' || bettype || ';multiple:' || coalesce(multiple, 'null') || ';system:'
            || coalesce(system_flag, 'null') || ';board:' || coalesce(numbers, 'null')
            AS board_text,
        string_split(board_text, ';') AS pieces
    FROM {sql.slots("terminal_tickets")}
)
"""

BET_TEXT_DECODE = f"""
WITH {sql.with_parsed_bets(sql.PROVINCIAL_TICKETS)}
SELECT province, serial, station_id, game_code, bet_index, piece, cp_pk, times, total_num,
    cost AS total_cost
FROM pieces
"""

MULTI_DRAW_CALENDAR_EXPAND = f"""
SELECT trasn AS serial, game_code, indraw AS sell_issue, step::INT AS step,
    calendar[list_position(calendar, indraw) + step] AS valid_issue,
    yuan // draws + if(step = 0, yuan % draws, 0) AS total_cost
FROM (
    SELECT *, {sql.AMOUNT_YUAN} AS yuan, unnest(range(draws)) AS step
    FROM {sql.DISTINCT_TICKETS} JOIN (
        SELECT game_code, list(issue_no ORDER BY sale_end, issue_pk) AS calendar
        FROM dim_issue GROUP BY game_code
    ) ON game_code = {sql.GAME_CODE}
    WHERE {sql.IS_VALID_AMOUNT} AND draws BETWEEN 2 AND 100 AND list_contains(calendar, indraw)
)
"""


def _build_choices_cte(predicate: str) -> str:
    """Build the ``choices`` CTE: all first-zone combinations of boards matching ``predicate``."""
    return f"""RECURSIVE {sql.with_boards(sql.DISTINCT_TICKETS)},
chosen_boards AS MATERIALIZED (
    SELECT *, [string_split(z, ' ') FOR z IN string_split(numbers, '$')] AS zones
    FROM boards WHERE decodes AND {predicate}
),
partial(row_no, slot, wanted, chosen, rest) AS (
    SELECT row_no, slot, pick, []::VARCHAR[], zones[1] FROM chosen_boards
    UNION ALL
    SELECT row_no, slot, wanted - 1, list_append(chosen, rest[place]), rest[place + 1:]
    FROM (SELECT *, unnest(range(1, len(rest) - wanted + 2)) AS place FROM partial WHERE wanted > 0)
),
choices AS (FROM partial JOIN chosen_boards USING (row_no, slot) WHERE wanted = 0)"""


SYSTEM_BET_EXPAND = f"""
WITH {_build_choices_cte("total_num > 1")}
SELECT trasn AS serial, game_code, slot, times,
    concat_ws('$', array_to_string(chosen, ' '), extra, unnest(coalesce(zones[3], [NULL]))) AS line
FROM (SELECT *, unnest(coalesce(zones[2], [NULL])) AS extra FROM choices)
"""

_DIGIT_BETS = f"""traprod = '9' AND iscancel = 0 AND {sql.is_whole_number_sql("indraw")}
    AND draws BETWEEN 1 AND 100 AND pick = 3 AND regexp_full_match(numbers, '[0-9]( [0-9])*')"""
DIGIT_GAME_EXPOSURE = f"""
WITH {_build_choices_cte(_DIGIT_BETS)}
SELECT issue, outcome, {sql.sum_or_zero_sql("times", "bettype = '2000'")} AS straight_units,
    {sql.sum_or_zero_sql("times", "bettype <> '2000'")} AS group_units
FROM (SELECT chosen, bettype, times, indraw::BIGINT + unnest(range(draws)) AS issue FROM choices)
JOIN (SELECT printf('%03d', n) AS outcome FROM range(1000) results(n))
    ON list_sort(string_split(outcome, '')) = list_sort(chosen)
WHERE bettype <> '2000' OR outcome = array_to_string(chosen, '')
GROUP BY ALL
"""

NUMBER_POPULARITY = f"""
SELECT game_code, valid_issue, zone_no, number, count(*) AS bets, {sql.sum_or_zero_sql("times")} AS multiples,
    (rank() OVER (PARTITION BY game_code, valid_issue, zone_no ORDER BY bets DESC))::INT
        AS popularity
FROM (
    SELECT *, unnest(list_distinct(string_split(zone_text, ' ')::INT[])) AS number
    FROM (
        SELECT game_code, valid_issue, times, unnest(string_split(bet_number, '$')) AS zone_text,
            generate_subscripts(string_split(bet_number, '$'), 1)::INT AS zone_no
        FROM {sql.STORED_BETS}
        WHERE {sql.IS_LIVE} AND valid_issue <> '' AND {sql.is_well_formed_sql("bet_number")}
    )
)
GROUP BY game_code, valid_issue, zone_no, number
"""

SALES_CUBE = f"""
SELECT grouping(playmode, province, draw_month, price_level)::INT AS rolled_up,
    playmode, province, draw_month, price_level, count(*) AS n_lines, {_TICKETS},
    {sql.sum_money_sql("cs_total_price")} AS total_price, {_SALES},
    count(DISTINCT cs_s_fk) AS stations
FROM (
    SELECT *, issue_playmode AS playmode, s_province AS province,
        left(issue_dayofyear, 8) AS draw_month, cs_pl_fk AS price_level
    FROM cs_fact JOIN dim_issue ON issue_pk = cs_issue_fk JOIN dim_station ON s_pk = cs_s_fk
)
GROUP BY CUBE (playmode, province, draw_month, price_level) HAVING count(*) > 0
"""

PLAY_FAMILY_SALES = f"""
SELECT *, sales / nullif(sum(sales) OVER (PARTITION BY game_code), 0) AS game_share
FROM (
    SELECT p.game_code, left(string_split(cp_play_mode, '-')[2], -2) AS family,
        count(*) AS n_lines, count(DISTINCT cp_pk) AS plays, {_SALES}
    FROM cs_fact JOIN dim_play p ON cp_pk = cs_cp_fk GROUP BY ALL
)
"""

DRAW_SALES_TREND = f"""
SELECT game_code, issue_no, tickets, sales, lag(sales) OVER draws AS previous_sales,
    (sales - previous_sales) / nullif(previous_sales, 0) AS growth,
    avg(sales) OVER (draws ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS mean_previous_5
FROM (SELECT cs_issue_fk, {_TICKETS}, {_SALES} FROM cs_fact GROUP BY ALL)
JOIN dim_issue ON issue_pk = cs_issue_fk
WINDOW draws AS (PARTITION BY game_code ORDER BY sale_end, issue_pk)
"""

SALES_BEFORE_CLOSE = f"""
SELECT *, sum(sales) OVER (game ORDER BY hours_to_close DESC) / nullif(sum(sales) OVER game, 0)
    AS sold_share
FROM (
    SELECT game_code, cs_to_fk AS hours_to_close, count(*) AS n_lines, {_TICKETS}, {_SALES}
    FROM cs_fact WHERE cs_to_fk >= 0 GROUP BY ALL
)
WINDOW game AS (PARTITION BY game_code)
"""

ADVANCE_SALES_BALANCE = f"""
WITH lines AS (
    SELECT i.game_code, cs_ticket_price AS price, (sale_end - INTERVAL 1 SECOND)::DATE AS draw_day,
        try_strptime(cs_date_fk::VARCHAR, '%Y%m%d')::DATE AS sale_day
    FROM cs_fact JOIN dim_issue i ON issue_pk = cs_issue_fk
    WHERE cs_date_fk BETWEEN 10000000 AND 99999999 AND sale_day IS NOT NULL
)
SELECT *, sum(sold - drawn) OVER (PARTITION BY game_code ORDER BY balance_date)::BIGINT AS balance
FROM (
    SELECT game_code, balance_date, {sql.sum_or_zero_sql("taken")} AS sold, {sql.sum_or_zero_sql("held")} AS drawn
    FROM (
        SELECT game_code, sale_day AS balance_date, price AS taken, 0 AS held FROM lines
        UNION ALL SELECT game_code, draw_day, 0, price FROM lines
    )
    GROUP BY ALL
)
"""

TOP_STATIONS = f"""
SELECT s_province, (row_number() OVER (area ORDER BY sales DESC, s_code))::INT AS place, s_code,
    s_city, sales, tickets, sales / nullif(sum(sales) OVER area, 0) AS area_share
FROM (SELECT cs_s_fk, {_SALES}, {_TICKETS} FROM cs_fact GROUP BY ALL)
JOIN dim_station ON s_pk = cs_s_fk
WINDOW area AS (PARTITION BY s_province)
QUALIFY place <= 10
"""

STATION_DAYS_CTE = f"""days AS (
    SELECT station, sold_at::DATE AS sale_date, count(*) AS tickets, {sql.sum_or_zero_sql("amount")} AS sales
    FROM {sql.STATION_SALES} GROUP BY ALL
)"""

STATION_DAILY_SALES = f"""
WITH {STATION_DAYS_CTE}
SELECT c.station, c.sale_date, {sql.sum_or_zero_sql("tickets", "d.sale_date = c.sale_date")} AS tickets,
    {sql.sum_or_zero_sql("sales", "d.sale_date = c.sale_date")} AS sales,
    {sql.sum_or_zero_sql("sales", "d.sale_date > c.sale_date - 7")} AS sales_7d,
    {sql.sum_or_zero_sql("sales")} AS sales_to_date
FROM (
    SELECT station,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM days GROUP BY station
) c JOIN days d ON d.station = c.station AND d.sale_date <= c.sale_date
GROUP BY ALL
"""

STATION_DAY_OUTLIERS = f"""
WITH {STATION_DAYS_CTE},
levels AS (
    SELECT station, median(tickets) AS median_tickets FROM days GROUP BY ALL HAVING count(*) >= 7
),
spreads AS (
    SELECT station, median_tickets, median(abs(tickets - median_tickets)) AS spread
    FROM days JOIN levels USING (station) GROUP BY ALL
)
SELECT station, sale_date, tickets, median_tickets, spread,
    (tickets - median_tickets) / greatest(spread, 1) AS score
FROM days JOIN spreads USING (station) WHERE abs(score) > 6
"""

AUDIT_TICKET_SAMPLE = f"""
SELECT station, trasn, md5('audit:' || trasn) AS lot,
    (row_number() OVER (PARTITION BY station ORDER BY lot, trasn))::INT AS sample_no,
    count(*) OVER (PARTITION BY station) AS station_serials,
    station_serials / least(station_serials, 10) AS weight
FROM (
    SELECT DISTINCT {sql.station("traagt")} AS station, trasn
    FROM terminal_tickets WHERE trasn <> '' AND traagt <> ''
)
QUALIFY sample_no <= 10
"""

OPERATOR_CANCEL_RATES = f"""
WITH sold AS (
    SELECT agent_id, operator_id, bool_or(cancels) AS is_cancelled,
        bool_or(cancels AND {sql.parse_timestamp_sql("cancel_time")}
            > {sql.parse_timestamp_sql("sale_time")} + INTERVAL 600 SECONDS) AS is_slow
    FROM (SELECT *, {sql.parse_whole_number_sql("cancel_flag")} <> 0 AS cancels FROM fj_tickets)
    WHERE serial <> '' AND agent_id <> '' AND cancels IS NOT NULL
    GROUP BY agent_id, operator_id, game_code, serial
)
SELECT agent_id, operator_id, count(*) AS tickets, count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_slow) AS slow, cancelled / tickets AS cancel_rate,
    cancel_rate / (SELECT nullif(avg(is_cancelled::INT), 0) FROM sold) AS rate_ratio
FROM sold GROUP BY agent_id, operator_id
"""

STATION_SUCCESSOR_RESOLVE = f"""
WITH RECURSIVE links AS (
    SELECT s_pk AS node, s_successor_pk AS successor FROM dim_station
    WHERE s_successor_pk IN (SELECT s_pk FROM dim_station)
),
walks(s_pk, reached, path) AS (
    SELECT s_pk, s_pk, [s_pk] FROM dim_station
    UNION ALL
    SELECT s_pk, successor, list_append(path, successor)
    FROM walks JOIN links ON node = reached WHERE NOT list_contains(path, successor)
)
SELECT s_pk, reached AS final_pk, (len(path) - 1)::INT AS hops, reached IS NULL AS in_loop,
    coalesce(sales, 0) AS own_sales,
    if(in_loop, NULL, sum(own_sales) OVER (PARTITION BY reached))::BIGINT AS line_sales
FROM dim_station
LEFT JOIN (FROM walks ANTI JOIN links ON node = reached) USING (s_pk)
LEFT JOIN (SELECT cs_s_fk, {_SALES} FROM cs_fact GROUP BY ALL) ON cs_s_fk = s_pk
"""

INSTANT_NET_SALES = f"""
SELECT sale_date, product,
    (SELECT '即开型-' || min(gamename) FROM instant_games
        WHERE list_name = 'master' AND traprod = product) AS game_label,
    count(*) FILTER (settletype = '1') AS issued_packs,
    count(*) FILTER (settletype = '3') AS returned_packs,
    sum(if(settletype = '1', worth, -worth))::DECIMAL(28, 2) AS net_sales
FROM (
    SELECT *, {sql.parse_timestamp_sql("tratime")}::DATE AS sale_date, {sql.parse_money_sql("wageramt")} AS worth
    FROM (SELECT DISTINCT * FROM pack_sales)
)
WHERE settletype IN ('1', '3') AND sale_date IS NOT NULL AND worth IS NOT NULL
GROUP BY sale_date, product
"""

PACK_STOCK_BY_HOLDER = f"""
SELECT totraagt AS holder, product, count(*) AS packs, {sql.sum_money_sql("wageramt")} AS stock_value,
    min(moved_at) AS oldest_receipt
FROM (
    FROM {PACK_MOVES}
    QUALIFY row_number() OVER (PARTITION BY batchnumber, unit ORDER BY moved_at DESC,
        totraagt DESC NULLS LAST, product DESC NULLS LAST, wageramt DESC NULLS LAST) = 1
)
GROUP BY ALL
"""
