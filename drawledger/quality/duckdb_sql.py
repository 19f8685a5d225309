"""The data checks in DuckDB SQL over the warehouse tables, for cross-checking."""

from __future__ import annotations

from drawledger.functions import duckdb_sql as sql

TICKET_FINGERPRINT = f"""
SELECT {sql.TICKET_ID} AS id, trasn AS serial, copies
FROM (SELECT *, count(*) AS copies FROM terminal_tickets GROUP BY ALL)
"""

TERMINAL_REJECTS = f"""
WITH {sql.with_boards("(SELECT *, count(*) AS copies FROM terminal_tickets GROUP BY ALL)")}
SELECT trasn, tratime, traagt, traprod, copies, reason,
    if(reason = 'board', bad_slot, NULL) AS bad_slot,
    if(reason = 'board', bad_numbers, NULL) AS bad_numbers
FROM (
    SELECT *, CASE WHEN game_code IS NULL THEN 'product'
        WHEN NOT {sql.is_whole_number_sql("indraw")} THEN 'issue' WHEN NOT {sql.IS_VALID_AMOUNT} THEN 'amount'
        WHEN traprod = '9' AND coalesce(draws, 0) NOT BETWEEN 1 AND 100 THEN 'draws'
        WHEN bet_count IS NULL THEN 'no_board' WHEN NOT decodes THEN 'board' END AS reason
    FROM tickets
)
WHERE reason IS NOT NULL
"""

TICKET_AMOUNT_CHECK = f"""
WITH {sql.with_boards(sql.DISTINCT_TICKETS)}
SELECT trasn, traprod, draws, nbrbrds, if(traamt = 0, 0, traamt)::DOUBLE AS amount,
    draws * bet_cost AS expected_amount, bet_count AS filled_slots,
    coalesce(amount = expected_amount, false) AS amount_ok,
    coalesce(nbrbrds = bet_count, false) AS boards_ok
FROM tickets
WHERE decodes AND draws BETWEEN 1 AND 100 AND NOT (amount_ok AND boards_ok)
"""

MULTI_DRAW_REMAINDER = f"""
SELECT indraw, count(*) AS tickets, {sql.sum_or_zero_sql("draws")} AS draw_rows,
    {sql.sum_or_zero_sql("yuan")} AS amount, {sql.sum_or_zero_sql("yuan // draws * draws")} AS spread,
    amount - spread AS remainder, count(*) FILTER (yuan % draws > 0) AS uneven_tickets
FROM (SELECT *, {sql.AMOUNT_YUAN} AS yuan FROM {sql.DISTINCT_TICKETS})
WHERE traprod = '9' AND yuan IS NOT NULL AND draws BETWEEN 2 AND 100
GROUP BY indraw
"""

MULTI_DRAW_ISSUE_DRIFT = f"""
WITH {sql.with_draw_rows(sql.DISTINCT_TICKETS)}
SELECT valid_issue AS stored_issue, calendar[list_position(calendar, indraw) + step] AS true_issue,
    count(*) AS tickets, {sql.sum_or_zero_sql("bet_cost")} AS bet_cost,
    if(true_issue IS NULL, 'beyond_calendar', 'misfiled') AS finding
FROM draw_rows JOIN (
    SELECT game_code, list(issue_no ORDER BY sale_end, issue_pk) AS calendar
    FROM dim_issue GROUP BY game_code
) USING (game_code)
WHERE n > 1 AND iscancel = 0 AND list_contains(calendar, indraw)
    AND stored_issue IS DISTINCT FROM true_issue
GROUP BY ALL
"""

SERIAL_CONFLICTS = f"""
WITH beyond_cancel AS (
    SELECT trasn FROM (SELECT DISTINCT * EXCLUDE (iscancel, ismancan) FROM terminal_tickets)
    GROUP BY trasn HAVING count(*) > 1
),
beyond_amount AS (
    SELECT trasn FROM (SELECT DISTINCT * EXCLUDE (iscancel, ismancan, traamt) FROM terminal_tickets)
    GROUP BY trasn HAVING count(*) > 1
)
SELECT trasn, {sql.sum_or_zero_sql("copies")} AS n_rows, count(*) AS n_versions,
    count(*) FILTER (iscancel = 0) AS live_versions,
    CASE WHEN trasn IN (FROM beyond_amount) THEN 'other'
        WHEN trasn IN (FROM beyond_cancel) THEN 'amount' ELSE 'cancel' END AS kind,
    min({sql.AMOUNT_YUAN}) AS low_amount, max({sql.AMOUNT_YUAN}) AS high_amount
FROM (SELECT *, count(*) AS copies FROM terminal_tickets WHERE trasn <> '' GROUP BY ALL)
GROUP BY trasn HAVING count(*) > 1
"""

SALES_OUTSIDE_WINDOW = f"""
SELECT trasn, traagt, t.game_code, indraw, sold_at,
    if(sold_at >= i.sale_end, 'after_close', 'before_open') AS finding,
    floor(epoch(if(sold_at >= i.sale_end, sold_at - i.sale_end, i.sale_start - sold_at)))::BIGINT
        AS seconds_outside,
    (SELECT arg_min(o.issue_no, o.issue_pk) FROM dim_issue o
        WHERE o.game_code = t.game_code AND o.sale_start <= sold_at AND sold_at < o.sale_end)
        AS open_issue
FROM (
    SELECT *, {sql.GAME_CODE} AS game_code, {sql.parse_timestamp_sql("tratime")} AS sold_at
    FROM {sql.DISTINCT_TICKETS} WHERE iscancel = 0
) t JOIN dim_issue i ON i.game_code = t.game_code AND i.issue_no = indraw
WHERE sold_at >= i.sale_end OR sold_at < i.sale_start
"""

BET_MAPS_CHECK = f"""
SELECT id, serial, province, dt, game_code, valid_issue, total_cost,
    CASE WHEN n_bets = 0 THEN 'no_bets' WHEN NOT keys_ok THEN 'bad_keys'
        WHEN NOT sound THEN 'bad_value'
        WHEN list_bool_or([
            total_cost_map[k]::BIGINT <> 2 * times_map[k]::BIGINT * total_num_map[k]::BIGINT
            FOR k IN map_keys(play_type_map)]) THEN 'bet_cost'
        WHEN total_cost IS DISTINCT FROM map_cost THEN 'ticket_cost' END AS reason,
    map_cost
FROM (
    SELECT *, CASE WHEN sound THEN list_sum(map_values(total_cost_map)::BIGINT[])::BIGINT END
        AS map_cost
    FROM {sql.VALIDATED_MAPS}
)
WHERE reason IS NOT NULL
"""

FEED_AMOUNT_BALANCE = f"""
WITH {sql.with_parsed_bets(sql.PROVINCIAL_TICKETS)}
SELECT province, etl_date, game_code, count(*) AS n_rows,
    count(*) FILTER (NOT checkable) AS unchecked_rows,
    {sql.sum_or_zero_sql("declared", "checkable")} AS declared_cost,
    {sql.sum_or_zero_sql("bet_cost", "checkable")} AS decoded_cost,
    count(*) FILTER (checkable AND declared <> bet_cost) AS differing_rows
FROM (
    SELECT *, 2 * {sql.parse_whole_number_sql("stakes")} AS declared,
        declared IS NOT NULL AND coalesce(decodes, false) AS checkable
    FROM tickets
)
GROUP BY ALL
"""


def _rejects(
    province: str, tickets: str, stakes: str, numbers: str, more: str = ""
) -> str:
    tests = " ".join(
        f"WHEN NOT {sql.is_whole_number_sql(name)} THEN '{name}'"
        for name in numbers.split()
    )
    return f"""(
    WITH {sql.with_parsed_bets(tickets)}
    SELECT '{province}' AS province, etl_date,
        CASE {tests} {more} WHEN decodes IS NOT true THEN text_column END AS reason,
        count(*) AS n_rows, 2 * {sql.sum_or_zero_sql(sql.parse_whole_number_sql(stakes))} AS declared_cost
    FROM tickets WHERE reason IS NOT NULL GROUP BY ALL
)"""


_YUNNAN_REJECTS = _rejects(
    "53",
    "(SELECT *, content AS bet_text, 'content' AS text_column FROM yn_tickets)",
    "ordernum",
    "ordermethod ordernum valid_issue",
    f"WHEN src_table = 'sales_1' AND {sql.parse_timestamp_sql('sales_time')} IS NULL THEN 'sales_time'",
)
_FUJIAN_REJECTS = _rejects(
    "35",
    f"(SELECT *, {sql.REPAIRED_BET_TEXT} AS bet_text, 'bet_number' AS text_column FROM fj_tickets)",
    "bet_total",
    "cancel_flag serial_number bet_type bet_total valid_issue",
)
FEED_REJECT_SUMMARY = f"{_YUNNAN_REJECTS} UNION ALL {_FUJIAN_REJECTS}"

STATION_COUNTER_GAPS = f"""
SELECT agent_id, counter + 1 AS gap_start, lead(counter) OVER rising - 1 AS gap_end,
    gap_end - counter AS missing, latest AS time_before, lead(earliest) OVER rising AS time_after
FROM (
    SELECT agent_id, {sql.parse_whole_number_sql("serial_number")} AS counter,
        min({sql.parse_timestamp_sql("sale_time")}) AS earliest, max({sql.parse_timestamp_sql("sale_time")}) AS latest
    FROM fj_tickets WHERE agent_id <> '' AND counter IS NOT NULL GROUP BY ALL
)
WINDOW rising AS (PARTITION BY agent_id ORDER BY counter)
QUALIFY missing > 0
"""

LATE_LOAD_REPORT = rf"""
SELECT *, sum(n_rows) OVER (same_day ORDER BY days_late) / sum(n_rows) OVER same_day
    AS complete_share
FROM (
    SELECT province, sale_date, (load_day - sale_date - 1)::INT AS days_late, count(*) AS n_rows,
        2 * {sql.sum_or_zero_sql(sql.parse_whole_number_sql("stakes"))} AS amount
    FROM (
        SELECT *, {sql.parse_timestamp_sql("sale_time")}::DATE AS sale_date,
            try_cast(etl_date AS DATE) AS load_day
        FROM {sql.PROVINCIAL_TICKETS} WHERE regexp_full_match(etl_date, '\d\d\d\d-\d\d-\d\d')
    )
    WHERE days_late IS NOT NULL GROUP BY ALL
)
WINDOW same_day AS (PARTITION BY province, sale_date)
"""

STAR_CONTROL_TOTALS = f"""
SELECT etl_date, game_code, count(*) AS n_lines, count(*) FILTER (kept) AS kept_lines,
    {sql.sum_or_zero_sql("cs_ticket_mark", "kept")} AS tickets,
    {sql.sum_money_sql("cs_total_price", "kept")} AS total_price,
    {sql.sum_or_zero_sql("cs_ticket_price", "kept")} AS ticket_price,
    count(*) FILTER (kept AND coalesce(cs_ticket_pl_fk, '') NOT IN ('1', '2', '3', '4', '5', '6'))
        AS no_level_lines
FROM (
    SELECT *, cs_issue_fk IN (SELECT issue_pk FROM dim_issue)
        AND cs_cp_fk IN (SELECT cp_pk FROM dim_play) AND cs_s_fk IN (SELECT s_pk FROM dim_station)
        AND cs_date_fk IN (
            SELECT strftime(DATE '2019-01-01' + n::INT, '%Y%m%d')::INT FROM range(731) days(n))
        AND cs_time_fk IN (SELECT n // 60 * 100 + n % 60 FROM range(1440) minutes(n))
        AND cs_multiple_fk BETWEEN 1 AND 999 AND cs_pl_fk BETWEEN 1 AND 6
        AND cs_to_fk BETWEEN 0 AND 999 AS kept
    FROM cs_fact
)
GROUP BY ALL
"""

FACT_ORPHAN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{column}' AS key_column, {column} AS key_value, count(*) AS n_lines,
    {sql.sum_or_zero_sql("cs_ticket_price")} AS sales, min(etl_date) AS first_etl_date,
    max(etl_date) AS last_etl_date
FROM cs_fact ANTI JOIN {dimension} ON {key} = {column} GROUP BY {column}
"""
    for column, dimension, key in (
        ("cs_issue_fk", "dim_issue", "issue_pk"),
        ("cs_issue_sell_fk", "dim_issue", "issue_pk"),
        ("cs_cp_fk", "dim_play", "cp_pk"),
        ("cs_s_fk", "dim_station", "s_pk"),
    )
)

FACT_TICKET_INTEGRITY = f"""
SELECT cs_ticket_code, cs_issue_fk, count(*) AS n_lines, {sql.sum_or_zero_sql("cs_ticket_mark")} AS marks,
    {sql.sum_or_zero_sql("cs_ticket_price")} AS line_total,
    {sql.sum_money_sql("cs_total_price")} AS stated_total,
    CASE WHEN count(DISTINCT cs_index) < n_lines THEN 'repeated_index'
        WHEN list_sort(list(cs_index::BIGINT)) <> range(n_lines) THEN 'missing_index'
        WHEN marks <> 1 THEN 'mark' WHEN stated_total <> line_total THEN 'total' END AS fault
FROM cs_fact WHERE cs_ticket_code <> ''
GROUP BY cs_ticket_code, cs_issue_fk HAVING fault IS NOT NULL
"""

FACT_KEY_AGREEMENT = f"""
SELECT game_code, key_column, count(*) FILTER (known) AS checked_lines,
    count(*) FILTER (known AND agrees IS NOT true) AS differing_lines
FROM (
    SELECT game_code,
        unnest(['cs_ticket_mark', 'cs_pl_fk', 'cs_ticket_pl_fk', 'cs_to_fk', 'issue'])
            AS key_column,
        unnest([true, cs_ticket_price IS NOT NULL, cost IS NOT NULL, lead_time IS NOT NULL,
            issue_no IS NOT NULL]) AS known,
        unnest([
            cs_ticket_mark = if(cs_index = 0, 1, 0),
            cs_pl_fk = {sql.price_level("cs_ticket_price")},
            cs_ticket_pl_fk = ({sql.price_level("cost")})::VARCHAR,
            cs_to_fk IN (if(lead_time < 0, -1, lead_time // 3600),
                if(lead_time < 59, -1, (lead_time - 59) // 3600)),
            issue = issue_no]) AS agrees
    FROM (
        SELECT f.*, issue_no, if(cs_index = 0, {sql.parse_money_sql("cs_total_price")}, NULL) AS cost,
            epoch(sale_end - try_strptime(
                if(cs_date_fk >= 10000000, printf('%d %04d', cs_date_fk, cs_time_fk), NULL),
                '%Y%m%d %H%M'))::BIGINT AS lead_time
        FROM cs_fact f LEFT JOIN dim_issue ON issue_pk = cs_issue_fk
    )
)
GROUP BY ALL
"""

PACK_VALUE_CHECK = f"""
SELECT batchnumber, unit, tratime, product, {sql.parse_money_sql("wageramt")}::DECIMAL(28, 2) AS stated_value,
    ({sql.parse_money_sql("price")}::DECIMAL(28, 2) * {sql.parse_whole_number_sql("piecesinunit")})::DECIMAL(28, 2)
        AS expected_value,
    (stated_value - expected_value)::DECIMAL(28, 2) AS difference,
    if(difference IS NULL, 'unreadable', 'differs') AS finding
FROM pack_sales JOIN (
    SELECT DISTINCT traprod, price, piecesinunit FROM instant_games WHERE list_name = 'size'
) ON traprod = product
WHERE difference IS DISTINCT FROM 0
"""

PACK_CATALOG_CHECK = f"""
SELECT product, pack_rows, count(*) FILTER (list_name = 'game') AS game_rows,
    count(*) FILTER (list_name = 'master') AS master_rows,
    count(*) FILTER (list_name = 'size') AS size_rows,
    pack_rows * game_rows * master_rows * size_rows AS pairings,
    CASE WHEN pairings = 0 THEN 'dropped' WHEN pairings > pack_rows THEN 'multiplied' ELSE 'ok' END
        AS effect,
    pack_value
FROM (
    SELECT product, count(*) AS pack_rows, {sql.sum_money_sql("wageramt")} AS pack_value
    FROM pack_sales GROUP BY product
) LEFT JOIN instant_games ON traprod = product
GROUP BY product, pack_rows, pack_value
"""

PACK_MOVES = f"""(
    SELECT *, {sql.parse_timestamp_sql("tratime")} AS moved_at FROM (SELECT DISTINCT * FROM pack_sales)
    WHERE batchnumber <> '' AND unit <> '' AND moved_at IS NOT NULL
)"""

PACK_CUSTODY_BREAKS = f"""
SELECT *, if(sender IS NULL OR expected_sender IS NULL, 'unknown', 'other_sender') AS finding
FROM (
    SELECT batchnumber, unit, (row_number() OVER history)::INT AS move_no, moved_at,
        fromtratrm AS sender, lag(totratrm) OVER history AS expected_sender,
        lag(moved_at) OVER history AS previous_at
    FROM {PACK_MOVES}
    WINDOW history AS (PARTITION BY batchnumber, unit
        ORDER BY moved_at, fromtratrm NULLS FIRST, totratrm NULLS FIRST)
)
WHERE move_no > 1 AND NOT coalesce(sender = expected_sender, false)
"""

_LOADED_PREDICATE = """coalesce(province IN ('53', '35')
    OR province = '11' AND valid_issue BETWEEN '2019001' AND '2020999', false)"""

DECODED_TO_FACT_RECONCILIATION = f"""
WITH both_sides AS (
    SELECT 'due' AS side, province, dt AS etl_date, game_code, serial AS code, bet_index,
        (bet_index = 0)::INT AS mark, bet_cost::BIGINT AS price,
        if(bet_index = 0, total_cost, 0)::DECIMAL(28, 2) AS ticket_total
    FROM {sql.STORED_BETS} WHERE {sql.IS_LIVE} AND {_LOADED_PREDICATE}
    UNION ALL
    SELECT 'fact', province, etl_date, game_code, cs_ticket_code, cs_index, cs_ticket_mark,
        cs_ticket_price, {sql.parse_money_sql("cs_total_price")}
    FROM feed_fact
    UNION ALL
    SELECT 'excluded', province, dt, game_code, NULL, NULL, NULL, NULL, NULL
    FROM {sql.VALIDATED_MAPS} WHERE {sql.IS_LIVE} AND NOT (sound AND {_LOADED_PREDICATE})
),
paired AS (
    SELECT *, count(*) FILTER (side = 'due') OVER line AS due,
        count(*) FILTER (side = 'fact') OVER line AS stored,
        row_number() OVER (PARTITION BY side, province, etl_date, game_code, code, bet_index, mark,
            price, ticket_total) AS nth
    FROM both_sides
    WINDOW line AS (
        PARTITION BY province, etl_date, game_code, code, bet_index, mark, price, ticket_total)
)
SELECT province, etl_date, game_code, count(*) FILTER (side = 'excluded') AS excluded_rows,
    count(*) FILTER (side = 'due') AS due_lines, {sql.sum_or_zero_sql("mark", "side = 'due'")} AS due_tickets,
    coalesce(sum(ticket_total) FILTER (side = 'due'), 0)::DECIMAL(28, 2) AS due_total,
    {sql.sum_or_zero_sql("price", "side = 'due'")}::DECIMAL(28, 2) AS due_sales,
    count(*) FILTER (side = 'fact') AS fact_lines,
    {sql.sum_or_zero_sql("mark", "side = 'fact'")} AS fact_tickets,
    coalesce(sum(ticket_total) FILTER (side = 'fact'), 0)::DECIMAL(28, 2) AS fact_total,
    {sql.sum_or_zero_sql("price", "side = 'fact'")}::DECIMAL(28, 2) AS fact_sales,
    count(*) FILTER (side = 'due' AND nth > stored) AS missing_lines,
    count(*) FILTER (side = 'fact' AND nth > due) AS surplus_lines,
    CASE WHEN missing_lines + surplus_lines = 0 THEN 'balanced' WHEN fact_lines = 0 THEN 'skipped'
        WHEN due_lines = 0 THEN 'no_source' WHEN bool_and(stored = 2 * due) THEN 'doubled'
        ELSE 'differs' END AS status
FROM paired GROUP BY 1, 2, 3
"""

DRAW_LOAD_COVERAGE = """
WITH covered AS (
    SELECT split_part(s_province, '$', 1) AS area, issue_pk, i.game_code, sale_end
    FROM cs_fact JOIN dim_issue i ON issue_pk = cs_issue_fk JOIN dim_station ON s_pk = cs_s_fk
    UNION
    SELECT if(provinceid = '40', '50', provinceid), issue_pk, game_code, sale_end
    FROM draw_reports JOIN dim_issue ON game_code = if(gameid = '01000', '64', gameid)
        AND issue_no = if(gameid = '01000', replace(datadate, '-', ''), drawnumber)
)
SELECT area, issue_pk, game_code, issue_no, sale_end,
    (SELECT max(c.sale_end) FROM covered c
        WHERE c.area = s.area AND c.game_code = s.game_code AND c.sale_end < d.sale_end)
        AS last_covered_end
FROM (SELECT DISTINCT area, game_code FROM covered) s JOIN dim_issue d USING (game_code)
WHERE sale_end <= '2020-01-13 00:00:00'
    AND NOT EXISTS (FROM covered c WHERE c.area = s.area AND c.issue_pk = d.issue_pk)
"""
