"""DuckDB SQL fragments for the warehouse's data formats.

Each package uses these fragments to reimplement its queries in its own ``duckdb_sql`` module, so
results can be cross-checked on another engine. The SQL is written for readability, not speed.
"""

from __future__ import annotations

from drawledger.schemas import TERMINAL_TICKETS, TICKET_FILE


def is_whole_number_sql(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '[0-9]{{1,9}}'), false)"


def parse_whole_number_sql(text: str) -> str:
    return f"(CASE WHEN {is_whole_number_sql(text)} THEN {text}::BIGINT END)"


def parse_money_sql(text: str) -> str:
    pattern = "[0-9]{1,9}([.][0-9]{1,2})?"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {text}::DECIMAL(18, 2) END)"


def parse_timestamp_sql(text: str) -> str:
    pattern = r"(19|2\d)\d\d[-/]\d\d[-/]\d\d \d\d:\d\d:[0-5]\d"
    formats = "['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']"
    parsed = f"try_strptime({text}, {formats})"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END)"


def is_well_formed_sql(numbers: str) -> str:
    zone_pattern = "[0-9]{1,2}( [0-9]{1,2}){0,19}"
    return f"regexp_full_match({numbers}, '{zone_pattern}([$]{zone_pattern}){{0,2}}')"


def station(code: str) -> str:
    return f"(CASE WHEN length({code}) = 6 THEN '11' || {code} ELSE {code} END)"


def price_level(amount: str) -> str:
    return f"""CASE WHEN {amount} >= 1000 THEN 6 WHEN {amount} >= 100 THEN 5
        WHEN {amount} >= 50 THEN 4 WHEN {amount} >= 20 THEN 3 WHEN {amount} >= 10 THEN 2
        WHEN {amount} >= 0 THEN 1 ELSE -1 END"""


def sum_or_zero_sql(value: str, condition: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::BIGINT"


def sum_money_sql(text: str, condition: str = "true") -> str:
    return f"coalesce(sum({parse_money_sql(text)}) FILTER ({condition}), 0)::DECIMAL(28, 2)"


IS_VALID_AMOUNT = "coalesce(traamt >= 0 AND traamt < 1000000000, false)"
AMOUNT_YUAN = f"(CASE WHEN {IS_VALID_AMOUNT} THEN floor(traamt)::BIGINT END)"
GAME_CODE = """(CASE traprod WHEN '12' THEN '10001' WHEN '9' THEN '10002' WHEN '8' THEN '10003'
    WHEN '22' THEN 'K880' END)"""
IS_GARBLED = """coalesce(game_code = '90016' AND play_serial_number = '6'
    AND starts_with(ltrim(bet_number, ' '), '20'), false)"""
REPAIRED_BET_TEXT = (
    f"(CASE WHEN {IS_GARBLED} THEN replace(bet_number, '^', '$') ELSE bet_number END)"
)
IS_LIVE = "(status = '0' OR status = '2' AND province <> '11')"
DISTINCT_TICKETS = "(SELECT DISTINCT * FROM terminal_tickets)"
FEED_FILES = "(FROM landed_files WHERE folder IN ('/feed/a', '/feed/b', '/feed/c'))"

_AMOUNT_TEXT = r"""(CASE
    WHEN isnan(traamt) THEN 'NaN'
    WHEN isinf(traamt) THEN if(traamt > 0, 'Infinity', '-Infinity')
    WHEN traamt = 0 THEN '0.0'
    WHEN abs(traamt::DOUBLE) >= 0.001 AND abs(traamt) < 1e7 THEN traamt::VARCHAR
    ELSE regexp_replace(
        [t FOR t IN [printf('%.' || p || 'E', traamt::DOUBLE) FOR p IN range(1, 9)]
            IF try_cast(t AS FLOAT) = traamt][1],
        'E\+?(-?)0?', 'E\1')
    END)"""
_ID_FIELDS = ", ".join(
    f"coalesce({_AMOUNT_TEXT if name == 'traamt' else name}::VARCHAR, 'null')"
    for name in TERMINAL_TICKETS.names
)
TICKET_ID = f"md5('[' || concat_ws(',', {_ID_FIELDS}) || ']')"

STATION_SALES = f"""(
    SELECT {station("traagt")} AS station, {parse_timestamp_sql("tratime")} AS sold_at, {AMOUNT_YUAN} AS amount,
        traprod
    FROM {DISTINCT_TICKETS}
    WHERE iscancel = 0 AND sold_at IS NOT NULL AND {IS_VALID_AMOUNT} AND traagt <> ''
)"""


def decode_bets_sql(bets: str) -> str:
    """Build a subquery adding decoded columns to rows of game_code, bettype, multiple, numbers."""
    return f"""(
    WITH checked AS (
        SELECT b.*, p.cp_pk AS play, p.pick,
            [len(string_split(z, ' ')) FOR z IN string_split(numbers, '$')] AS sizes,
            coalesce({parse_whole_number_sql("multiple")} BETWEEN 1 AND 999 AND {is_well_formed_sql("numbers")}
                AND sizes[1] >= p.pick, false) AS decodes
        FROM {bets} b LEFT JOIN dim_play p ON p.game_code = b.game_code AND p.bettype = b.bettype
    )
    SELECT *,
        CASE WHEN decodes THEN play END AS cp_pk,
        CASE WHEN decodes THEN multiple::INT END AS times,
        CASE WHEN decodes THEN (
            factorial(sizes[1]::INT) // factorial(pick) // factorial(sizes[1]::INT - pick)
            * coalesce(sizes[2], 1) * coalesce(sizes[3], 1))::BIGINT END AS total_num,
        2 * total_num * times AS cost
    FROM checked
)"""


def slots(tickets: str) -> str:
    """Build a subquery that unpivots tickets to one row per filled slot, keeping all columns."""
    union_sql = " UNION ALL ".join(
        f"SELECT *, {slot} AS slot, brd{slot}_1 AS bettype, brd{slot}_2 AS multiple,"
        f" brd{slot}_3 AS system_flag, brd{slot}_4 AS numbers FROM {tickets}"
        for slot in range(1, 6)
    )
    return f"(FROM ({union_sql}) WHERE bettype NOT IN ('', 'null'))"


def with_boards(tickets: str) -> str:
    """Build the CTEs ``boards`` (decoded slots) and ``tickets`` (with bet aggregates)."""
    return f"""
numbered AS MATERIALIZED (
    SELECT *, {GAME_CODE} AS game_code, row_number() OVER () AS row_no FROM {tickets}
),
boards AS {decode_bets_sql(slots("numbered"))},
tickets AS (
    FROM numbered LEFT JOIN (
        SELECT row_no, count(*)::INT AS bet_count, sum(cost)::BIGINT AS bet_cost,
            bool_and(decodes) AS decodes, string_agg(numbers, '^' ORDER BY slot) AS bet_numbers,
            min(slot) FILTER (NOT decodes) AS bad_slot,
            first(numbers ORDER BY slot) FILTER (NOT decodes) AS bad_numbers
        FROM boards GROUP BY row_no
    ) USING (row_no)
)"""


def with_draw_rows(tickets: str) -> str:
    """Extend :func:`with_boards` with ``draw_rows``: one row per valid ticket and stored draw."""
    return f"""{with_boards(tickets)},
draw_rows AS (
    SELECT *, trasn AS serial, traagt AS station_id, traagt || '01' AS machine_id,
        indraw AS sell_issue, tratime AS order_datetime, iscancel::VARCHAR AS status,
        if(traprod = '9', (indraw::BIGINT + step)::VARCHAR, indraw) AS valid_issue,
        {AMOUNT_YUAN} // n AS total_cost, total_cost // 2 AS order_num
    FROM (
        SELECT *, if(traprod = '9', draws, 1) AS n, unnest(range(n)) AS step
        FROM tickets
        WHERE decodes AND {is_whole_number_sql("indraw")} AND {IS_VALID_AMOUNT}
            AND (traprod <> '9' OR draws BETWEEN 1 AND 100)
    )
)"""


def with_parsed_bets(tickets: str) -> str:
    """Build the CTEs ``pieces`` (decoded bet_text) and ``tickets`` (with bet aggregates)."""
    return f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {tickets}),
written AS (
    SELECT *, string_split(piece, ':') AS parts, if(len(parts) = 3, parts[1], NULL) AS bettype,
        parts[2] AS multiple, parts[3] AS numbers
    FROM (
        SELECT *, unnest(listed) AS piece, generate_subscripts(listed, 1)::INT - 1 AS bet_index
        FROM (SELECT *, string_split(trim(bet_text, ' '), '^') AS listed FROM numbered)
    )
),
pieces AS {decode_bets_sql("written")},
tickets AS (
    FROM numbered LEFT JOIN (
        SELECT row_no, count(*)::INT AS bet_count, sum(cost)::BIGINT AS bet_cost,
            bool_and(decodes) AS decodes,
            string_agg(numbers, '^' ORDER BY bet_index) AS bet_numbers,
            string_agg(cp_pk, '^' ORDER BY bet_index) AS play_types
        FROM pieces GROUP BY row_no
    ) USING (row_no)
)"""


PROVINCIAL_TICKETS = f"""(
    SELECT '53' AS province, NULL::VARCHAR AS serial, stationid AS station_id, game_code, etl_date,
        sales_time AS sale_time, ordernum AS stakes, content AS bet_text
    FROM yn_tickets
    UNION ALL
    SELECT '35', serial, agent_id, game_code, etl_date, sale_time, bet_total, {REPAIRED_BET_TEXT}
    FROM fj_tickets
)"""

_TEXT_MAPS = ("play_type_map", "bet_number_map")
_NUMBER_MAPS = ("times_map", "total_num_map", "total_cost_map")
_KEYS_OK = " AND ".join(
    f"list_sort(map_keys({name})) = list_sort([i::VARCHAR FOR i IN range(n_bets)])"
    for name in _TEXT_MAPS + _NUMBER_MAPS
)
_VALUES_OK = " AND ".join(
    [f"list_count(map_values({name})) = n_bets" for name in _TEXT_MAPS]
    + [
        f"list_bool_and([{is_whole_number_sql('v')} FOR v IN map_values({name})])"
        for name in _NUMBER_MAPS
    ]
)
VALIDATED_MAPS = f"""(
    SELECT *, coalesce({_KEYS_OK}, false) AS keys_ok,
        coalesce(n_bets > 0 AND keys_ok AND {_VALUES_OK}, false) AS sound
    FROM (SELECT *, coalesce(cardinality(play_type_map), 0)::BIGINT AS n_bets FROM d2_sell)
)"""
STORED_BETS = f"""(
    SELECT *, key::INT AS bet_index, play_type_map[key] AS play_type,
        bet_number_map[key] AS bet_number, times_map[key]::INT AS times,
        total_num_map[key]::INT AS total_num, total_cost_map[key]::INT AS bet_cost
    FROM (SELECT *, unnest(map_keys(play_type_map)) AS key FROM {VALIDATED_MAPS} WHERE sound)
)"""

_FIELD_TYPES = {"int": "-?[0-9]{1,9}", "decimal(18,2)": "-?[0-9]{1,9}([.][0-9]{1,2})?"}
_FIELDS = [
    (pos, field.name, field.dataType.simpleString())
    for pos, field in enumerate(TICKET_FILE, 1)
]
_NUMBERS_OK = " AND ".join(
    f"regexp_full_match(fields[{pos}], '({_FIELD_TYPES[data_type]})?')"
    for pos, _, data_type in _FIELDS
    if data_type in _FIELD_TYPES
)
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN outcome = 'loaded' THEN nullif(fields[{pos}], '')::{data_type} END AS {name}"
    for pos, name, data_type in _FIELDS
)
FILE_LINES = rf"""(
    SELECT *, {_TYPED_FIELDS}
    FROM (
        SELECT *, string_split(line, ',') AS fields,
            CASE WHEN len(fields) <> 34 THEN 'field_count' WHEN {_NUMBERS_OK} THEN 'loaded'
                ELSE 'bad_number' END AS outcome
        FROM (
            SELECT file_id, folder, file_name, generate_subscripts(parts, 1)::INT AS line_no,
                regexp_replace(unnest(parts), '\r$', '') AS line
            FROM (SELECT *, string_split(body, chr(10)) AS parts FROM {FEED_FILES})
        )
        WHERE line <> ''
    )
)"""
