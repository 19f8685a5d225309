"""Schema definitions for the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from drawledger.games import BOARD_SLOTS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
LOCAL_TIME = TimestampNTZType()

# Column name templates for one board slot: bet type, multiple, system flag, numbers.
SLOT_COLUMNS = ("brd{0}_1", "brd{0}_2", "brd{0}_3", "brd{0}_4")
LEGACY_SLOT_COLUMNS = ("brd{0}bettype", "brd{0}multiple", "brd{0}system", "brd{0}board")

BET_MAP_COLUMNS = (
    "play_type_map",
    "bet_number_map",
    "times_map",
    "total_num_map",
    "total_cost_map",
)


class SchemaMismatchError(ValueError):
    """Raised when a table's columns, types or partitioning do not match the expected schema."""


def build_schema(names: str, **types: DataType) -> StructType:
    """Build a schema from space-separated column names; unspecified types default to string."""
    return StructType(
        [StructField(name, types.get(name, TEXT)) for name in names.split()]
    )


def _build_terminal_schema(
    slot_columns: tuple[str, ...], extra_columns: str, **types: DataType
):
    board_columns = " ".join(
        name.format(slot) for slot in BOARD_SLOTS for name in slot_columns
    )
    int_columns = "entry qp pia kenomultiplier nbrbrds draws iscancel ismancan".split()
    return build_schema(
        "trasn tratime traagt traprod entry qp pia kenomultiplier nbrbrds indraw draws "
        f"{board_columns} traamt iscancel ismancan {extra_columns}",
        **dict.fromkeys(int_columns, INT),
        **types,
    )


TERMINAL_TICKETS = _build_terminal_schema(
    SLOT_COLUMNS, "externaldraw", traamt=FloatType()
)
TICKET_FILE = _build_terminal_schema(SLOT_COLUMNS, "", traamt=MONEY)
LEGACY_TICKETS = _build_terminal_schema(
    LEGACY_SLOT_COLUMNS, "", tratime=LOCAL_TIME, traamt=DoubleType()
)

LANDED_FILES = build_schema(
    "file_id folder file_name mtime body", file_id=LONG, mtime=LOCAL_TIME
)

YUNNAN_TICKETS = build_schema(
    "stationid sales_issue valid_issue sales_time ordermethod content ordernum "
    "game_code etl_date src_table"
)

FUJIAN_TICKETS = build_schema(
    "serial agent_id sell_issue valid_issue serial_number sale_time cancel_flag cancel_time "
    "operator_id bet_number bet_type print_flag bet_total play_serial_number etl_date game_code"
)

DECODED_TICKETS = build_schema(
    "id serial province game_id station_id sell_issue valid_issue station_order order_datetime "
    "order_method order_num total_cost machine_id status cancel_time cancel_flag print_flag "
    f"operator_id shop_serial issue_serial draw_time {' '.join(BET_MAP_COLUMNS)} dt game_code",
    game_id=INT,
    station_order=INT,
    order_method=INT,
    order_num=LONG,
    total_cost=LONG,
    **dict.fromkeys(BET_MAP_COLUMNS, MapType(TEXT, TEXT)),
)

FACT = build_schema(
    "cs_issue_sell_fk cs_issue_fk cs_date_fk cs_index cs_ticket_code cs_ticket_mark "
    "cs_ticket_price cs_total_price cs_time_fk cs_cp_fk cs_s_fk cs_multiple_fk cs_pl_fk "
    "cs_ticket_pl_fk cs_to_fk etl_date game_code issue",
    cs_issue_sell_fk=LONG,
    cs_issue_fk=LONG,
    cs_date_fk=INT,
    cs_index=INT,
    cs_ticket_mark=INT,
    cs_ticket_price=LONG,
    cs_time_fk=INT,
    cs_cp_fk=LONG,
    cs_s_fk=LONG,
    cs_multiple_fk=INT,
    cs_pl_fk=INT,
    cs_to_fk=INT,
)

FEED_FACT = build_schema(
    "province etl_date game_code cs_ticket_code cs_index cs_ticket_mark cs_ticket_price "
    "cs_total_price",
    cs_index=INT,
    cs_ticket_mark=INT,
    cs_ticket_price=LONG,
)

DRAW_REPORTS = build_schema(
    "gameid gamename drawnumber provinceid provincename datadate sales", sales=MONEY
)

STATIONS = build_schema(
    "s_pk s_code s_province s_city s_successor_pk", s_pk=LONG, s_successor_pk=LONG
)

ISSUES = build_schema(
    "issue_pk game_code issue_no issue_name issue_dayofyear issue_playmode sale_start sale_end",
    issue_pk=LONG,
    sale_start=LOCAL_TIME,
    sale_end=LOCAL_TIME,
)

PLAYS = build_schema("cp_pk game_code bettype cp_play_mode pick", cp_pk=LONG, pick=INT)

PACK_SALES = build_schema(
    "batchnumber unit fromtype fromtratrm totype totraagt totratrm settletype tratime wageramt "
    "gamenumber product"
)

INSTANT_TICKETS = build_schema(
    "jkp_code jkp_from_type jkp_from_station jkp_from_machine jkp_to_type jkp_to_station "
    "jkp_to_machine jkp_sold_type jkp_start_date jkp_end_date jkp_date jkp_serial jkp_game jkp_cost"
)

INSTANT_GAMES = build_schema(
    "list_name traprod gamecode gamebatch gametypecode startdate enddate status ordernum "
    "gamename gametypename price piecesinunit"
)

WAREHOUSE_TABLES = {
    "terminal_tickets": TERMINAL_TICKETS,
    "landed_files": LANDED_FILES,
    "yn_tickets": YUNNAN_TICKETS,
    "fj_tickets": FUJIAN_TICKETS,
    "d2_sell": DECODED_TICKETS,
    "cs_fact": FACT,
    "feed_fact": FEED_FACT,
    "draw_reports": DRAW_REPORTS,
    "dim_station": STATIONS,
    "dim_issue": ISSUES,
    "dim_play": PLAYS,
    "pack_sales": PACK_SALES,
    "instant_games": INSTANT_GAMES,
}
