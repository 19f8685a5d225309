"""Tests comparing the distributed operators with brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from drawledger import schemas
from drawledger.operators.decoding import explode_boards
from drawledger.operators.dimensions import _salt_count_per_key, join_dimension
from drawledger.operators.draws import explode_draws
from drawledger.operators.lines import expand_lines
from drawledger.operators.phrases import join_contained_phrases
from drawledger.operators.ranking import top_n_per_group, with_overall_rank
from drawledger.operators.runs import (
    aggregate_sales_by_minute,
    sessionize_sales,
    merge_sessions,
)
from drawledger.operators.sequences import with_previous
from drawledger.session import session_settings
from tests.support import to_multiset, frame, plays, make_ticket

TWENTY_NUMBERS = " ".join(map(str, range(1, 21)))


def test_expand_lines_returns_all_combinations_in_input_order(spark):
    bets = [
        ("1 2 3 4", 3),
        ("5 5 05$1 2$3 4 5", 2),
        ("9$8 7", 1),
        (TWENTY_NUMBERS, 3),
        (TWENTY_NUMBERS, 19),
    ]
    expected = [
        (bet_id, "$".join([" ".join(combination), *other_picks]))
        for bet_id, (numbers, pick) in enumerate(bets)
        for first_zone, *other_zones in [[zone.split() for zone in numbers.split("$")]]
        for combination in combinations(first_zone, pick)
        for other_picks in product(*other_zones)
    ]
    rows = [(bet_id, *bet) for bet_id, bet in enumerate(bets)]
    lines_df = expand_lines(frame(spark, "number int, numbers string, pick int", rows))
    assert to_multiset(lines_df) == to_multiset(expected)


def test_large_bet_expansion_is_distributed_across_tasks(spark):
    lines_df = expand_lines(
        frame(spark, "numbers string, pick int", [(f"{TWENTY_NUMBERS}$1 2", 10)])
    )
    rows_per_task = [
        row["count"] for row in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == lines_df.distinct().count() == 2 * comb(20, 10)
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_largest_bet_does_not_overflow(spark):
    ticket = make_ticket(("10", "999", "$".join([TWENTY_NUMBERS] * 3)), traprod="22")
    bet = explode_boards(
        frame(spark, schemas.TERMINAL_TICKETS, [ticket]), plays(spark)
    ).first()
    assert (bet.total_num, bet.total_cost) == (
        comb(20, 10) * 400,
        comb(20, 10) * 400 * 999 * 2,
    )


def test_explode_draws_drops_null_and_non_positive_counts(spark):
    result_df = explode_draws(
        frame(spark, "n int", [(2,), (0,), (-1,), (None,)]), col("n")
    )
    assert to_multiset(result_df) == to_multiset([(2, 0), (2, 1)])


def test_previous_row_and_running_count_span_block_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (key, position, rng.randint(1, 3))
        for key in "ab"
        for position in rng.sample(range(200), 40)
    ]
    expected = [
        (
            key,
            position,
            max(
                (other for k, other, _ in rows if k == key and other < position),
                default=None,
            ),
            sum(copies for k, other, copies in rows if k == key and other < position),
        )
        for key, position, _ in rows
    ]
    source_df = frame(spark, "key string, at int, copies int", rows)
    result_df = with_previous(
        source_df, ["key"], ["at"], floor(col("at") / 10), col("copies")
    )
    assert to_multiset(
        result_df, "key", "at", "previous.at", "rows_before"
    ) == to_multiset(expected)


def test_phrase_join_matches_literal_substrings(spark):
    texts = ["快乐8-选10", "aaa", "50%", "", None]
    phrases = ["选1", "选10", "aa", "A", "%", "_", "", None, "快乐8-选10复式"]
    result_df = join_contained_phrases(
        frame(spark, "text string", zip(texts)),
        "text",
        frame(spark, "phrase string", zip(phrases)),
    )
    expected = [
        pair
        for pair in product(texts, phrases)
        if None not in pair and pair[1] in pair[0]
    ]
    assert to_multiset(result_df, "text", "phrase") == to_multiset(expected)


def test_sessions_split_on_gaps_over_one_minute(spark):
    start = datetime(2019, 12, 31, 23, 58)
    times = [
        start + timedelta(seconds=seconds) for seconds in (0, 0, 60, 119, 179, 240, 300)
    ]
    sales_df = frame(
        spark,
        "station string, sold_at timestamp_ntz, amount bigint",
        [("s", t, 2) for t in times],
    )
    expected = [("s", times[0], times[4], 5, 10), ("s", times[5], times[6], 2, 4)]
    assert to_multiset(
        merge_sessions(aggregate_sales_by_minute(sales_df))
    ) == to_multiset(expected)


def test_daily_sessions_are_merged_across_midnight(spark):
    rng = random.Random(3)
    start = datetime(2019, 12, 31)
    day_seconds = 24 * 3600
    offsets_by_station = {
        f"s{index}": [
            day * day_seconds + rng.randint(-150, 150)
            for day in range(3)
            for _ in range(5)
        ]
        for index in range(30)
    }
    offsets_by_station |= {
        "edge": [-60, 0, day_seconds - 1, day_seconds + 59, day_seconds + 120],
        "always": range(-90, 2 * day_seconds, 60),
    }
    sales, expected = [], []
    for station, offsets in offsets_by_station.items():
        sessions = []
        for sold_at in (
            start + timedelta(seconds=offset) for offset in sorted(offsets)
        ):
            sales.append((station, sold_at, 2))
            if not sessions or sold_at - sessions[-1][-1] > timedelta(minutes=1):
                sessions.append([])
            sessions[-1].append(sold_at)
        expected += [
            (station, session[0], session[-1], len(session), 2 * len(session))
            for session in sessions
        ]
    result_df = sessionize_sales(
        frame(spark, "station string, sold_at timestamp_ntz, amount bigint", sales)
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr("drawledger.operators.dimensions.BROADCAST_LIMIT_BYTES", 0)
    keys = [1] * 50 + [2, 3, None]
    fact_df = frame(
        spark, "id int, key int, m map<string,string>", [*enumerate(keys), (0, 1)]
    )
    dim_df = frame(
        spark, "key long, name string", [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    )
    salted_df = join_dimension(fact_df, dim_df, "key", how)
    assert to_multiset(salted_df) == to_multiset(fact_df.join(dim_df, "key", how))


def test_only_hot_keys_are_salted_in_proportion_to_skew(spark, monkeypatch):
    monkeypatch.setattr("drawledger.operators.dimensions.BROADCAST_LIMIT_BYTES", 0)
    dim_df = spark.range(30_000).toDF("key")
    uniform_df = spark.range(30_000).withColumn("key", col("id"))
    skewed_df = uniform_df.withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    settings = {
        "spark.sql.shuffle.partitions": "150",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert _salt_count_per_key(uniform_df, dim_df, ["key"]) is None
        salt_count = _salt_count_per_key(skewed_df, dim_df, ["key"])
        max_salt_count, replicated_row_count = dim_df.agg(
            F.max(salt_count), F.sum(salt_count)
        ).first()
        partition_ids = (
            join_dimension(skewed_df, dim_df, "key")
            .select(spark_partition_id())
            .collect()
        )
    assert max_salt_count == 51 and replicated_row_count < 1.03 * 30_000
    assert len(partition_ids) == 30_000 and max(Counter(partition_ids).values()) < 1200


def test_overall_rank_assigns_same_rank_to_ties(spark):
    scores_df = frame(spark, "score double", zip([5.0, 9.0, 5.0, 0.0]))
    expected = [(9.0, 1), (5.0, 2), (5.0, 2), (0.0, 4)]
    assert to_multiset(with_overall_rank(scores_df, "score", "place")) == to_multiset(
        expected
    )


def test_top_n_raises_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_group(frame(spark, "a int", []), "a", ["a"], 5000, "place")
