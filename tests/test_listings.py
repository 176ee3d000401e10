"""Tests for rendering multiple snapshots of a watchlist that changes between show requests."""

import random

import pytest

from marketlake.operators.assistant import replies
from marketlake.operators.portfolio import DIGEST_HEADING
from marketlake.schemas import COMPANIES
from tests.support import make_df, select_values, to_records

STATE_SCHEMA = """batch string, watchlist_id string, ticker string, target_buy_price double, target_sell_price double,
    notes string, first long, last long, age long, show_count long"""


@pytest.mark.parametrize(("tile_shows", "stretch_parts"), [(4, 2), (256, 16)])
def test_listings_match_snapshots_and_are_rendered_after_last_shuffle(
    spark, monkeypatch, capsys, tile_shows, stretch_parts
):
    monkeypatch.setattr(replies, "_TILE_SHOWS", tile_shows)
    monkeypatch.setattr(replies, "_STRETCH_PARTS", stretch_parts)
    rng = random.Random(3)
    intervals = [(6, 30)] * 25 + [
        sorted(rng.choices(range(6, 31), k=2)) for _ in range(80)
    ]
    states = sorted(
        (rng.randrange(40), f"T{n}", first, last)
        for n, (first, last) in enumerate(intervals)
    )
    rows = [
        ("b", "w", ticker, None, None, None, first, last, age, 30)
        for age, ticker, first, last in states
    ]
    show_requests_df = spark.range(1, 31).selectExpr(
        "'b' AS batch", "'w' AS watchlist_id", "id AS show_no", "id AS request_id"
    )
    answers_df = spark.range(31).selectExpr(
        "id AS request_id", "1 AS part_no", "'as it was' AS answer"
    )
    snapshots = replies.WatchlistSnapshots(
        show_requests_df, spark.createDataFrame(rows, STATE_SCHEMA)
    )
    result_df = replies.with_watchlist_listings(
        answers_df, snapshots, make_df(spark, COMPANIES, [{}]), part_lines=3
    )

    expected = []
    line_template = "- {} (N/A): Target Buy: $N/A, Target Sell: $N/A | Notes: None"
    for show_no in range(31):
        lines = [
            line_template.format(ticker)
            for _, ticker, first, last in states
            if first <= show_no <= last
        ]
        parts = [
            "\n".join(lines[start : start + 3]) for start in range(0, len(lines), 3)
        ]
        parts = (
            [f"{DIGEST_HEADING}\n{parts[0]}", *parts[1:]] if parts else ["as it was"]
        )
        expected += [(show_no, part_no, part) for part_no, part in enumerate(parts, 1)]
    result_df.explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split(
        "REPARTITION_BY_COL"
    )
    assert "array_join" in post_shuffle_plan and "array_join" not in pre_shuffle_plan
    assert (
        select_values(to_records(result_df), "request_id", "part_no", "answer")
        == expected
    )
