import random

import pytest

from marketlake.plans import assistant, watchlists
from marketlake.schemas import (
    COMPANIES,
    USER_REQUESTS,
    USERS,
    WATCHLIST_COMMANDS,
    WATCHLIST_HEADERS,
    WATCHLIST_TICKERS,
)
from marketlake.sources import files
from marketlake.sources.lake import TablePart
from tests.support import (
    assert_same_rows,
    at_hour,
    select_values_by_key,
    select_values,
    to_records,
)

STORED_ENTRY = {
    "ticker": "ZORQ",
    "target_buy_price": 115.0,
    "target_sell_price": 145.0,
    "added_at": at_hour(-5),
}


def apply_requests_sequentially(entries, requests):
    state = {
        (entry["watchlist_id"], entry["ticker"]): entry | {"last_request_id": None}
        for entry in entries
    }
    for request in sorted(
        requests, key=lambda request: (request["requested_at"], request["request_id"])
    ):
        ticker = (request["ticker"] or "").strip().upper()
        key = (request["watchlist_id"], ticker)
        defaults = {"target_buy_price": 0.0, "target_sell_price": 0.0, "notes": ""}
        updates = {column: request[column] for column in defaults} | {
            "last_request_id": request["request_id"]
        }
        if request["request_type"] == "remove":
            state.pop(key, None)
        elif request["request_type"] == "edit" and key in state:
            state[key] |= updates | {
                column: default
                for column, default in defaults.items()
                if updates[column] is None
            }
        elif request["request_type"] == "add" and ticker.isalpha():
            new_entry = (
                dict(zip(WATCHLIST_TICKERS.key, key))
                | defaults
                | {"added_at": request["requested_at"]}
            )
            state[key] = state.get(key, new_entry) | updates
    return list(state.values())


def generate_random_requests(workspace, rng):
    workspace.add(
        WATCHLIST_TICKERS,
        [
            STORED_ENTRY | {"watchlist_id": f"w{n}", "ticker": t}
            for n in range(30)
            for t in ("A", "B.C")
        ],
    )
    return [
        {
            "request_id": request_id,
            "watchlist_id": f"w{rng.randrange(60)}",
            "request_type": rng.choice(["add", "add", "edit", "remove", "note"]),
            "requested_at": at_hour(rng.randrange(-9, 3)),
            "ticker": rng.choice(["A", " a\t", "b.c", "é", "", None]),
            "target_buy_price": rng.choice([None, float(request_id)]),
            "notes": rng.choice([None, "", f"n{request_id}"]),
        }
        for request_id in range(1200)
    ]


def test_replay_matches_sequential_reference(workspace):
    requests = generate_random_requests(workspace, random.Random(5))
    workspace.add(USER_REQUESTS, requests + requests[::3])
    expected = apply_requests_sequentially(
        workspace.read(WATCHLIST_TICKERS), workspace.read(USER_REQUESTS)
    )
    assert_same_rows(workspace.run(watchlists.watchlist_request_replay), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_runs_across_jobs_match_single_run(workspace, seed):
    rng = random.Random(seed)
    requests = generate_random_requests(workspace, rng)
    jobs = [
        watchlists.watchlist_upsert,
        watchlists.watchlist_bulk_update,
        watchlists.watchlist_delete,
    ]
    jobs = [*rng.sample(jobs, 3), *[watchlists.watchlist_request_replay] * 3]
    batch_boundaries = [0, 400, 800, 1000, 1194, 1200, 1200]
    for job, start, stop in zip(jobs, batch_boundaries, batch_boundaries[1:]):
        workspace.add(USER_REQUESTS, requests[start:stop])
        entries = workspace.run(job)
    initial_entries = to_records(workspace.lake.read_export(WATCHLIST_TICKERS))
    assert_same_rows(
        entries,
        apply_requests_sequentially(initial_entries, workspace.read(USER_REQUESTS)),
    )


@pytest.mark.parametrize("failing", ["the entries", "the mark"])
def test_next_job_recovers_batch_that_failed_after_writing_command_log(
    workspace, monkeypatch, failing
):
    original_replace = TablePart.replace
    original_write_text = files.write_text

    def fail_unless(should_succeed, write):
        return lambda *args: write(*args) if should_succeed(*args) else 1 / 0

    workspace.add(
        USER_REQUESTS,
        [{"request_type": "add", "ticker": "A", "requested_at": at_hour(5)}],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        if failing == "the entries":
            patch.setattr(
                TablePart,
                "replace",
                fail_unless(
                    lambda part, _: part.table is WATCHLIST_COMMANDS, original_replace
                ),
            )
        else:
            patch.setattr(
                files,
                "write_text",
                fail_unless(
                    lambda _, path, text: "_APPLIED" not in path, original_write_text
                ),
            )
        workspace.run(watchlists.watchlist_request_replay)
    assert select_values(workspace.run(watchlists.watchlist_bulk_update), "ticker") == [
        "A"
    ]
    workspace.add(
        USER_REQUESTS,
        [
            {
                "request_id": 2,
                "request_type": "add",
                "ticker": "A",
                "requested_at": at_hour(1),
            }
        ],
    )
    assert select_values(
        workspace.run(watchlists.watchlist_request_replay),
        "added_at",
        "last_request_id",
    ) == [(at_hour(1), 1)]


def test_replaying_entry_does_not_revert_seeding_or_deletion(workspace):
    request_types = {"GONE": "add", "ZORQ": "remove"}
    base_request = {"watchlist_id": "default_watchlist"}
    workspace.add(
        USER_REQUESTS,
        [
            base_request | {"request_type": request_type, "ticker": t}
            for t, request_type in request_types.items()
        ],
    )
    workspace.run(watchlists.watchlist_request_replay)
    workspace.lake.replace(
        WATCHLIST_TICKERS, workspace.lake.read(WATCHLIST_TICKERS).limit(0)
    )
    workspace.run(
        watchlists.watchlist_seed, starters=[("ZORQ", 1, 2)], run_time=at_hour(3)
    )
    edit = base_request | {
        "request_type": "edit",
        "notes": "edited",
        "requested_at": at_hour(9),
    }
    workspace.add(
        USER_REQUESTS,
        [edit | {"request_id": n, "ticker": t} for n, t in enumerate(request_types, 5)],
    )
    entries = workspace.run(watchlists.watchlist_request_replay)
    assert select_values(entries, "ticker", "notes", "added_at") == [
        ("ZORQ", "edited", at_hour(3))
    ]


def test_replayed_requests_are_not_applied_again(workspace):
    workspace.add(USER_REQUESTS, [{"request_type": "add", "ticker": "A"}])
    workspace.run(watchlists.watchlist_request_replay)
    workspace.lake.replace(
        WATCHLIST_TICKERS, workspace.lake.read(WATCHLIST_TICKERS).limit(0)
    )
    workspace.add(
        USER_REQUESTS, [{"request_id": 2, "request_type": "add", "ticker": "B"}]
    )
    assert select_values(
        workspace.run(watchlists.watchlist_request_replay), "ticker"
    ) == ["B"]


@pytest.mark.parametrize("in_time", [True, False])
def test_older_requests_do_not_override_newer_add(workspace, in_time):
    older_requests = [
        {"request_type": request_type, "ticker": "ZORQ", "target_buy_price": 1.0}
        for request_type in ("add", "edit", "remove")
    ]
    older_requests.append({"request_type": "chat", "prompt": "remove ZORQ"})
    newer_add = {
        "request_id": 9,
        "request_type": "add",
        "ticker": "ZORQ",
        "target_buy_price": 5.0,
        "requested_at": at_hour(5),
    }
    form_jobs = (
        watchlists.watchlist_upsert,
        watchlists.watchlist_bulk_update,
        watchlists.watchlist_delete,
    )
    for requests in (
        (older_requests, [newer_add]) if in_time else ([newer_add], older_requests)
    ):
        workspace.add(USER_REQUESTS, requests)
        for job in (*form_jobs, assistant.prompt_command_job):
            workspace.run(job)
    assert select_values(
        workspace.run(watchlists.watchlist_request_replay),
        "target_buy_price",
        "added_at",
    ) == [(5.0, at_hour(5))]


def test_upsert_overwrites_with_null_and_preserves_added_at(workspace):
    workspace.add(WATCHLIST_TICKERS, [STORED_ENTRY])
    workspace.add(COMPANIES, [{"ticker": "ZORQ", "name": "Known"}])
    adds = [("zorq ", 120.0, 1), ("new", 2.0, 2), ("NEW", 1.0, 1), ("N3W", 1.0, 1)]
    workspace.add(
        USER_REQUESTS,
        [
            {
                "request_type": "add",
                "ticker": t,
                "target_buy_price": buy,
                "requested_at": at_hour(h),
            }
            for t, buy, h in adds
        ],
    )
    rows = workspace.run(watchlists.watchlist_upsert)
    assert select_values_by_key(
        rows, "ticker", "target_buy_price", "target_sell_price", "added_at", "outcome"
    ) == {
        "ZORQ": (120.0, None, at_hour(-5), "updated"),
        "NEW": (2.0, None, at_hour(1), "inserted"),
    }
    entries = workspace.read(WATCHLIST_TICKERS)
    workspace.run(watchlists.watchlist_upsert)
    assert workspace.read(WATCHLIST_TICKERS) == entries
    assert select_values(workspace.read(COMPANIES), "name") == ["NEW Corp", "Known"]
    assert select_values(
        workspace.read("rejected_add_requests"), "request_id", "reason"
    ) == [(4, "invalid_ticker")]


def test_only_earliest_remove_request_succeeds(workspace):
    workspace.add(WATCHLIST_TICKERS, [STORED_ENTRY, {"ticker": "KEPT"}])
    removes = [("ZORQ", 2), (" zorq", 1), ("OTHER", 1), (None, 1)]
    workspace.add(
        USER_REQUESTS,
        [
            {"request_type": "remove", "ticker": t, "requested_at": at_hour(h)}
            for t, h in removes
        ],
    )
    for _ in range(2):
        statuses = select_values(workspace.run(watchlists.watchlist_delete), "status")
        assert statuses == ["NOT_FOUND", "SUCCESS", "NOT_FOUND", "NOT_FOUND"]
    assert select_values(workspace.read(WATCHLIST_TICKERS), "ticker") == ["KEPT"]


def test_seeding_preserves_existing_entries_and_is_idempotent(workspace):
    workspace.add(
        WATCHLIST_TICKERS, [{"watchlist_id": "default_watchlist", "ticker": "ZORQ"}]
    )
    workspace.add(USERS, [])
    workspace.add(WATCHLIST_HEADERS, [])
    seeded = select_values_by_key(
        workspace.run(watchlists.watchlist_seed), "ticker", "target_buy_price", "seeded"
    )
    assert seeded == {
        "ZORQ": (None, False),
        "XULM": (420.0, True),
        "QVEX": (210.0, True),
    }
    assert (
        select_values(workspace.run(watchlists.watchlist_seed), "seeded") == [False] * 3
    )
    for table in (USERS, WATCHLIST_HEADERS):
        assert select_values(workspace.read(table), "user_id") == ["default_user"]
