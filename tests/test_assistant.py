"""All chat prompts here are synthetic test data."""

import random

import pytest

from marketlake.operators.assistant.prompts import TickerRules
from marketlake.operators.retrieval.encoders import WordEncoder
from marketlake.operators.series import MIN_SEGMENT_ROWS_KEY
from marketlake.plans import assistant
from marketlake.schemas import (
    AGENT_TOOL_CALLS,
    ANALYSIS_REPORTS,
    COMPANIES,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    PRICE_SNAPSHOTS,
    RESEARCH_NOTES,
    USER_REQUESTS,
    WATCHLIST_TICKERS,
)
from marketlake.sources import chat_log
from marketlake.sources.lake import Lake
from tests.support import at_hour, select_values_by_key, select_values, make_vector


def make_chat_requests(*prompts):
    return [
        {"request_type": "chat", "prompt": prompt, "requested_at": at_hour(n)}
        for n, prompt in enumerate(prompts)
    ]


def test_ticker_extraction_prefers_known_tickers_and_falls_back_to_uppercase_words(
    workspace,
):
    expected_tickers = {
        "zorq, then Qvex and ZORQ, not IBM": ["QVEX", "ZORQ"],
        "BUY AI AND IBM FOR AI, not Ibm, I or TOOLONG": ["AI", "IBM", "AI"],
        "ZORQの株価, ZORQ_1, ÉZORQ, AB2": [],
        "THEM, MYTH and BRK.B": ["THEM", "MYTH", "BRK"],
        None: [],
    }
    workspace.add(USER_REQUESTS, make_chat_requests(*expected_tickers))
    assert select_values(workspace.run(assistant.prompt_tickers), "tickers") == list(
        expected_tickers.values()
    )


def test_routes_prompts_and_extracts_arguments(workspace):
    expected_routes = {
        "Analyze XULM and add it below $125.50 or 9": (
            "add",
            "XULM",
            False,
            125.5,
            None,
        ),
        "KZAV address 1 Main St": ("add", "KZAV", False, 1.0, None),
        "remove zorq and qvex": ("remove", "QVEX", False, None, None),
        "remove one from the watchlist": ("remove", "QVEX", True, None, None),
        "show the portfolio": ("show", None, False, None, None),
        "save this research": ("note", "ZORQ", True, None, None),
        "sell or buy? recommend on VUXO": ("report", "VUXO", False, None, "BUY"),
        "the average of 5": ("search", None, False, None, None),
        "add it up": ("overview", "ZORQ", True, None, None),
    }
    workspace.add(USER_REQUESTS, make_chat_requests(*expected_routes))
    assert [
        tuple(row.values())[1:] for row in workspace.run(assistant.prompt_routes)
    ] == list(expected_routes.values())


@pytest.fixture
def conversation(workspace, configure):
    """Load random add/remove/show requests, skewed to one watchlist, and return their expected statuses and listings."""
    configure({MIN_SEGMENT_ROWS_KEY: 1})
    rng = random.Random(9)
    watchlists = {"hot": {"AA": (at_hour(-1), 7), "BB": (at_hour(-2), 7)}, "new": {}}
    workspace.add(
        WATCHLIST_TICKERS,
        [
            {
                "watchlist_id": "hot",
                "ticker": ticker,
                "added_at": added_at,
                "target_buy_price": buy_price,
            }
            for ticker, (added_at, buy_price) in watchlists["hot"].items()
        ],
    )
    requests, expected = [], {}
    for request_id in range(1, 700):
        watchlist_id = rng.choice(["hot", "hot", "hot", "new"])
        requested_at = at_hour(request_id // 3)
        command, ticker = rng.choice(["add", "remove", "show"]), rng.choice(
            ["AA", "AA", "AA", "BB", "CC"]
        )
        entries, status, listing = watchlists[watchlist_id], "SUCCESS", None
        if command == "add":
            entries[ticker] = (entries.get(ticker, [requested_at])[0], request_id)
        elif command == "remove":
            status = "SUCCESS" if entries.pop(ticker, None) else "NOT_FOUND"
        else:
            newest_first = sorted(
                sorted(entries), key=lambda entry: entries[entry][0], reverse=True
            )
            status = "SUCCESS" if entries else "EMPTY"
            listing = [(entry, entries[entry][1]) for entry in newest_first]
        fields = {
            "request_id": request_id,
            "watchlist_id": watchlist_id,
            "requested_at": requested_at,
        }
        requests.append(
            {
                "request_type": "chat",
                "prompt": f"{command} {ticker} watchlist {request_id}",
                **fields,
            }
        )
        expected[request_id] = (status, listing)
    workspace.add(USER_REQUESTS, rng.sample(requests, len(requests)) + requests[::5])
    return expected


@pytest.mark.parametrize("carried_out", [False, True])
def test_audit_statuses_match_sequential_execution(
    workspace, conversation, carried_out
):
    if carried_out:
        workspace.run(assistant.prompt_command_job)
    statuses = select_values_by_key(
        workspace.run(assistant.prompt_audit_log), "request_id", "status"
    )
    assert statuses == {
        request_id: status for request_id, (status, _) in conversation.items()
    }


def test_show_returns_watchlist_as_of_request_time(workspace, conversation):
    rows = workspace.run(assistant.prompt_answers, part_lines=2)
    assert {
        len(listing) for _, listing in conversation.values() if listing is not None
    } == {0, 1, 2, 3}
    for request_id, (status, listing) in conversation.items():
        parts = [row for row in rows if row["request_id"] == request_id]
        assert (
            select_values(parts, "part_no", "status")
            == [(1, status), (2, status)][: 1 + (len(listing or ()) > 2)]
        )
        if listing is not None:
            lines = [
                line.split(", Target Sell")[0]
                for part in parts
                for line in part["answer"].splitlines()
            ]
            assert lines[1:] == [
                f"- {ticker} ({ticker} Corp): Target Buy: ${buy_price}.00"
                for ticker, buy_price in listing
            ]


def test_large_watchlist_listing_is_complete_and_ordered(workspace):
    workspace.add(
        WATCHLIST_TICKERS,
        [{"ticker": f"T{n}", "added_at": at_hour(-n)} for n in range(2000)],
    )
    workspace.add(USER_REQUESTS, make_chat_requests("show my watchlist"))
    parts = workspace.run(assistant.prompt_answers)
    _, *lines = "\n".join(select_values(parts, "answer")).splitlines()
    assert select_values(parts, "part_no") == list(range(1, 11))
    assert [line.split()[1] for line in lines] == [f"T{n}" for n in range(2000)]


@pytest.fixture
def market(workspace):
    workspace.add(COMPANIES, [{"ticker": "AA", "name": "Ay Ay", "sector": "Power"}])
    workspace.add(
        PRICE_SNAPSHOTS, [{"ticker": "AA", "close_price": 12.5, "volume": 1_234_567}]
    )
    workspace.add(NEWS_ARTICLES, [{"article_id": "x", "title": "Turbines sell"}])
    chunks = [
        {"ticker": "AA", "chunk_text": text}
        for text in ("Loans are growing.", "Turbine orders rose.")
    ]
    invalid_chunks = [
        {"embedding": make_vector(), "model_name": WordEncoder.name},
        {"article_id": "deleted"},
    ]
    workspace.add(
        NEWS_EMBEDDINGS,
        [*chunks, *({"ticker": "BB"} | chunk for chunk in invalid_chunks)],
    )
    return workspace


def test_every_tool_call_is_audited_once(market):
    market.add(AGENT_TOOL_CALLS, [{}])
    market.add(
        USER_REQUESTS,
        make_chat_requests(
            "AA?",
            "BB?",
            "news " + "🚀" * 300,
            "report on BB",
            "note",
            "add BB",
            "note BB",
        ),
    )
    rows = market.run(assistant.prompt_audit_log)
    assert select_values(rows, "request_id", "call_no", "tool_name", "status") == [
        (1, 1, "tool_get_ticker_snapshot", "SUCCESS"),
        (1, 2, "tool_search_news_rag", "SUCCESS"),
        (2, 1, "tool_get_ticker_snapshot", "SUCCESS"),
        (2, 2, "tool_search_news_rag", "EMPTY"),
        (3, 1, "tool_search_news_rag", "SUCCESS"),
        (4, 1, "tool_get_ticker_snapshot", "SUCCESS"),
        (4, 2, "tool_generate_analysis_report", "NOT_FOUND"),
        (5, 1, "tool_save_research_note", "NOT_FOUND"),
        (6, 1, "tool_add_to_watchlist", "SUCCESS"),
        (7, 1, "tool_save_research_note", "SUCCESS"),
    ]
    assert len(rows[4]["parameters"]) == 255
    assert market.run(assistant.prompt_audit_log) == rows
    assert (
        len(set(select_values(market.read(AGENT_TOOL_CALLS), "call_id")))
        == len(market.read(AGENT_TOOL_CALLS))
        == 11
    )


def test_replies_match_persisted_command_results(market):
    prompts = (
        "add NEW at 5",
        "note on NEW",
        "buy AA? report",
        "note on ZZ",
        "AA turbine news",
        "BB?",
        "remove AA",
    )
    market.add(USER_REQUESTS, make_chat_requests(*prompts))
    replies = market.run(assistant.prompt_answers)
    (
        add_reply,
        note_reply,
        report_reply,
        unknown_ticker_reply,
        search_reply,
        overview_reply,
        remove_reply,
    ) = select_values(replies, "answer")
    tables = (RESEARCH_NOTES, ANALYSIS_REPORTS, AGENT_TOOL_CALLS, WATCHLIST_TICKERS)
    [note], [report], calls, _ = stored_rows = list(map(market.read, tables))
    entries = market.run(assistant.prompt_command_job)
    assert (
        market.run(assistant.prompt_answers) == replies
        and list(map(market.read, tables)) == stored_rows
    )
    assert (
        select_values(entries, "ticker", "target_buy_price", "touched")
        == [("NEW", 5.0, True)]
        and "5.00" in add_reply
    )
    assert select_values(market.read(COMPANIES), "name") == ["Ay Ay", "NEW Corp"]
    assert (
        note["note_id"] in note_reply
        and report["report_id"] in report_reply
        and report["recommendation"] == "BUY"
    )
    assert (
        "Ay Ay (AA), Power" in report_reply
        and "Close 12.50" in report_reply
        and "1,234,567" in report_reply
    )
    assert (
        "not a known company" in unknown_ticker_reply
        and "was not on your watchlist" in remove_reply
    )
    assert search_reply.index("Turbine orders rose") < search_reply.index(
        "Loans are growing"
    )
    assert (
        "[AA] Turbines sell (MMR Score: " in search_reply
        and "No news articles found" in overview_reply
    )
    audit_statuses = select_values_by_key(
        (call for call in calls if call["tool_name"] != "tool_get_ticker_snapshot"),
        "created_at",
        "status",
    )
    expected_statuses = [
        "SUCCESS",
        "SUCCESS",
        "SUCCESS",
        "NOT_FOUND",
        "SUCCESS",
        "EMPTY",
        "NOT_FOUND",
    ]
    assert (
        [audit_statuses[at_hour(n)] for n in range(7)]
        == select_values(replies, "status")
        == expected_statuses
    )


@pytest.mark.parametrize(
    "failing", [chat_log.TURNS_TABLE, chat_log.APPLIED_REQUESTS_TABLE]
)
def test_next_batch_resumes_after_failed_run(workspace, monkeypatch, failing):
    original_append = Lake.append
    requests = make_chat_requests(
        "remove AA", "add BB", "remove BB", "note on BB", "show my watchlist"
    )

    def fail_on_one_table(lake, table, df):
        if table == failing:
            raise OSError("storage is away")
        return original_append(lake, table, df)

    workspace.add(WATCHLIST_TICKERS, [{"ticker": "AA"}])
    workspace.add(USER_REQUESTS, requests[:2])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(Lake, "append", fail_on_one_table)
        workspace.run(assistant.prompt_command_job)
    workspace.add(USER_REQUESTS, requests)
    assert workspace.run(assistant.prompt_command_job) == []
    assert select_values(workspace.run(assistant.prompt_audit_log), "status") == [
        "SUCCESS"
    ] * 4 + ["EMPTY"]


def test_remove_without_ticker_is_noop_when_default_is_disabled(workspace):
    workspace.add(WATCHLIST_TICKERS, [{"ticker": "QVEX"}])
    workspace.add(USER_REQUESTS, make_chat_requests("remove that from my watchlist"))
    entries = workspace.run(
        assistant.prompt_command_job, rules=TickerRules(default_to_remove=None)
    )
    assert select_values(entries, "ticker") == ["QVEX"]
    assert select_values(workspace.read(AGENT_TOOL_CALLS), "status") == ["NOT_FOUND"]
