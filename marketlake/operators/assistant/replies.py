"""Build the assistant's reply to each routed prompt."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_number,
    inline,
    lead,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from marketlake.execution import materialize, union_all
from marketlake.functions.numbers import format_fixed_point
from marketlake.functions.text import case_when, fill_null, render_template
from marketlake.functions.times import time_label
from marketlake.operators import audit, portfolio, research, screening
from marketlake.operators.assistant import commands
from marketlake.operators.assistant.commands import WATCHLIST_KEYS, TURN_ORDER_COLUMNS
from marketlake.operators.assistant.prompts import (
    ADD,
    NOTE,
    OVERVIEW,
    REMOVE,
    REPORT,
    SEARCH,
    SHOW,
)
from marketlake.operators.keyed import join_lookup
from marketlake.operators.prices import OHLCV
from marketlake.operators.retrieval import search
from marketlake.operators.series import Series
from marketlake.operators.watchlists import EDITABLE_COLUMNS

# Maximum entries per message. Longer watchlists are split across several messages.
PART_LINES = 200

SNAPSHOT = (
    "{company_name} ({ticker}), {sector}, P/E {pe_ratio}\n"
    "Close {close_price}, open {open_price}, high {high_price}, low {low_price}, volume {volume}, as of {time}"
)
ADDED = "{ticker} is on your watchlist, with buy target {buy}."
REMOVED = "{ticker} is off your watchlist."
NOT_ON_LIST = "{ticker} was not on your watchlist."
EMPTY_LIST = "Your watchlist is empty."
NOTE_SAVED = "Saved your note on {ticker} as {note_id}."
REPORT_SAVED = (
    "Saved a {recommendation} report on {ticker} as {report_id}.\n\n{snapshot}"
)
NOT_SAVED = "Nothing was saved, because {ticker} is not a known company."

# `tile` buckets a watchlist's consecutive show requests; `stretch` buckets the consecutive parts of their listings.
_TILE_SHOWS = 256
_STRETCH_PARTS = 16
_TILE = (*WATCHLIST_KEYS, "tile")


class WatchlistSnapshots(NamedTuple):
    """Show requests numbered by `show_no` per watchlist, and entry `states` valid from show `first` to show `last`."""

    shows: DataFrame
    states: DataFrame


def get_distinct_queries(routed_df: DataFrame) -> DataFrame:
    """Return the prompts' news search queries, deduplicated because users often repeat the same question."""
    return (
        _select_search_prompts(routed_df)
        .groupBy("query_text", "ticker")
        .agg(F.min("request_id").alias("query_id"))
    )


def build_news_search_results(
    routed_df: DataFrame, encoded_queries_df: DataFrame, hits_df: DataFrame
) -> DataFrame:
    """Return the `status` and citation list (`finding`) for each news search prompt."""
    digests_df = search.build_digests(encoded_queries_df.drop("embedding"), hits_df)
    results_df = join_lookup(
        _select_search_prompts(routed_df), digests_df, ["query_text", "ticker"]
    )
    return results_df.select("request_id", "status", col("digest").alias("finding"))


def _select_search_prompts(routed_df: DataFrame) -> DataFrame:
    return routed_df.filter(col("route").isin(SEARCH, OVERVIEW)).select(
        "request_id",
        col("prompt").alias("query_text"),
        fill_null("ticker", "").alias("ticker"),
    )


def shown_entries(
    events_df: DataFrame, show_requests_df: DataFrame
) -> WatchlistSnapshots:
    """Return the watchlist state as of each show request. Each entry state is one row, however many shows it spans."""

    def add_last_show(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("last_show", lead("show_no").over(window))

    show_markers_df = show_requests_df.select(
        *WATCHLIST_KEYS, *TURN_ORDER_COLUMNS, "request_id", lit(1).alias("is_show")
    )
    timeline_df = (
        Series.of(
            union_all([events_df, show_markers_df]), WATCHLIST_KEYS, TURN_ORDER_COLUMNS
        )
        .running_sum("show_no", fill_null("is_show", 0))
        .result()
    )
    timeline_df = materialize(timeline_df, "counted-shows")
    shows_df = timeline_df.filter("is_show = 1").select(
        *WATCHLIST_KEYS, "show_no", "request_id"
    )
    # Re-adding an existing entry preserves its original `added_at`.
    insert_event = when(col("growth") > 0, struct(*TURN_ORDER_COLUMNS, "added_at"))
    states_df = (
        Series.of(
            timeline_df.filter("is_show IS NULL"),
            [*WATCHLIST_KEYS, "ticker"],
            TURN_ORDER_COLUMNS,
        )
        .running_max("arrival", insert_event)
        .sliding(add_last_show, after=1)
        .result()
        .filter(col("request_type") != REMOVE)
        .select(
            *WATCHLIST_KEYS,
            "ticker",
            *EDITABLE_COLUMNS,
            "arrival.added_at",
            "show_no",
            "last_show",
        )
    )
    first_show = col("show_no") + 1
    last_show = coalesce("last_show", "show_count")
    visible_df = join_lookup(
        states_df,
        shows_df.groupBy(*WATCHLIST_KEYS).agg(count("*").alias("show_count")),
        WATCHLIST_KEYS,
    ).filter(first_show <= last_show)
    state_columns = {
        "first": first_show,
        "last": last_show,
        "age": portfolio.entry_sort_key(),
    }
    return WatchlistSnapshots(
        shows_df,
        visible_df.withColumns(state_columns).select(
            *WATCHLIST_KEYS, "ticker", *EDITABLE_COLUMNS, *state_columns, "show_count"
        ),
    )


def get_watchlist_results(show_requests_df: DataFrame) -> DataFrame:
    """Return each show request's `status` and default `finding`, used if `with_watchlist_listings` finds no entries."""
    return show_requests_df.select(
        "request_id", "status", lit(EMPTY_LIST).alias("finding")
    )


def with_watchlist_listings(
    answers_df: DataFrame,
    snapshots: WatchlistSnapshots,
    companies: DataFrame,
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Add each show request's full listing to the answers, newest entry first, with at most `part_lines` per part.

    The output for a busy watchlist grows as show requests times entries. Listings are assembled only after the last
    shuffle, from arrays shared by all requests in a `tile`, so write the result without shuffling it again.
    """
    requests_df = answers_df.join(snapshots.shows, "request_id").groupBy(
        *WATCHLIST_KEYS, _tile_index("show_no").alias("tile")
    )
    requests_df = requests_df.agg(
        collect_list(struct("show_no", *answers_df.columns)).alias("shows")
    )
    lines_per_stretch = _STRETCH_PARTS * part_lines
    joined_df = requests_df.join(
        _group_states_by_part(snapshots.states, companies, lines_per_stretch),
        list(_TILE),
        "left",
    ).fillna({"stretch": 0})
    per_show_df = joined_df.repartition(*_TILE, "stretch").select(
        "stretch", "early", "states", inline("shows")
    )

    visible_states = F.filter(
        "states", lambda state: col("show_no").between(state["first"], state["last"])
    )
    per_show_df = per_show_df.withColumn(
        "own", F.slice(visible_states["line"], col("early") + 1, lines_per_stretch)
    )
    part_starts = when(size("own") > 0, sequence(lit(1), size("own"), lit(part_lines)))
    part_texts = transform(
        part_starts, lambda start: array_join(F.slice("own", start, part_lines), "\n")
    )
    parts_df = per_show_df.select(
        *answers_df.columns,
        "stretch",
        posexplode_outer(part_texts).alias("part", "lines"),
    )
    parts_df = parts_df.filter("part IS NOT NULL OR stretch = 0")
    parts_df = parts_df.withColumn(
        "part_no",
        (col("stretch") * _STRETCH_PARTS + fill_null("part", 0) + 1).cast("int"),
    )
    first_part_text = when(
        col("part_no") == 1, concat(lit(portfolio.DIGEST_HEADING + "\n"), "lines")
    )
    listings_df = parts_df.withColumn(
        "answer", coalesce(first_part_text, "lines", "answer")
    ).select(*answers_df.columns)
    return answers_df.join(snapshots.shows, "request_id", "left_anti").unionByName(
        listings_df
    )


def _group_states_by_part(
    states_df: DataFrame, companies: DataFrame, length: int
) -> DataFrame:
    """Collect the sorted `states` that the show requests of each `tile` need for each `stretch` of `length` lines.

    This includes every state that can fall within the stretch, plus earlier states visible to only some requests.
    After filtering to the states visible to any one request, the first `early` are those that precede the stretch.
    """

    def stretch_index(line_no: Column) -> Column:
        return floor((line_no - 1) / length)

    lines_df = join_lookup(
        states_df, companies.select("ticker", "name"), "ticker"
    ).withColumn("line", portfolio.format_digest_line())
    tiled_df = lines_df.withColumn(
        "tile", explode(sequence(_tile_index("first"), _tile_index("last")))
    )
    tile_offset = col("tile") * _TILE_SHOWS
    spans_tile = (col("first") <= tile_offset + 1) & (
        col("last") >= least(tile_offset + _TILE_SHOWS, "show_count")
    )
    tiled_df = tiled_df.select(
        *_TILE, "age", "ticker", "first", "last", "line", spans_tile.alias("is_steady")
    )
    tiled_df = materialize(tiled_df, "shown-entries")

    series = Series.of(tiled_df, _TILE, ["age", "ticker", "first"]).numbered("place")
    ranked_df = series.running_sum(
        "steady_count", col("is_steady").cast("int")
    ).result()
    ranked_df = join_lookup(
        ranked_df, tiled_df.groupBy(*_TILE).agg(count("*").alias("tile_size")), _TILE
    )
    min_line_no = col("steady_count") + (~col("is_steady")).cast("int")
    max_line_no = when(col("is_steady"), col("place")).otherwise(col("tile_size"))
    exploded_df = ranked_df.withColumn(
        "stretch",
        explode(sequence(stretch_index(min_line_no), stretch_index(max_line_no))),
    )
    return exploded_df.groupBy(*_TILE, "stretch").agg(
        count_if(col("place") <= col("stretch") * length).cast("int").alias("early"),
        sort_array(collect_list(struct("place", "first", "last", "line"))).alias(
            "states"
        ),
    )


def _tile_index(show_no_col: str) -> Column:
    return floor((col(show_no_col) - 1) / _TILE_SHOWS)


def format_snapshots(
    routed_df: DataFrame, quotes_df: DataFrame, companies: DataFrame
) -> DataFrame:
    """Render the `snapshot` text for each ticker referenced by a prompt."""
    tickers_df = routed_df.select("ticker").distinct().join(quotes_df, "ticker", "left")
    formatted_values = {
        name: format_fixed_point(col(name), 2) for name in (*OHLCV[:-1], "pe_ratio")
    }
    text = render_template(
        SNAPSHOT,
        null_as="N/A",
        volume=format_number("volume", 0),
        time=time_label("snapshot_time"),
        **formatted_values,
    )
    return screening.with_company_attributes(tickers_df, companies).select(
        "ticker", text.alias("snapshot")
    )


def compose_answers(
    routed_df: DataFrame, outcomes_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Build a single-part `answer` for each prompt, with the `tools` called, their final `status` and a `trace`."""
    enriched_df = join_lookup(
        commands.with_status(routed_df, outcomes_df), snapshots_df, "ticker"
    )
    subject = (
        when(col("ticker").isNull(), "no particular ticker")
        .when(col("ticker_defaulted"), render_template("the default ticker {ticker}"))
        .otherwise(col("ticker"))
    )
    trace = concat(
        array(render_template("Routed to {route}, about {subject}.", subject=subject)),
        transform("tools", lambda tool: render_template("Called {tool}.", tool=tool)),
        array(render_template("Finished with {status}.")),
    )
    with_tools_df = enriched_df.withColumns(
        {"tools": commands.tools_for_route(), "part_no": lit(1)}
    )
    metadata_columns = (
        "request_id",
        "part_no",
        "user_id",
        "route",
        "ticker",
        "tools",
        "status",
    )
    return with_tools_df.select(
        *metadata_columns, trace.alias("trace"), _answer_text().alias("answer")
    )


def _answer_text() -> Column:
    def confirm_if_listed(confirmation: Column) -> Column:
        return when(col("is_listed"), confirmation).otherwise(
            render_template(NOT_SAVED)
        )

    not_found_text = render_template(NOT_ON_LIST, null_as="That")
    answers_by_route = {
        ADD: render_template(
            ADDED, null_as="N/A", buy=format_fixed_point(col("target_buy_price"), 2)
        ),
        REMOVE: when(
            col("status") == audit.SUCCESS, render_template(REMOVED)
        ).otherwise(not_found_text),
        SHOW: col("finding"),
        NOTE: confirm_if_listed(
            render_template(NOTE_SAVED, note_id=research.note_id())
        ),
        REPORT: confirm_if_listed(
            render_template(REPORT_SAVED, report_id=research.report_id())
        ),
        SEARCH: col("finding"),
        OVERVIEW: render_template("{snapshot}\n\n{finding}"),
    }
    return case_when("route", answers_by_route)
