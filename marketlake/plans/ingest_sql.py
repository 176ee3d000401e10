"""DuckDB reference queries for the ingest jobs."""

from marketlake.plans.common_sql import LATEST_QUOTES, RUN_TIME

_PARSED_RESPONSES = """
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM (SELECT *, count(*) AS deliveries FROM feed_responses GROUP BY ALL)
"""

_SUCCESSFUL_RESPONSES = f"SELECT * FROM ({_PARSED_RESPONSES}) WHERE http_status = 200 AND json_type(doc) = 'OBJECT'"


def _to_finite_double(field: str) -> str:
    return f"CASE WHEN isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"


def _unnest_items(endpoint: str, array_field: str) -> str:
    return f"""
    SELECT response_id, ticker, fetched_at, unnest(list) AS item, (generate_subscripts(list, 1) - 1)::INT AS item_index
    FROM (SELECT *, json_extract(doc, '$.{array_field}[*]') AS list FROM ({_SUCCESSFUL_RESPONSES}) WHERE endpoint = '{endpoint}')
    """


LISTINGS = f"""
SELECT response_id, item_index, fetched_at, upper(item->>'ticker') AS ticker, item->>'name' AS name,
       item->>'sector' AS sector, item->>'industry' AS industry, item->>'description' AS description,
       {_to_finite_double("item->>'market_cap'")} AS market_cap, {_to_finite_double("item->>'pe_ratio'")} AS pe_ratio,
       {_to_finite_double("item->>'dividend_yield'")} AS dividend_yield, (item->>'active') = 'false' AS delisted
FROM ({_unnest_items("companies", "items")})
WHERE (item->>'ticker') <> ''
"""

BRONZE_PRICES_INGEST = f"""
WITH bars AS (
    SELECT *, {_to_finite_double("item->>'o'")} AS o, {_to_finite_double("item->>'h'")} AS h, {_to_finite_double("item->>'l'")} AS l,
           {_to_finite_double("item->>'c'")} AS c, try_cast(trunc({_to_finite_double("item->>'v'")}) AS BIGINT) AS v
    FROM ({_unnest_items("quote", "results")})
    WHERE item_index = 0 AND json_type(item) = 'OBJECT' AND ticker <> ''
)
SELECT response_id, upper(ticker) AS ticker, coalesce(o, 148.5) AS open_price, coalesce(h, 152.0) AS high_price,
       coalesce(l, 147.8) AS low_price, coalesce(c, 150.0) AS close_price, coalesce(v, 10500000) AS volume,
       o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL AS defaulted, fetched_at AS snapshot_time,
       try(make_timestamptz(try_cast(item->>'t' AS BIGINT) * 1000)) AS bar_time, '200_OK_LIVE' AS api_status
FROM bars
"""

BRONZE_NEWS_INGEST = rf"""
SELECT response_id, item_index,
       upper(ticker) || '_news_' || item_index || '_' || coalesce(item->>'id', item_index::VARCHAR) AS article_id,
       upper(ticker) AS ticker, coalesce(item->>'title', 'Market Update') AS title,
       coalesce(item->>'description', 'Financial analysis and earnings announcement.') AS description,
       coalesce(item->>'article_url', 'https://example.com/finance') AS article_url,
       coalesce(item->>'$.publisher.name', 'MarketWatch') AS publisher, item->>'author' AS author,
       coalesce(CASE WHEN regexp_matches(item->>'published_utc', 'T.*(Z|[+-]\d\d:?\d\d)$')
                     THEN try_cast(item->>'published_utc' AS TIMESTAMPTZ) END, fetched_at) AS published_utc,
       coalesce(item->>'$.insights[0].sentiment', 'bullish') AS sentiment,
       item->>'$.insights[0].sentiment_reasoning' AS sentiment_reasoning, fetched_at
FROM ({_unnest_items("news", "results")})
WHERE json_type(item) = 'OBJECT' AND ticker <> ''
"""

FEED_FETCH_REPLAY = """
WITH served AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY attempt, response_id)::INT AS attempts,
           count(*) OVER (PARTITION BY fetch_id) AS recorded,
           coalesce(http_status IN (429, 500, 502, 503, 504), true) AS again
    FROM (SELECT DISTINCT * FROM feed_responses)
)
SELECT fetch_id, attempts, response_id, endpoint, upper(ticker) AS ticker, http_status, body, fetched_at,
       CASE WHEN http_status = 200 THEN 'ok' WHEN again THEN 'gave_up' ELSE 'refused' END AS outcome
FROM served
WHERE NOT again OR attempts = least(5, recorded)
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY attempts) = 1
"""

FETCH_TELEMETRY = """
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY attempt DESC, response_id DESC) = 1 AS is_final,
           row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_newest
    FROM (SELECT DISTINCT * FROM feed_responses)
)
SELECT count(*) FILTER (is_final) AS total_calls, count(*) FILTER (is_final AND http_status = 200) AS status_200,
       count(*) FILTER (is_final AND http_status = 429) AS rate_limits_hit, count(*) FILTER (NOT is_final) AS retries,
       max(http_status) FILTER (is_newest) AS last_status, max(fetched_at) AS last_call_timestamp
FROM answers
"""

FEED_VALIDATION = f"""
SELECT response_id,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN endpoint IN ('quote', 'news') AND coalesce(ticker, '') = '' THEN 'no_ticker'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN endpoint IN ('quote', 'news') AND coalesce(json_array_length(doc, '$.results'), 0) = 0
            THEN 'no_results' END AS reason,
       endpoint, ticker, http_status, body, fetched_at, deliveries
FROM ({_PARSED_RESPONSES})
WHERE reason IS NOT NULL
"""

FEED_PAGE_ITEMS = f"""
WITH RECURSIVE listing AS MATERIALIZED (
    SELECT response_id, page_cursor, nullif(doc->>'next_cursor', '') AS next_cursor
    FROM ({_SUCCESSFUL_RESPONSES}) WHERE endpoint = 'companies'
    QUALIFY page_cursor IS NULL OR row_number() OVER (PARTITION BY page_cursor ORDER BY response_id) = 1
), chains AS (
    SELECT response_id AS chain_id, response_id, next_cursor, [response_id] AS seen
    FROM listing WHERE page_cursor IS NULL
    UNION ALL
    SELECT chain_id, listing.response_id, listing.next_cursor, list_append(seen, listing.response_id)
    FROM chains JOIN listing ON listing.page_cursor = chains.next_cursor
    WHERE NOT list_contains(seen, listing.response_id)
)
SELECT chain_id, row_number() OVER (PARTITION BY chain_id ORDER BY len(seen), item_index) - 1 AS item_no,
       (len(seen) - 1)::INT AS page_no, response_id, item->>'ticker' AS ticker, item->>'name' AS name
FROM chains JOIN ({_unnest_items("companies", "items")}) USING (response_id)
"""

QUOTE_FALLBACK_FILL = f"""
WITH live AS (
    SELECT * FROM ({BRONZE_PRICES_INGEST})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, response_id DESC) = 1
), stored AS ({LATEST_QUOTES})
SELECT ticker, open_price, high_price, low_price, close_price, volume, NULL AS name, NULL AS sector, api_status
FROM live SEMI JOIN companies USING (ticker)
UNION ALL
SELECT ticker, open_price, high_price, low_price, close_price, volume, name, sector, 'FALLBACK_SANDBOX'
FROM companies JOIN stored USING (ticker) ANTI JOIN live USING (ticker)
UNION ALL
SELECT ticker, 148, 152, 147, 150, 15000000, ticker || ' Corp', 'General', 'FALLBACK_SANDBOX'
FROM companies ANTI JOIN stored USING (ticker) ANTI JOIN live USING (ticker)
"""

NEWS_FALLBACK_FILL = f"""
SELECT ticker || '_news_' || unnest([101, 102, 103]) AS article_id, ticker,
       ticker || ': ' || unnest(['earnings', 'outlook', 'deals']) || ' placeholder' AS title,
       'No ' || unnest(['earnings', 'outlook', 'deal']) || ' coverage of ' || ticker || ' has arrived yet.'
           AS description,
       {RUN_TIME} AS published_utc, unnest(['bullish', 'neutral', 'bullish']) AS sentiment,
       'FALLBACK_SANDBOX' AS api_status
FROM companies ANTI JOIN ({BRONZE_NEWS_INGEST}) USING (ticker)
"""
