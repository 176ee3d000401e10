"""Batch keyword search: match LIKE patterns against article titles and descriptions, without embeddings.

A text can match a pattern only if it contains every trigram of the pattern's literal substrings. Articles and searches
are therefore joined on one such trigram, and the pattern is evaluated only on those candidates. Small sets of searches
are broadcast, so articles are matched without a shuffle. Large sets are shuffled on each pattern's rarest trigram, with
frequent trigrams salted to avoid skew. Only patterns without three consecutive literal characters are compared with
every article, using a tiled cross join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    count,
    element_at,
    explode,
    first,
    flatten,
    format_string,
    get,
    isnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from marketlake.execution import (
    materialize_lookup,
    materialize,
    optimizer_barrier,
    repartition_small_input,
    get_shuffle_parallelism,
)
from marketlake.functions.text import fill_null, normalize_ticker_filter
from marketlake.operators.keyed import join_lookup, top_n_per_key
from marketlake.operators.retrieval.matching import can_broadcast
from marketlake.operators.retrieval.search import CITATION_COLUMNS, DEFAULT_TOP_K

# Keyword matching is binary, so every hit gets the same score.
MATCH_SCORE = 0.88

_SEARCH_FIELDS = ("title", "description")
_PATTERN_COLUMNS = ("scope", "literal", "regex")
_POSTING_KEY = ["scope", "gram"]
_ANY_TICKER = ""

# Target number of candidate pairs per salt bucket of a trigram, and of patterns per tile.
_PAIRS_PER_SALT = 1_000_000
_PATTERNS_PER_TILE = 2_048

# The text between two `%` wildcards becomes an atomic group that commits to its first match, which prevents
# catastrophic backtracking however many wildcards a pattern has.
_WILDCARDS = {"%": ")(?>.*?", "_": "."}
_BYTES_PER_CHARACTER = 16


def find_keyword_hits(
    articles: DataFrame, queries: DataFrame, within_ticker: bool = False
) -> DataFrame:
    """Return, for each query, the first `top_k` articles by id whose title or description contains the query text.

    Matching is case-insensitive. `%` matches any sequence of characters and `_` matches exactly one, unless escaped
    with a backslash.
    """
    queries = queries.withColumn("top_k", fill_null("top_k", DEFAULT_TOP_K)).filter(
        "top_k > 0"
    )
    size_aggs = (
        count("*"),
        F.sum(length("query_text")) * _BYTES_PER_CHARACTER,
        F.sum("top_k"),
        F.max("top_k"),
    )
    *query_stats, most_hits = (size or 0 for size in queries.agg(*size_aggs).first())
    use_broadcast = can_broadcast(queries.sparkSession, *query_stats)

    scope = (
        fill_null(normalize_ticker_filter("ticker"), _ANY_TICKER)
        if within_ticker
        else lit(_ANY_TICKER)
    )
    scopes = array_distinct(
        array(lit(_ANY_TICKER), *(["ticker"] if within_ticker else []))
    )
    searches = queries.select(
        "query_id", "top_k", optimizer_barrier(scope).alias("scope"), *_parse_pattern()
    )
    texts = repartition_small_input(
        articles.select("article_id", "ticker", *_SEARCH_FIELDS)
    )
    texts = texts.select(
        "article_id",
        scopes.alias("scopes"),
        *(optimizer_barrier(lower(name)).alias(name) for name in _SEARCH_FIELDS),
    )

    ranked = (_find_hits_by_broadcast if use_broadcast else _find_hits_by_shuffle)(
        texts, searches, most_hits
    )
    hits = ranked.filter("hit_rank <= top_k").select(
        "query_id", "hit_rank", "article_id"
    )
    score = lit(MATCH_SCORE)
    return articles.join(
        broadcast(hits) if use_broadcast else hits, "article_id"
    ).select(
        "query_id",
        "hit_rank",
        "article_id",
        "ticker",
        "title",
        col("description").alias("chunk_text"),
        score.alias("similarity_score"),
        score.alias("reranked_score"),
        *CITATION_COLUMNS[1:],
    )


def _find_hits_by_broadcast(
    texts: DataFrame, searches: DataFrame, most_hits: int
) -> DataFrame:
    """Broadcast join on the middle trigram of each `literal`. Finding the rarest is not worth it for few searches."""
    middle_trigram = substr("literal", shiftright(length("literal"), 1), lit(3))
    keyed_searches = searches.drop("grams").withColumn(
        "gram", when(length("literal") >= 3, middle_trigram).otherwise("")
    )
    candidates = _build_postings(texts, array_append(_text_trigrams(), "")).join(
        broadcast(keyed_searches), _POSTING_KEY
    )
    matches = candidates.filter(_is_match()).select("query_id", "top_k", "article_id")
    return top_n_per_key(matches, ["query_id"], ["article_id"], most_hits, "hit_rank")


def _find_hits_by_shuffle(
    texts: DataFrame, searches: DataFrame, most_hits: int
) -> DataFrame:
    """Match with shuffle joins, evaluating each distinct pattern and scope once. Its lowest `query_id` is the `pattern_id`."""
    searches = materialize(
        searches.withColumn("pattern", struct(*_PATTERN_COLUMNS)), "searches"
    )
    patterns = searches.groupBy("pattern").agg(
        F.min("query_id").alias("pattern_id"), first("grams").alias("grams")
    )
    patterns = materialize(patterns.select("*", "pattern.*"), "patterns")
    with_grams = patterns.filter(F.size("grams") > 0)
    without_grams = patterns.filter(F.size("grams") == 0)
    candidates = _find_trigram_candidates(texts, with_grams).unionByName(
        _find_tiled_candidates(texts, without_grams)
    )
    matches = candidates.filter(_is_match()).select("pattern_id", "article_id")
    hits = top_n_per_key(matches, ["pattern_id"], ["article_id"], most_hits, "hit_rank")
    searches_with_pattern_id = join_lookup(
        searches, patterns.select("pattern", "pattern_id"), "pattern"
    )
    return join_lookup(searches_with_pattern_id, hits, "pattern_id", "inner")


def _find_trigram_candidates(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair each pattern with the articles containing its rarest trigram. Text is shuffled once, not per trigram."""
    postings = _build_postings(texts, _text_trigrams()).select(
        *_POSTING_KEY, "article_id"
    )
    pattern_grams = patterns.select(
        "pattern_id", *_PATTERN_COLUMNS, explode("grams").alias("gram")
    )
    gram_counts = join_lookup(
        pattern_grams, postings.groupBy(*_POSTING_KEY).count(), _POSTING_KEY
    ).fillna({"count": 0})
    rarest = gram_counts.groupBy("pattern_id", *_PATTERN_COLUMNS).agg(
        F.min(struct("count", "gram")).alias("rarest")
    )
    keyed_patterns = materialize(
        rarest.select("pattern_id", *_PATTERN_COLUMNS, "rarest.*").filter("count > 0"),
        "rarest-trigrams",
    )
    salt_counts = materialize_lookup(
        keyed_patterns.groupBy(*_POSTING_KEY).agg(
            ceil(F.sum("count") / _PAIRS_PER_SALT).alias("lanes")
        ),
        "lanes",
    )

    salted_postings = postings.join(salt_counts, _POSTING_KEY).withColumn(
        "lane", pmod(xxhash64("article_id"), col("lanes"))
    )
    replicated_patterns = keyed_patterns.join(salt_counts, _POSTING_KEY).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    pairs = salted_postings.join(replicated_patterns, [*_POSTING_KEY, "lane"]).select(
        "pattern_id", *_PATTERN_COLUMNS, "article_id"
    )
    return pairs.join(texts.drop("scopes"), "article_id")


def _find_tiled_candidates(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair each pattern with every article in its scope. Each side is hashed on one grid axis and replicated on the other."""
    num_rows = math.ceil(patterns.count() / _PATTERNS_PER_TILE)
    num_columns = 4 * get_shuffle_parallelism(texts.sparkSession)

    def assign_tiles(
        df: DataFrame,
        key: str,
        hash_axis: str,
        num_buckets: int,
        replica_axis: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_index = explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        return df.withColumn(
            hash_axis, pmod(xxhash64(key), lit(num_buckets))
        ).withColumn(replica_axis, replica_index)

    tiled_articles = assign_tiles(
        texts.withColumn("scope", explode("scopes")),
        "article_id",
        "column",
        num_columns,
        "row",
        num_rows,
    )
    tiled_patterns = assign_tiles(
        patterns.select("pattern_id", *_PATTERN_COLUMNS),
        "pattern_id",
        "row",
        max(num_rows, 1),
        "column",
        num_columns,
    )
    pairs = (
        tiled_articles.drop("scopes")
        .join(tiled_patterns, ["scope", "row", "column"])
        .drop("row", "column")
    )
    return pairs if num_rows else pairs.limit(0)


def _build_postings(texts: DataFrame, grams: Column) -> DataFrame:
    return texts.withColumn("scope", explode("scopes")).withColumn(
        "gram", explode(grams)
    )


def _text_trigrams() -> Column:
    return array_distinct(_extract_trigrams(concat_ws("\n", *_SEARCH_FIELDS)))


def _extract_trigrams(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)(?=(...))."), 1)


def _parse_pattern() -> tuple[Column, Column, Column]:
    """Parse a query into its longest `literal`, its `grams` and a `regex`, which is null if a substring check suffices."""
    like_pattern = concat(lit("%"), lower("query_text"), lit("%"))
    tokens = regexp_extract_all(like_pattern, lit(r"(?s)\\?."), 0)
    escaped_literals = regexp_extract_all(
        like_pattern, lit(r"(?s)(?:\\.|[^%_\\])++"), 0
    )
    literals = transform(
        escaped_literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )
    longest_literal = get(
        array_sort(literals, lambda left, right: length(right) - length(left)), 0
    )

    def token_to_regex(token: Column) -> Column:
        wildcards = (
            when(token == wildcard, regex) for wildcard, regex in _WILDCARDS.items()
        )
        return coalesce(
            *wildcards, format_string(r"\x{%x}", F.ascii(F.right(token, lit(1))))
        )

    regex = concat(
        lit(r"(?s)\A(?>"),
        array_join(transform(tokens, token_to_regex), ""),
        lit(r"\z)"),
    )
    is_plain_substring = (
        (F.size(literals) <= 1)
        & ~array_contains(tokens, "_")
        & (element_at(tokens, -1) == "%")
    )
    grams = array_distinct(flatten(transform(literals, _extract_trigrams)))
    return (
        fill_null(longest_literal, "").alias("literal"),
        grams.alias("grams"),
        when(~is_plain_substring, regex).alias("regex"),
    )


def _is_match() -> Column:
    def matches_pattern(text: str) -> Column:
        return when(
            contains(text, "literal"), isnull("regex") | rlike(text, col("regex"))
        )

    return matches_pattern("title") | matches_pattern("description")
