"""Append to the stored price history and incrementally maintain the latest bar per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.prices import latest_quotes, build_new_snapshots
from marketlake.schemas import PRICE_SNAPSHOTS
from marketlake.sources.lake import Lake, TableOffset

NEWEST_BARS = "newest_bars"


def append_quotes(lake: Lake, quotes: DataFrame) -> DataFrame:
    """Append the bronze quotes that are not yet in the price history, and return the new snapshots."""
    return lake.append(
        PRICE_SNAPSHOTS,
        build_new_snapshots(lake.read(PRICE_SNAPSHOTS), quotes, _get_max_id(lake) + 1),
    )


def newest_bars(lake: Lake) -> DataFrame:
    """Return the `latest_quotes` of the price history, refreshing a materialized result from its high-water mark.

    Only bars appended since the last refresh are scanned, and a late-arriving bar never replaces a newer stored one.
    The full history is scanned on the first run and after it is overwritten. A dry run persists nothing, because no
    later run would read the result.
    """
    if lake.is_dry_run:
        return latest_quotes(lake.read(PRICE_SNAPSHOTS))
    metadata = lake.note(NEWEST_BARS)
    current_offset = lake.mark(PRICE_SNAPSHOTS)
    processed_offset = TableOffset(**metadata) if metadata else None
    if processed_offset == current_offset:
        return lake.read(NEWEST_BARS)
    new_bars = lake.read_since(PRICE_SNAPSHOTS, processed_offset)
    bars = (
        lake.read(PRICE_SNAPSHOTS)
        if new_bars is None
        else new_bars.unionByName(lake.read(NEWEST_BARS))
    )
    return lake.replace(NEWEST_BARS, latest_quotes(bars), current_offset._asdict())


def _get_max_id(lake: Lake) -> int:
    """Return the maximum snapshot id. Ids increase with each append, so it is in the latest non-empty version."""
    for version in reversed(lake.versions(PRICE_SNAPSHOTS)):
        (max_id,) = lake.read_version(version).agg(F.max("id")).first()
        if max_id is not None:
            return max_id
    return lake.read(PRICE_SNAPSHOTS).agg(F.max("id")).first()[0] or 0
