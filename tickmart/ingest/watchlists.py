"""Parse watchlists: manually entered, comma-separated lists of symbols."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tickmart.functions.symbols import parse_symbol_list


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return one row per ``watchlist_id`` and ``symbol``."""
    return watchlists.select(
        "watchlist_id", explode(parse_symbol_list(col("symbols"))).alias("symbol")
    )


def get_watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct ``symbol`` values across all watchlists."""
    return explode_watchlists(watchlists).select("symbol").distinct()
