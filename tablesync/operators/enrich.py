"""Attach shop-account columns to source lines.

The account dimension is small in practice, but it grows with the business,
so it is broadcast only after a bounded count proves it fits; otherwise the
join shuffles on ``account_id`` and adaptive execution splits the hot shop
account (one shop may carry a large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.conform import conform
from tablesync.spec import ACCOUNT_ATTRIBUTES, KEY, LINE_COLUMNS, STORED_COLUMNS

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def enrich(
    lines: DataFrame,
    accounts: DataFrame,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    broadcast_accounts: bool | None = None,
) -> DataFrame:
    """Join lines to accounts on exact ``account_id`` (NULL matches nothing).

    ``how='inner'`` drops lines of unknown accounts, ``how='left'`` keeps them
    with NULL account columns.  A line matching k account rows yields k rows.
    Output: the line columns followed by the account attributes.
    ``broadcast_accounts`` passes a size check already made by the caller
    (None checks here).
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    dim = accounts.select("account_id", *ACCOUNT_ATTRIBUTES)
    if broadcast_accounts is None:
        broadcast_accounts = fits_broadcast(dim, max_broadcast_rows)
    if broadcast_accounts:
        dim = F.broadcast(dim)
    line_cols = [c for c in lines.columns]
    joined = lines.alias("l").join(dim.alias("a"), F.col("l.account_id") == F.col("a.account_id"), how)
    return joined.select(*[F.col(f"l.{c}") for c in line_cols], *[F.col(f"a.{c}") for c in ACCOUNT_ATTRIBUTES])


def source_extract(lines: DataFrame, accounts: DataFrame, how: str = "left", **kw) -> DataFrame:
    """The source extract in the stored column order, raw values kept, plus ``updated_at``."""
    return enrich(lines, accounts, how, **kw).select(*STORED_COLUMNS, "updated_at")


def conformed_snapshot(lines: DataFrame, accounts: DataFrame, how: str = "left", keep: tuple[str, ...] = (), **kw) -> DataFrame:
    """Enrich, then conform every column to stored types and defaults."""
    return conform(enrich(lines, accounts, how, **kw), keep=keep)


def enrich_inner_lines(lines: DataFrame, accounts: DataFrame, **kw) -> DataFrame:
    """Inner enrichment with raw values: the 16 line columns then the account columns."""
    return enrich(lines, accounts, "inner", **kw).select(*LINE_COLUMNS, *ACCOUNT_ATTRIBUTES)


def lookup_by_keys(lines: DataFrame, keys: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """Source lines whose raw key equals a listed key exactly (NULL parts never match).

    The key list is de-duplicated and semi-joined, so repeated list entries
    never multiply lines; adaptive execution broadcasts a small list.
    """
    wanted = keys.select(*key).dropna().distinct()
    return lines.join(wanted, list(key), "left_semi").select(*lines.columns)
