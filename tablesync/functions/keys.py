"""Business-key strings, cost sums and the tolerance test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.spec import COST_ATOL, COST_RTOL, KEY


def key_string(*cols: str | Column) -> Column:
    """``account_document_line``: the parts joined by '_' for logs and reports.

    Ids render in plain decimal; the account id is kept as stored.  Built on
    conformed (non-null) values; it is a label, never a join key.
    """
    parts = cols or KEY
    return F.concat_ws("_", *[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts])


def cost_sum(prefix: str = "", columns: tuple[str, ...] = ("cost_price", "cost_total")) -> Column:
    """Unit cost plus line cost of conformed rows (NULL already 0.0)."""
    total = None
    for c in columns:
        col = F.coalesce(F.col(prefix + c).cast("double"), F.lit(0.0))
        total = col if total is None else total + col
    return total


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_close(s: Column, t: Column, atol: float = COST_ATOL, rtol: float = COST_RTOL) -> Column:
    """``s = t``, or ``t`` finite and ``|s - t| <= atol + rtol * |t|``.

    ``t`` is the stored value; the test is asymmetric like NumPy's ``isclose``.
    """
    return (s == t) | (is_finite(t) & (F.abs(s - t) <= F.lit(atol) + F.lit(rtol) * F.abs(t)))


def ranges_close(name: str, atol: float, rtol: float) -> Column:
    """Whether every source value of a key is close to every stored one, from the smallest and largest of each side.

    Reads the columns ``<name>_min``, ``<name>_max`` (source) and ``<name>_low``, ``<name>_high`` (stored).
    The ends suffice: between them a stored value moves towards the source value by much more than its limit shrinks.
    """
    ends = [is_close(F.col(f"{name}_{s}"), F.col(f"{name}_{t}"), atol, rtol) for s in ("min", "max") for t in ("low", "high")]
    return ends[0] & ends[1] & ends[2] & ends[3]
