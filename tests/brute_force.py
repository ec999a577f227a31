"""Brute-force versions of the rules in plain Python and pandas.

They restate the rules row by row, independently of the Spark code, for the
queries whose result SQL cannot state easily (JSON state, lenient text
parsing, sequential extract application).
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import numpy as np
import pandas as pd

K = ["account_id", "document_id", "line_id"]
STORED = ["line_id", "sold_at", "doc_number", "document_id", "account_id", "account_name", "is_main", "status",
          "item_code", "item_title", "quantity", "price", "cost_price", "price_total", "cost_total", "document_url",
          "client_id", "employee_id"]

# -- refresh state ------------------------------------------------------------------

_ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?$", re.A)


def parse_state(text):
    if text is None or not text.strip():
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    value = doc.get("last_resync_date")
    if not isinstance(value, str):
        return None
    m = _ISO.match(value)
    if not m:
        return None
    date, hm, sec = m.group(1), m.group(2), m.group(3)
    clock = (hm + (sec or ":00")) if hm else "00:00:00"
    try:
        return pd.Timestamp(dt.datetime.fromisoformat(f"{date} {clock}"))
    except ValueError:
        return None


def decide(force, run_at, state_json):
    last = parse_state(state_json)
    days = None if last is None else int(((run_at - last) / pd.Timedelta(microseconds=1)) / 86_400_000_000)
    if force is True:
        return "full", "forced", days, last
    if run_at.day == 1:
        return "full", "first_day", days, last
    if last is None:
        return "full", "no_state", days, last
    if days >= 30:
        return "full", "interval", days, last
    return "incremental", "none", days, last


# -- text extract ---------------------------------------------------------------------

_NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$", re.A)
_DT = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$", re.A)
ID_COLS = ["line_id", "document_id", "client_id", "employee_id"]
MEASURES = ["quantity", "price", "cost_price", "price_total", "cost_total"]
LOADED = ["line_id", "sold_at", "doc_number", "document_id", "account_id", "item_code", "item_title", "quantity",
          "price", "cost_price", "price_total", "cost_total", "document_url", "client_id", "employee_id"]


def _strip(v):
    return None if v is None else v.strip()


def text_id(v):
    t = _strip(v)
    if t is None or not _NUM.match(t):
        return "junk", 0
    d = Decimal(t)
    if d < 0 or d != d.to_integral_value() or d > 2**63 - 1:
        return "reject", None
    return "ok", int(d)


def text_measure(v):
    t = _strip(v)
    if t is None or not _NUM.match(t):
        return 0.0
    f = float(t)
    return f if np.isfinite(f) else 0.0


def text_time(v):
    t = _strip(v)
    m = _DT.match(t) if t is not None else None
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None


def split_text(df: pd.DataFrame):
    accepted, rejected = [], []
    for r in df.to_dict("records"):
        reason = None
        if text_time(r["sold_at"]) is None:
            reason = "sold_at"
        else:
            for c in ID_COLS:
                if text_id(r[c])[0] == "reject":
                    reason = c
                    break
        if reason:
            rejected.append({**r, "reason": reason})
            continue
        out = {}
        for c in LOADED:
            if c in ID_COLS:
                out[c] = text_id(r[c])[1]
            elif c in MEASURES:
                out[c] = text_measure(r[c])
            elif c == "sold_at":
                out[c] = pd.Timestamp(text_time(r[c]))
            else:
                out[c] = "" if r[c] is None else r[c]
        accepted.append(out)
    return pd.DataFrame(accepted, columns=LOADED), pd.DataFrame(rejected)


# -- sync -----------------------------------------------------------------------------

def enrich(lines: pd.DataFrame, accounts: pd.DataFrame, how: str) -> pd.DataFrame:
    """Exact equi-join on account_id; NULL matches nothing."""
    left = lines.copy()
    left["_row"] = np.arange(len(left))
    acc = accounts.dropna(subset=["account_id"])
    matched = left[left.account_id.notna()].merge(acc, on="account_id", how="inner")
    if how == "inner":
        return matched
    return pd.concat([matched, left[~left._row.isin(matched._row)]], ignore_index=True)


def conform(m: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=m.index)
    for c in STORED:
        if c in ID_COLS:
            out[c] = m[c].fillna(0).astype("int64")
        elif c in ("is_main", "status"):
            out[c] = m[c].fillna(0).astype("int16")
        elif c in MEASURES:
            out[c] = m[c].astype(float).fillna(0.0)
        elif c == "sold_at":
            if m[c].isna().any():
                raise ValueError("null sold_at")
            out[c] = m[c].dt.floor("s")
        else:
            out[c] = m[c].astype(object).where(m[c].notna(), "")
    return out


def close(s, t):
    return (s == t) | (np.isfinite(t) & (np.abs(s - t) <= 0.01 + 1e-9 * np.abs(t)))


def stamp(rows: pd.DataFrame, loaded_at) -> pd.DataFrame:
    out = rows[STORED].copy()
    out["created_at"] = loaded_at
    out["sale_month"] = (out.sold_at.dt.year * 100 + out.sold_at.dt.month).astype("int32")
    return out


def changed_keys(S: pd.DataFrame, T: pd.DataFrame) -> pd.DataFrame:
    s = S[K].assign(cs=S.cost_price + S.cost_total)
    t = T[K].assign(cs=T.cost_price + T.cost_total)
    p = s.merge(t, on=K, suffixes=("_s", "_t"))
    return p[~close(p.cs_s.to_numpy(), p.cs_t.to_numpy())][K].drop_duplicates()


def insert_only(S: pd.DataFrame, T: pd.DataFrame, loaded_at) -> pd.DataFrame:
    tk = T[K].drop_duplicates().assign(_k=1)
    s = S.merge(tk, on=K, how="left")
    return pd.concat([T[STORED + ["created_at", "sale_month"]], stamp(s[s._k.isna()], loaded_at)], ignore_index=True)


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")
