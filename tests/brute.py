"""Brute-force versions of the warehouse rules in plain pandas and Python.

They follow the rules literally -- one business day after another, one
transaction after another -- and are far too slow for real data; the tests use
them on the small tables to check the Spark jobs.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pandas as pd

SEED = pd.Timestamp("1899-01-01 00:00:00")
OPEN = datetime(5999, 12, 31)
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
AMOUNT_RE = re.compile(r"^\d+(,\d{1,2})?$")
DAY_RE = re.compile(r"_(\d{8})\.[A-Za-z]+$")


def file_day(name):
    m = DAY_RE.search(name or "")
    if not m:
        return None
    try:
        return datetime.strptime(m.group(1), "%d%m%Y").date()
    except ValueError:
        return None


def parse_time(s):
    if s is None or s == "" or not TIME_RE.match(s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_amount(s):
    from decimal import Decimal

    if s is None or s == "" or not AMOUNT_RE.match(s):
        return None
    v = Decimal(s.replace(",", "."))
    return v if v < 10_000_000 else None


def clean(s):
    if s is None:
        return None
    s = s.strip()
    return s or None


def lines(feed: pd.DataFrame) -> list[dict]:
    out = []
    for r in feed.to_dict("records"):
        r = dict(r)
        r["t"] = parse_time(r["transaction_date"])
        r["a"] = parse_amount(r["amount"])
        r["day"] = file_day(r["source_file"])
        r["valid"] = r["t"] is not None and r["a"] is not None
        out.append(r)
    return out


def facts(feed: pd.DataFrame) -> dict[str, dict]:
    best = {}
    for r in lines(feed):
        if not r["valid"]:
            continue
        tid = r["transaction_id"].strip()
        k = (r["day"], r["source_file"], r["line_no"])
        if tid not in best or k < best[tid][0]:
            best[tid] = (k, r)
    out = {}
    for tid, (_, r) in best.items():
        out[tid] = dict(
            trans_id=tid, trans_date=r["t"], amt=r["a"], card_num=clean(r["card_num"]),
            oper_type=r["oper_type"], oper_result=r["oper_result"], terminal=clean(r["terminal"]), load_date=r["day"],
        )
    return out


def run_clocks(feed: pd.DataFrame) -> dict:
    clocks = {}
    for r in lines(feed):
        if r["valid"] and r["day"] is not None:
            clocks[r["day"]] = min(clocks.get(r["day"], r["t"]), r["t"])
    return clocks


def dump_history(dump: pd.DataFrame, key_col: str, attrs: list[tuple[str, str]], clocks: dict, trim=False):
    dump = dump.copy()
    if trim:
        dump[key_col] = dump[key_col].map(clean)
    dump = dump[dump[key_col].notna()]
    days = sorted(d for d in set(dump["dump_date"]) if clocks.get(d) is not None)
    w = SEED
    versions: dict[str, dict] = {}
    for day in days:
        rows = dump[dump["dump_date"] == day].drop_duplicates(subset=[key_col])
        taken_max = None
        for r in rows.to_dict("records"):
            c = r["update_dt"] if not pd.isna(r["update_dt"]) else r["create_dt"]
            if pd.isna(c):
                continue
            c = pd.Timestamp(c)
            if c > w:
                vs = versions.setdefault(r[key_col], {})
                if c not in vs:
                    vs[c] = (tuple(r[src] for _, src in attrs), 0)
                taken_max = c if taken_max is None else max(taken_max, c)
        if taken_max is not None:
            w = max(w, taken_max)
        present = set(rows[key_col])
        clock = pd.Timestamp(clocks[day])
        for k, vs in versions.items():
            a, deleted = vs[max(vs)]
            if deleted == 0 and k not in present and clock not in vs:
                vs[clock] = (a, 1)
    return _with_ends(versions)


def _with_ends(versions):
    out = []
    for k, vs in versions.items():
        starts = sorted(vs)
        for i, s in enumerate(starts):
            end = starts[i + 1] - timedelta(days=1) if i + 1 < len(starts) else pd.Timestamp(OPEN)
            a, deleted = vs[s]
            out.append((k, *a, s.to_pydatetime(), deleted, pd.Timestamp(end).to_pydatetime()))
    return out


def terminal_history(snaps: pd.DataFrame, clocks: dict):
    snaps = snaps.copy()
    for c in ("terminal_type", "terminal_city", "terminal_address"):
        snaps[c] = snaps[c].map(lambda v: None if v is None or v == "" else v)
    snaps["day"] = snaps["source_file"].map(file_day)
    days = sorted(d for d in set(snaps["day"]) if d is not None and clocks.get(d) is not None)
    versions: dict[str, dict] = {}
    for day in days:
        rows = snaps[snaps["day"] == day]
        listing: dict[str, set] = {}
        for r in rows.to_dict("records"):
            listing.setdefault(r["terminal_id"], set()).add((r["terminal_type"], r["terminal_city"], r["terminal_address"]))
        clock = pd.Timestamp(clocks[day])
        for k, rowset in listing.items():
            if len(rowset) != 1:
                continue
            (a,) = rowset
            vs = versions.setdefault(k, {})
            latest = vs[max(vs)] if vs else None
            if latest is None or latest[1] == 1 or latest[0] != a:
                if clock not in vs:
                    vs[clock] = (a, 0)
        for k, vs in versions.items():
            if k in listing:
                continue
            a, deleted = vs[max(vs)]
            if deleted == 0 and clock not in vs:
                vs[clock] = (a, 1)
    return _with_ends(versions)


def version_lookup(hist_rows, n_attrs):
    """key -> sorted list of (start, attrs) from brute history rows."""
    idx: dict[str, list] = {}
    for row in hist_rows:
        k = row[0]
        idx.setdefault(k.strip() if isinstance(k, str) else k, []).append((row[1 + n_attrs], row[1:1 + n_attrs]))
    for v in idx.values():
        v.sort(key=lambda x: x[0])
    return idx


def as_of(idx, key, t):
    if key is None:
        return None
    best = None
    for start, attrs in idx.get(key.strip(), []):
        if start <= t:
            best = attrs
    return best


def lookup_rows(hist_rows, start_pos):
    """trimmed key -> sorted list of (start, full history row)."""
    idx: dict[str, list] = {}
    for row in hist_rows:
        k = row[0].strip() if isinstance(row[0], str) else row[0]
        idx.setdefault(k, []).append((row[start_pos], row))
    for v in idx.values():
        v.sort(key=lambda x: x[0])
    return idx


def row_as_of(idx, key, t):
    if key is None:
        return None
    best = None
    for start, row in idx.get(key.strip(), []):
        if start <= t:
            best = row
    return best


def enrich(facts_by_id, cards, accounts, clients, terminals, blacklist_rows):
    """Enriched rows as dicts; history rows are (key, attrs..., start, deleted, end) tuples."""
    ci, ai, li, ti = lookup_rows(cards, 2), lookup_rows(accounts, 3), lookup_rows(clients, 8), lookup_rows(terminals, 4)
    first = {}
    for passport, entry in blacklist_rows:
        first[passport] = min(first.get(passport, entry), entry)
    out = []
    for f in facts_by_id.values():
        t = f["trans_date"]
        card = row_as_of(ci, f["card_num"], t)
        acct = row_as_of(ai, card[1], t) if card else None
        cl = row_as_of(li, acct[2], t) if acct else None
        term = row_as_of(ti, f["terminal"], t)
        r = dict(f)
        r.update(
            account_num=card[1] if card else None,
            valid_to=acct[1] if acct else None,
            client_id=cl[0] if cl else None,
            last_name=cl[1] if cl else None, first_name=cl[2] if cl else None, patronymic=cl[3] if cl else None,
            passport_num=cl[5] if cl else None, passport_valid_to=cl[6] if cl else None, phone=cl[7] if cl else None,
            terminal_type=term[1] if term else None, terminal_city=term[2] if term else None,
        )
        r["blacklist_entry_dt"] = first.get(r["passport_num"]) if r["passport_num"] is not None else None
        out.append(r)
    return out


def _midnight(d):
    return datetime(d.year, d.month, d.day) if d is not None else None


def label(rows, cutoff, spec=False, min_ops=4):
    """trans_id -> rule, following the first-match order; spec=True uses the task-statement rules."""
    by_client: dict[str, list] = {}
    for r in rows:
        if r["client_id"] is not None:
            by_client.setdefault(r["client_id"], []).append(r)
    nb = {}
    for seq in by_client.values():
        seq.sort(key=lambda r: (r["trans_date"], r["trans_id"]))
        for i, r in enumerate(seq):
            nb[r["trans_id"]] = (seq, i)
    out = {}
    for r in rows:
        def c(x):
            return _midnight(x) if x is not None else None
        bl = r["blacklist_entry_dt"] is not None and c(r["blacklist_entry_dt"]) <= cutoff_of(cutoff, r)
        ex = r["passport_valid_to"] is not None and c(r["passport_valid_to"]) < cutoff_of(cutoff, r)
        if bl or ex:
            out[r["trans_id"]] = "R1"
            continue
        if r["valid_to"] is None or c(r["valid_to"]) < cutoff_of(cutoff, r):
            out[r["trans_id"]] = "R2"
            continue
        if r["trans_id"] not in nb:
            continue
        seq, i = nb[r["trans_id"]]
        if not spec:
            if i + 1 < len(seq):
                n = seq[i + 1]
                if (r["terminal_city"] is not None and n["terminal_city"] is not None
                        and r["terminal_city"] != n["terminal_city"]
                        and n["trans_date"] - r["trans_date"] < timedelta(hours=1)):
                    out[r["trans_id"]] = "R3"
                    continue
            if i >= 2:
                p1, p2 = seq[i - 1], seq[i - 2]
                if (r["oper_result"] == "SUCCESS" and p1["oper_result"] == "REJECT" and p2["oper_result"] == "REJECT"
                        and r["amt"] <= p1["amt"] <= p2["amt"]
                        and r["trans_date"] - p2["trans_date"] < timedelta(minutes=20)):
                    out[r["trans_id"]] = "R4"
        else:
            if city_hop_spec(seq, i):
                out[r["trans_id"]] = "R3"
                continue
            if amount_guess_spec(seq, i, min_ops):
                out[r["trans_id"]] = "R4"
    return out


def cutoff_of(cutoff, r):
    return r["trans_date"] if cutoff == "own" else cutoff


def city_hop_spec(seq, i):
    r = seq[i]
    if r["terminal_city"] is None:
        return False
    for o in seq:
        if o is r or o["terminal_city"] is None:
            continue
        if r["trans_date"] - timedelta(seconds=3599) <= o["trans_date"] <= r["trans_date"] and o["terminal_city"] != r["terminal_city"]:
            return True
    return False


def amount_guess_spec(seq, i, min_ops=4):
    k = min_ops - 1
    r = seq[i]
    if i < k or r["oper_result"] != "SUCCESS":
        return False
    chain = seq[i - k:i + 1]
    if any(x["oper_result"] != "REJECT" for x in chain[:-1]):
        return False
    if any(chain[j]["amt"] <= chain[j + 1]["amt"] for j in range(k)):
        return False
    return r["trans_date"] - chain[0]["trans_date"] < timedelta(minutes=20)
