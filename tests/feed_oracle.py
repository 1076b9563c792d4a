"""Brute-force Python statement of the feed rules, for comparing with the Spark jobs.

It reads the small test tables with pyarrow and walks every reply and row in
plain Python (xml.etree), independently of the Spark code paths.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

INT_RE = re.compile(r"^[+-]?[0-9]+")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS_RE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")
INT32 = (-2**31, 2**31 - 1)
INT64 = (-2**63, 2**63 - 1)


class Bad(Exception):
    pass


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def classify(responses, traders):
    """(response, reason, rows) for every reply; rows are attribute dicts of the first rowset."""
    registered = {t["character_id"] for t in traders if t["character_id"] is not None}
    out = []
    for r in responses:
        reason, rows = None, None
        status = r["http_status"]
        if r["character_id"] not in registered:
            reason = "unregistered_account"
        elif status is None or not 200 <= status <= 299:
            reason = "http_error"
        elif r["body"] is None:
            reason = "no_body"
        else:
            try:
                root = ET.fromstring(r["body"])
            except ET.ParseError:
                root = None
                reason = "bad_xml"
            if root is not None:
                result = root.find("result")
                if result is None:
                    reason = "no_result"
                else:
                    rowset = result.find("rowset")
                    if rowset is None:
                        reason = "no_rowset"
                    else:
                        rows = [dict(e.attrib) for e in rowset.findall("row")]
        out.append((r, reason, rows))
    return out


def _int(raw, bounds):
    if raw is None:
        return None
    if not INT_RE.fullmatch(raw):
        raise Bad
    v = int(raw)
    if not bounds[0] <= v <= bounds[1]:
        raise Bad
    return v


def _price(raw):
    if raw is None:
        return None
    if not DEC_RE.fullmatch(raw):
        raise Bad
    try:
        v = Decimal(raw).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        raise Bad
    if abs(v) >= Decimal(10) ** 13:
        raise Bad
    return v


def _ts(raw):
    if raw is None:
        return None
    m = TS_RE.fullmatch(raw)
    if not m:
        raise Bad
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        raise Bad


def _text(raw):
    return raw


TRADE_SPEC = [("transactionID", "transaction_id", lambda v: _int(v, INT64)),
              ("transactionDateTime", "transaction_date", _ts),
              ("quantity", "quantity", lambda v: _int(v, INT32)),
              ("typeID", "type_id", lambda v: _int(v, INT64)),
              ("price", "price", _price),
              ("clientName", "client_name", _text),
              ("stationID", "station_id", lambda v: _int(v, INT32)),
              ("transactionType", "transaction_type", lambda v: 1 if v == "buy" else 0)]

ORDER_SPEC = [("orderID", "order_id", lambda v: _int(v, INT64)),
              ("issued", "issued_date", _ts),
              ("typeID", "type_id", lambda v: _int(v, INT64)),
              ("price", "price", _price),
              ("bid", "order_type", lambda v: "buy" if v == "1" else "sell"),
              ("stationID", "station_id", lambda v: _int(v, INT32)),
              ("range", "range", lambda v: _int(v, INT32)),
              ("volEntered", "vol_entered", lambda v: _int(v, INT32)),
              ("volRemaining", "vol_remaining", lambda v: _int(v, INT32)),
              ("orderState", "order_state", lambda v: _int(v, INT32))]


def typed_rows(classified, feed):
    """(good rows as dicts, violations as tuples) of accepted replies of ``feed``."""
    spec, id_attr = (TRADE_SPEC, "transactionID") if feed == "WalletTransactions" else (ORDER_SPEC, "orderID")
    good, bad = [], []
    for r, reason, rows in classified:
        if reason is not None or r["feed"] != feed:
            continue
        for pos, attrs in enumerate(rows):
            if attrs.get(id_attr) is None:
                bad.append((r["response_id"], pos, feed, "missing_id", id_attr, None))
                continue
            rec = {"response_id": r["response_id"], "pos": pos, "observed_at": r["observed_at"],
                   "character_id": r["character_id"]}
            failed = None
            for attr, col, conv in spec:
                try:
                    rec[col] = conv(attrs.get(attr))
                except Bad:
                    failed = attr
                    break
            if failed:
                bad.append((r["response_id"], pos, feed, "bad_value", failed, attrs.get(failed)))
            else:
                good.append(rec)
    return good, bad


def arrival(rec):
    return (rec["observed_at"], rec["response_id"], rec["pos"])


LEDGER = ["transaction_id", "character_id", "transaction_date", "quantity", "type_id", "price",
          "client_name", "station_id", "transaction_type"]
BOOK = ["order_id", "character_id", "issued_date", "type_id", "price", "order_type", "station_id",
        "range", "vol_entered", "vol_remaining", "order_state"]
MUTABLE = ["price", "vol_remaining", "order_state"]


def new_trades(good, stored):
    stored_ids = {t["transaction_id"] for t in stored}
    first = {}
    for rec in sorted(good, key=arrival):
        if rec["transaction_id"] in stored_ids or rec["transaction_id"] in first:
            continue
        first[rec["transaction_id"]] = rec
    return [tuple(rec[c] for c in LEDGER) for rec in first.values()]


def load_orders(snaps, stored):
    """(book rows, history rows) following the walk in arrival order."""
    book = {o["order_id"]: dict(o) for o in stored}
    history = []
    for s in sorted(snaps, key=arrival):
        oid = s["order_id"]
        if oid not in book:
            book[oid] = {c: s[c] for c in BOOK}
            changed = True
        else:
            cur = book[oid]
            changed = any(cur[c] != s[c] for c in MUTABLE)
            for c in MUTABLE:
                cur[c] = s[c]
        if changed:
            row = book[oid]
            history.append((oid, s["observed_at"], s["response_id"], s["pos"],
                            *[row[c] for c in BOOK if c != "order_id"]))
    return [tuple(o[c] for c in BOOK) for o in book.values()], history


COMPARED = ["character_id", "transaction_date", "quantity", "type_id", "price", "client_name",
            "station_id", "transaction_type"]


def trade_id_conflicts(good, stored):
    kept = {t["transaction_id"]: t for t in stored}
    for rec in sorted(good, key=arrival):
        kept.setdefault(rec["transaction_id"], rec)
    out = []
    for rec in good:
        k = kept[rec["transaction_id"]]
        diff = [c for c in COMPARED if rec[c] != k[c]]
        if diff:
            out.append((rec["transaction_id"], rec["response_id"], rec["pos"], ",".join(diff),
                        k["price"], rec["price"]))
    return out


def _day_sides(trades):
    out = {}
    for t in trades:
        if t["transaction_date"] is None:
            continue
        d = t["transaction_date"].date()
        b, s = out.get(d, (Decimal(0), Decimal(0)))
        v = None if t["price"] is None or t["quantity"] is None else t["price"] * t["quantity"]
        if v is not None and t["transaction_type"] == 1:
            b += v
        if v is not None and t["transaction_type"] == 0:
            s += v
        out[d] = (b, s)
    return out


def restated_days(good, stored):
    added = [dict(zip(LEDGER, r)) for r in new_trades(good, stored)]
    before = _day_sides(stored)
    after = _day_sides(stored + added)
    counts = {}
    for a in added:
        if a["transaction_date"] is not None:
            d = a["transaction_date"].date()
            counts[d] = counts.get(d, 0) + 1
    out = []
    for d, (b1, s1) in after.items():
        b0, s0 = before.get(d, (Decimal(0), Decimal(0)))
        if b0 != b1 or s0 != s1:
            out.append((d, b0, b1, s0, s1, counts.get(d, 0)))
    return out


def stale_active_orders(classified, good_orders, stored):
    book, _ = load_orders(good_orders, stored)
    latest = {}
    for r, reason, _ in classified:
        if reason is None and r["feed"] == "MarketOrders":
            key = (r["observed_at"], r["response_id"])
            if r["character_id"] not in latest or key > latest[r["character_id"]]:
                latest[r["character_id"]] = key
    listed = {(g["response_id"], g["order_id"]) for g in good_orders}
    last_seen = {}
    for g in good_orders:
        last_seen[g["order_id"]] = max(last_seen.get(g["order_id"], g["observed_at"]), g["observed_at"])
    out = []
    for row in book:
        o = dict(zip(BOOK, row))
        if o["order_state"] != 0 or o["character_id"] not in latest:
            continue
        if (latest[o["character_id"]][1], o["order_id"]) in listed:
            continue
        out.append((o["order_id"], o["character_id"], o["type_id"], last_seen.get(o["order_id"])))
    return out


def feed_poll_health(classified):
    groups = {}
    for r, reason, _ in classified:
        groups.setdefault((r["character_id"], r["feed"]), []).append((r, reason))
    out = []
    for (cid, feed), items in groups.items():
        items.sort(key=lambda x: x[0]["response_id"])
        late, running = 0, None
        for r, _ in items:
            if running is not None and r["observed_at"] < running:
                late += 1
            running = r["observed_at"] if running is None else max(running, r["observed_at"])
        oks = [r["observed_at"] for r, reason in items if reason is None]
        out.append((cid, feed, len(items), len(oks),
                    sum(1 for _, x in items if x == "http_error"),
                    sum(1 for _, x in items if x in ("no_body", "bad_xml", "no_result", "no_rowset")),
                    sum(1 for _, x in items if x == "unregistered_account"),
                    max(oks) if oks else None, late))
    return out


def order_lifecycle(good_orders, stored):
    book, history = load_orders(good_orders, stored)
    final = {row[0]: dict(zip(BOOK, row)) for row in book}
    stored_price = {o["order_id"]: o["price"] for o in stored}
    seen = {}
    for g in good_orders:
        lo, hi = seen.get(g["order_id"], (g["observed_at"], g["observed_at"]))
        seen[g["order_id"]] = (min(lo, g["observed_at"]), max(hi, g["observed_at"]))
    price_at = BOOK.index("price") + 3
    per = {}
    for h in history:
        per.setdefault(h[0], []).append(h)
    out = []
    for oid, (lo, hi) in seen.items():
        rows = per.get(oid, [])
        reprices = 0
        prev_known = oid in stored_price
        prev = stored_price.get(oid)
        for h in rows:
            if prev_known and h[price_at] != prev:
                reprices += 1
            prev, prev_known = h[price_at], True
        out.append((oid, lo, hi, len(rows), reprices, final[oid]["order_state"], final[oid]["vol_remaining"]))
    return out


def duplicate_landings(responses):
    first = {}
    for r in sorted(responses, key=lambda x: x["response_id"]):
        key = (r["character_id"], r["feed"], r["observed_at"], r["http_status"], r["body"])
        first.setdefault(key, r["response_id"])
    out = []
    for r in responses:
        key = (r["character_id"], r["feed"], r["observed_at"], r["http_status"], r["body"])
        if first[key] < r["response_id"]:
            out.append((r["response_id"], first[key], r["character_id"], r["feed"], r["observed_at"]))
    return out


def account_load_summary(classified, stored_ledger, stored_book):
    gt, bt = typed_rows(classified, "WalletTransactions")
    go, bo = typed_rows(classified, "MarketOrders")
    by_resp = {}
    for r, reason, _ in classified:
        by_resp[r["response_id"]] = (r["character_id"], r["feed"])
    stats = {}

    def bump(rid, field, n=1):
        key = by_resp[rid]
        s = stats.setdefault(key, {"responses": 0, "refused": 0, "parsed": 0, "bad": 0, "stored": 0})
        s[field] += n

    for r, reason, _ in classified:
        bump(r["response_id"], "responses")
        if reason is not None:
            bump(r["response_id"], "refused")
    for g in gt + go:
        bump(g["response_id"], "parsed")
    for b in bt + bo:
        bump(b[0], "bad")
    stored_ids = {t["transaction_id"] for t in stored_ledger}
    first = {}
    for rec in sorted(gt, key=arrival):
        if rec["transaction_id"] not in stored_ids:
            first.setdefault(rec["transaction_id"], rec)
    for rec in first.values():
        bump(rec["response_id"], "stored")
    _, history = load_orders(go, stored_book)
    for h in history:
        bump(h[2], "stored")
    return [(c, f, s["responses"], s["refused"], s["parsed"], s["bad"], s["stored"])
            for (c, f), s in stats.items()]
