"""A plain-Python statement of the bronze rules, used to check the Spark jobs.

It reads the whole bronze table into memory, which is fine for test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
WHOLE = re.compile(r"^\s*[+-]?[0-9]+(\.0+)?\s*$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}:?\d{2})?$")
FOLDERS = re.compile(r"^level=bronze/source=(lta|hdb)/(year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2}))/")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SPECIAL = re.compile(r"^[+-]?(nan|inf|infinity)$", re.I)
ABSENT = object()


def current(path: str) -> dict[str, tuple]:
    t = pq.read_table(path).to_pylist()
    best: dict[str, dict] = {}
    for r in t:
        k = r["object_key"]
        if k not in best or r["landed_at"] > best[k]["landed_at"]:
            best[k] = r
    return {k: (r["landed_at"], r["body"]) for k, r in best.items()}


def whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v.is_integer() else None
    if isinstance(v, str) and WHOLE.match(v):
        return int(re.search(r"[+-]?[0-9]+", v).group(0))
    return None


def instant(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("z", "Z"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC).replace(tzinfo=None)


def parse(body):
    if body is None or not body.lstrip().startswith("{"):
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _get(d, k):
    return d.get(k, ABSENT)


def _missing(v):
    return v is ABSENT or v is None


def envelope_errors(v):
    if v is None:
        return ["not_json"]
    e = []
    for f in ("timestamp", "poll_start", "poll_end"):
        x = _get(v, f)
        if _missing(x):
            e.append(f"missing_{f}")
        elif instant(x) is None:
            e.append(f"bad_{f}")
    x = _get(v, "source")
    if _missing(x):
        e.append("missing_source")
    elif not isinstance(x, str):
        e.append("bad_source")
    for f in ("pages", "records_count"):
        x = _get(v, f)
        if _missing(x):
            e.append(f"missing_{f}")
        elif whole(x) is None:
            e.append(f"bad_{f}")
    x = _get(v, "value")
    if _missing(x):
        e.append("missing_value")
    elif not isinstance(x, list):
        e.append("bad_value")
    return sorted(set(e))


def _int_check(e, d, f, prefix=""):
    x = _get(d, f)
    n = whole(x) if not _missing(x) else None
    if _missing(x):
        e.append(f"{prefix}missing_{f}")
    elif n is None or n < 0 or n > 2147483647:
        e.append(f"{prefix}bad_{f}")


def _text_check(e, d, f, allowed=None, optional=False):
    x = _get(d, f)
    if _missing(x):
        if not optional:
            e.append(f"missing_{f}")
    elif not isinstance(x, str) or (allowed is not None and x not in allowed):
        e.append(f"bad_{f}")


def lta_errors(r):
    if not isinstance(r, dict):
        return ["not_object"]
    e = []
    _text_check(e, r, "CarParkID")
    _text_check(e, r, "Location")
    _int_check(e, r, "AvailableLots")
    _text_check(e, r, "LotType", ["C", "H", "S", "Y"])
    _text_check(e, r, "Agency", ["HDB", "LTA", "URA"])
    _text_check(e, r, "Area", optional=True)
    _text_check(e, r, "Development", optional=True)
    return sorted(set(e))


def hdb_errors(r):
    if not isinstance(r, dict):
        return ["not_object"]
    e = []
    _text_check(e, r, "carpark_number")
    _text_check(e, r, "update_datetime")
    info = _get(r, "carpark_info")
    if _missing(info):
        e.append("missing_carpark_info")
    elif not isinstance(info, list):
        e.append("bad_carpark_info")
    elif not info:
        e.append("empty_carpark_info")
    else:
        for i, x in enumerate(info):
            p = f"info_{i}_"
            if not isinstance(x, dict):
                e.append(p + "not_object")
                continue
            _int_check(e, x, "lots_available", p)
            _int_check(e, x, "total_lots", p)
            lt = _get(x, "lot_type")
            if lt is not ABSENT and lt not in ("C", "H", "S", "Y", "unknown"):
                e.append(p + "bad_lot_type")
    return sorted(set(e))


def files(path: str) -> list[dict]:
    out = []
    for k, (landed, body) in current(path).items():
        m = re.match(r"^level=bronze/source=(lta|hdb)/", k)
        if not m or k.endswith("/"):
            continue
        fm = FOLDERS.match(k)
        v = parse(body)
        env = envelope_errors(v)
        recs = v.get("value") if v is not None and isinstance(v.get("value"), list) else None
        check = lta_errors if m.group(1) == "lta" else hdb_errors
        rec_errors = [check(r) for r in recs] if not env else None
        folder_day = None
        if fm:
            try:
                folder_day = dt.date(int(fm.group(3)), int(fm.group(4)), int(fm.group(5)))
            except ValueError:
                folder_day = None
        out.append(
            {
                "object_key": k,
                "source": m.group(1),
                "hour_folder": fm.group(2) if fm else None,
                "folder_day": folder_day,
                "hour": int(fm.group(6)) if fm else None,
                "env_errors": env,
                "records": recs,
                "record_errors": rec_errors,
                "timestamp": instant(v.get("timestamp")) if v else None,
                "accepted": not env and all(not x for x in rec_errors),
            }
        )
    return out


def location(text):
    if text is None:
        return None, None
    toks = text.split()
    if len(toks) != 2:
        return None, None
    vals = []
    for t in toks:
        if DECIMAL.match(t) or SPECIAL.match(t):
            vals.append(float(t))
        else:
            return None, None
    return vals[0], vals[1]


def silver_rows(fs: list[dict], ingestion) -> list[tuple]:
    hdb = {}
    for f in fs:
        if f["source"] != "hdb" or not f["accepted"]:
            continue
        for pos, r in enumerate(f["records"]):
            k = (f["hour_folder"], f["timestamp"], r["carpark_number"])
            cand = (f["object_key"], pos, r["carpark_info"][0])
            if k not in hdb or cand[:2] > hdb[k][:2]:
                hdb[k] = cand
    rows = []
    for f in fs:
        if f["source"] != "lta" or not f["accepted"]:
            continue
        for pos, r in enumerate(f["records"]):
            m = hdb.get((f["hour_folder"], f["timestamp"], r["CarParkID"])) if f["hour_folder"] else None
            lat, lon = location(r["Location"])
            if m:
                info = m[2]
                lots, lot_type, total = whole(info["lots_available"]), info.get("lot_type", "unknown"), whole(info["total_lots"])
            else:
                lots, lot_type, total = whole(r["AvailableLots"]), r["LotType"], None
            rows.append(
                (r["CarParkID"], f["timestamp"], lot_type, lots, total, lat, lon, r.get("Area"), r.get("Development"),
                 r["Agency"], ingestion, f["object_key"])
            )
    return rows


def silver_rows_by_lot_type(fs: list[dict], ingestion) -> list[tuple]:
    """Silver where each location record matches the housing entry of its own lot type."""
    best = {}
    for f in fs:
        if f["source"] != "hdb" or not f["accepted"]:
            continue
        for pos, r in enumerate(f["records"]):
            for epos, e in enumerate(r["carpark_info"]):
                k = (f["hour_folder"], f["timestamp"], r["carpark_number"], e.get("lot_type", "unknown"))
                cand = (f["object_key"], pos, epos, e)
                if k not in best or cand[:3] > best[k][:3]:
                    best[k] = cand
    rows = []
    for f in fs:
        if f["source"] != "lta" or not f["accepted"]:
            continue
        for r in f["records"]:
            m = best.get((f["hour_folder"], f["timestamp"], r["CarParkID"], r["LotType"])) if f["hour_folder"] else None
            lat, lon = location(r["Location"])
            if m:
                lots, total = whole(m[3]["lots_available"]), whole(m[3]["total_lots"])
            else:
                lots, total = whole(r["AvailableLots"]), None
            rows.append(
                (r["CarParkID"], f["timestamp"], r["LotType"], lots, total, lat, lon, r.get("Area"), r.get("Development"),
                 r["Agency"], ingestion, f["object_key"])
            )
    return rows
