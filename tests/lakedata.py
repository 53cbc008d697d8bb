"""Stored snapshot files for tests, written record by record where they are needed.

The sites below are made up. `listed` is a record of the location feed, `counted`
one of the housing feed, and `stored` the file that holds them.
"""

import datetime as dt
import json

DAY = dt.date(2025, 2, 18)
SITES = {
    "Q7": ("HDB", "", "Cedar Rise 7", "1.4402 103.7719"),
    "318": ("HDB", "", "Lantern Court", "1.3327 103.9405"),
    "W40": ("URA", "Old Wharf", "Wharf Market", "1.2755 103.8460"),
    "M-2": ("LTA", "Hilltop", "Mall on the Hill", "1.3011 103.8388"),
}


def at(clock, day=DAY):
    """A UTC time of the test day, such as at("07:20")."""
    return dt.datetime.combine(day, dt.time.fromisoformat(clock), dt.timezone.utc)


def listed(site, free, lot_type="C", **changes):
    agency, area, development, location = SITES[site]
    fields = {"CarParkID": site, "LotType": lot_type, "AvailableLots": free, "Agency": agency}
    return fields | {"Area": area, "Development": development, "Location": location} | changes


def counted(number, *entries, **changes):
    """Entries are (lot type, free lots, total lots)."""
    info = [{"lot_type": t, "lots_available": str(free), "total_lots": str(total)} for t, free, total in entries]
    return {"carpark_number": number, "update_datetime": "2025-02-18T15:01:44", "carpark_info": info} | changes


def object_key(source, slot, name=None):
    return f"level=bronze/source={source}/year={slot:%Y}/month={slot:%m}/day={slot:%d}/hour={slot:%H}/" + (name or f"snapshot_{slot.isoformat()}.json")


def stored(source, slot, *records, landed_after=3, name=None, body=None):
    """One version of an object: its key, when it landed (minutes after the slot), its text."""
    start, landed = slot + dt.timedelta(seconds=40), slot + dt.timedelta(minutes=landed_after)
    envelope = {
        "source": source,
        "timestamp": slot.isoformat(),
        "poll_start": start.isoformat(),
        "poll_end": (start + dt.timedelta(seconds=4)).isoformat(),
        "pages": 1,
        "records_count": len(records),
        "value": list(records),
    }
    return object_key(source, slot, name), landed, json.dumps(envelope) if body is None else body


def objects(spark, files):
    return spark.createDataFrame(files, "object_key string, landed_at timestamp, body string")


PAGES = "source string, poll_start timestamp, poll_end timestamp, page int, status int, body string"


def lta_poll(clock, *pages, seconds=4):
    """Pages are lists of records, or (status, text)."""
    start = at(clock)
    for number, page in enumerate(pages, 1):
        status, body = page if isinstance(page, tuple) else (200, json.dumps({"value": page}))
        yield "lta", start, start + dt.timedelta(seconds=seconds), number, status, body


def hdb_poll(clock, *records):
    start = at(clock)
    yield "hdb", start, start + dt.timedelta(seconds=2), 1, 200, json.dumps({"items": [{"carpark_data": [*records]}]})
