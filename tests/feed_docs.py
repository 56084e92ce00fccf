"""Builders of small station documents and raw rows for tests.

All station names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

KEYS = ("TerminalName", "Installed", "Locked", "InstallDate", "RemovalDate", "Temporary",
        "NbBikes", "NbEmptyDocks", "NbDocks", "NbStandardBikes", "NbEBikes")


def props(modified="2024-03-05T12:58:01.250Z", **values):
    base = {"TerminalName": "000001", "Installed": "true", "Locked": "false",
            "InstallDate": "2010-07-12", "RemovalDate": "", "Temporary": "false",
            "NbBikes": "12", "NbEmptyDocks": "8", "NbDocks": "20", "NbStandardBikes": "9",
            "NbEBikes": "3"}
    base.update(values)
    return [{"key": k, "value": v, "modified": modified} for k, v in base.items()]


def doc(station="Station_1", name="Mill Lane", lat=51.5, lon=-0.125, bag=None, **extra):
    d = {"id": station, "commonName": name, "lat": lat, "lon": lon,
         "additionalProperties": props() if bag is None else bag}
    d.update(extra)
    if station is None:
        d.pop("id")
    return d


def raw_rows(docs_by_file, landed="2024-03-05 13:01:00"):
    """(json, filename, landed_at) rows; ``docs_by_file`` maps name -> docs."""
    t = dt.datetime.fromisoformat(landed)
    rows = []
    for name, docs in docs_by_file.items():
        for d in docs:
            rows.append((d if isinstance(d, str) else json.dumps(d), name, t))
    return rows


RAW_DDL = "json string, filename string, landed_at timestamp_ntz"
