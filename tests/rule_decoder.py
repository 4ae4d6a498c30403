"""A plain-Python decoder of JSON records, written from the acceptance rules, used as the
brute-force check of the Spark decoders in the tests."""

from __future__ import annotations

import datetime as dt
import json
import re

from plantflow.schemas import RecordLayout

_INT = re.compile(r"-?[0-9]+")
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?")
_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


class Rejected(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Rejected("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise Rejected(f"not JSON: {name}")


def is_blank(line: str) -> bool:
    return _BLANK.fullmatch(line) is not None


def parse_time(text: str) -> dt.datetime | None:
    if not _TIME.fullmatch(text):
        return None
    base, _, frac = text.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t + dt.timedelta(milliseconds=int(frac.ljust(3, "0")) if frac else 0)


def decode(text: str, layout: RecordLayout, file_mode: bool):
    """Tuple of typed field values plus rowtime (naive UTC), or None when rejected."""
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except (ValueError, Rejected):
        return None
    if not isinstance(obj, dict):
        return None
    if not file_mode and set(obj) - set(layout.names):
        return None
    out = []
    rowtime = None
    for name, kind in layout.fields:
        if name not in obj:
            if file_mode or kind == "time":
                return None
            out.append(None)
            continue
        v = obj[name]
        if kind == "int":
            if v is None:
                out.append(None)
                continue
            if isinstance(v, bool):
                return None
            if isinstance(v, str) and _INT.fullmatch(v):
                v = int(v)
            if not isinstance(v, int) or not (-(2**63) <= v < 2**63):
                return None
            out.append(v)
        elif kind == "string":
            if v is not None and not isinstance(v, str):
                return None
            out.append(v)
        else:
            if not isinstance(v, str):
                return None
            rowtime = parse_time(v)
            if rowtime is None:
                return None
            out.append(v)
    return tuple(out) + (rowtime,)
