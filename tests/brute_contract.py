"""A plain-Python reading of the issue contract, used to check the Spark validator."""

from __future__ import annotations

import json
import re
from datetime import datetime

from snapline.contract import BOOLEAN, DATETIME, ISSUE, JSON_ARRAY, JSON_OBJECT, LONG, STRING

TRUE = {"1", "on", "t", "true", "y", "yes"}
FALSE = {"0", "off", "f", "false", "n", "no"}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[Tt ](\d{2}:\d{2})(?::(\d{2}))?(?:[.,](\d+))?)?"
                 r"(Z|z|[+-]\d{2}(?::?\d{2})?)?$")


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse(body):
    try:
        return json.loads(body, object_pairs_hook=_no_dups)
    except (ValueError, TypeError):
        return None


def ok_kind(v, kind):
    if kind == STRING:
        return isinstance(v, str)
    if kind == LONG:
        if isinstance(v, bool):
            return True
        if isinstance(v, int):
            return -2**63 <= v < 2**63
        if isinstance(v, float):
            return v == int(v) and abs(v) < 9.2e18
        if isinstance(v, str):
            t = v.strip()
            return bool(re.match(r"^[+-]?\d+$", t)) and -2**63 <= int(t) < 2**63
        return False
    if kind == BOOLEAN:
        if isinstance(v, bool):
            return True
        if isinstance(v, (int, float)):
            return v in (0, 1)
        return isinstance(v, str) and v.strip().lower() in TRUE | FALSE
    if kind == DATETIME:
        if isinstance(v, bool):
            return False
        if isinstance(v, (int, float)):
            return True
        if not isinstance(v, str) or not ISO.match(v.strip()):
            return False
        try:
            datetime.fromisoformat(v.strip().replace("z", "Z"))
            return True
        except ValueError:
            return False
    if kind == JSON_ARRAY:
        return isinstance(v, list)
    if kind == JSON_OBJECT:
        return isinstance(v, dict)
    raise ValueError(kind)


def record_violations(obj, record, prefix):
    out = []
    for f in record.fields:
        path = f.key if prefix is None else f"{prefix}.{f.key}"
        val = obj.get(f.key)
        if val is None:
            if f.required:
                if f.wire_name and obj.get(f.name) is not None:
                    out.append((path, "alias"))
                else:
                    out.append((path, "required"))
            continue
        if not f.is_record:
            if not ok_kind(val, f.kind):
                out.append((path, "type"))
            elif f.enum and isinstance(val, str) and val not in f.enum:
                out.append((path, "enum"))
            continue
        if not f.is_list:
            if isinstance(val, dict):
                out.extend(record_violations(val, f.kind, path))
            else:
                out.append((path, "type"))
            continue
        if not isinstance(val, list):
            out.append((path, "type"))
            continue
        for i, e in enumerate(val):
            ep = f"{path}[{i}]"
            if not isinstance(e, dict):
                out.append((ep, "type"))
            else:
                out.extend(record_violations(e, f.kind, ep))
    return out


def page_violations(body):
    """(pos, path, rule) for one page body."""
    arr = parse(body)
    if not isinstance(arr, list):
        return {(-1, "$", "malformed")}
    out = set()
    for pos, rec in enumerate(arr):
        if rec is None:
            out.add((pos, f"$[{pos}]", "null_element"))
        elif not isinstance(rec, dict):
            out.add((pos, f"$[{pos}]", "type"))
        else:
            out.update((pos, p, r) for p, r in record_violations(rec, ISSUE, None))
    return out


def _iso_text(t):
    m = ISO.match(t.strip())
    date, hm, sec, frac, tz = m.groups()
    out = f"{date}T{hm or '00:00'}:{sec or '00'}"
    if frac and set(frac) != {"0"}:
        out += "." + frac[:6].ljust(6, "0")
    if tz in ("Z", "z") or (tz and re.match(r"^[+-]00:?(00)?$", tz)):
        out += "Z"
    elif tz:
        digits = tz.replace(":", "")
        out += f"{digits[:3]}:{digits[3:5] or '00'}"
    return out


def _epoch_text(v):
    from datetime import timedelta
    secs = v / 1000.0 if abs(v) > 2e10 else v
    micros = round(secs * 1_000_000)
    dt = datetime(1970, 1, 1) + timedelta(microseconds=micros)
    out = dt.strftime("%Y-%m-%dT%H:%M:%S")
    if micros % 1_000_000:
        out += f".{micros % 1_000_000:06d}"
    return out + "Z"


def conform_value(v, kind):
    if v is None:
        return None
    if kind == STRING:
        return v if isinstance(v, str) else None
    if kind == LONG:
        if isinstance(v, bool):
            return int(v)
        if isinstance(v, (int, float)):
            return int(v)
        return int(v.strip())
    if kind == BOOLEAN:
        if isinstance(v, bool):
            return v
        if isinstance(v, (int, float)):
            return v != 0
        return v.strip().lower() in TRUE
    if kind == DATETIME:
        if isinstance(v, (int, float)):
            return _epoch_text(v)
        return _iso_text(v)
    return v  # untyped JSON, compared as parsed values


def conform_record(obj, record):
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in record.fields:
        val = obj.get(f.key)
        if not f.is_record:
            out[f.name] = conform_value(val, f.kind)
        elif f.is_list:
            out[f.name] = None if not isinstance(val, list) else [
                conform_record(e, f.kind) for e in val]
        else:
            out[f.name] = conform_record(val, f.kind)
    return out
