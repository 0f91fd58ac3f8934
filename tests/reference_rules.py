"""Plain-Python statements of the per-user rules, used as brute-force checks."""

from __future__ import annotations

from collections import deque

SUBSCRIBED = {"member", "administrator", "creator"}


def rate_limit(rows, cooldown_us, window_us, threshold):
    """rows: (key, t_us, event_id) in any order -> {event_id: verdict}."""
    out, states = {}, {}
    for key, t, eid in sorted(rows, key=lambda r: (r[1], r[2])):
        s = states.setdefault(key, {"a": deque(), "last": None, "banned": False})
        if s["banned"]:
            out[eid] = "banned"
            continue
        while s["a"] and t - s["a"][0] >= window_us:
            s["a"].popleft()
        if s["last"] is not None and t - s["last"] < cooldown_us:
            out[eid] = "cooldown"
            continue
        if len(s["a"]) >= threshold:
            s["banned"] = True
            out[eid] = "spam"
            continue
        s["a"].append(t)
        s["last"] = t
        out[eid] = "accepted"
    return out


def debounce(rows, gap_us):
    out, last = {}, {}
    for key, t, eid in sorted(rows, key=lambda r: (r[1], r[2])):
        if key not in last or t - last[key] >= gap_us:
            last[key] = t
            out[eid] = True
        else:
            out[eid] = False
    return out


def membership_cache(rows, ttl_us):
    """rows: (key, t_us, event_id, status) -> {event_id: (subscribed, source)}."""
    out, cache = {}, {}
    for key, t, eid, status in sorted(rows, key=lambda r: (r[1], r[2])):
        c = cache.get(key)
        if c is not None and t - c[1] < ttl_us:
            out[eid] = (c[0], "cache")
        elif status is None:
            out[eid] = (False, "error")
        else:
            value = status in SUBSCRIBED
            cache[key] = (value, t)
            out[eid] = (value, "fetch")
    return out


def suppress_repeats(rows):
    """rows: (key, t_us, event_id, text, succeeded) -> {event_id: action}."""
    out, written = {}, {}
    for key, t, eid, text, ok in sorted(rows, key=lambda r: (r[1], r[2])):
        if key in written and written[key] == text:
            out[eid] = "suppressed"
            continue
        out[eid] = "attempted"
        if ok:
            written[key] = text
    return out
