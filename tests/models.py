"""One-request-at-a-time models of the keyed-table rules, used as oracles."""

from __future__ import annotations

from collections import defaultdict

INT_MIN, INT_MAX = -2147483648, 2147483647


def classify(op, id_, val):
    kind = op.strip(" ").lower() if op is not None else None
    if kind not in ("insert", "get_or_create", "delete"):
        return None, "bad_op", None
    if id_ is not None and not (INT_MIN <= id_ <= INT_MAX):
        return kind, "id_out_of_range", None
    if kind != "delete" and val is not None and len(val) > 10:
        if val[10:].rstrip(" ") != "":
            return kind, "val_too_long", None
        val = val[:10]
    return kind, None, (val if kind != "delete" else None)


def replay(table_rows, requests):
    """Apply requests in (requested_at, request_id) order. Returns the final
    rows and {request_id: (outcome, rows_affected)}."""
    by_id = defaultdict(list)
    null_rows = []
    for i, v in table_rows:
        (null_rows if i is None else by_id[i]).append(v)
    outcomes = {}
    for rid, op, id_, val, at in sorted(requests, key=lambda r: (r[4], r[0])):
        kind, reason, val = classify(op, id_, val)
        if reason:
            outcomes[rid] = ("rejected", 0)
        elif kind == "insert":
            (null_rows if id_ is None else by_id[id_]).append(val)
            outcomes[rid] = ("inserted", 1)
        elif kind == "get_or_create":
            if id_ is None:
                null_rows.append(val)
                outcomes[rid] = ("created", 1)
            elif by_id[id_]:
                outcomes[rid] = ("found", len(by_id[id_]))
            else:
                by_id[id_].append(val)
                outcomes[rid] = ("created", 1)
        else:
            n = 0 if id_ is None else len(by_id[id_])
            if id_ is not None:
                by_id[id_] = []
            outcomes[rid] = ("deleted", n)
    final = [(None, v) for v in null_rows] + [(i, v) for i, vs in by_id.items() for v in vs]
    return final, outcomes
