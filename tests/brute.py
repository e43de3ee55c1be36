"""Plain-Python, one-item-at-a-time versions of the ingest rules, used by the
tests as an independent check of the Spark jobs on small inputs."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict

CTX = "https://lrs.example.net/xapi/context"
TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\Z")
CENTRAL = ("school_id", "device_id", "platform_id", "is_offline", "server_id")


def items_of(rows):
    """rows: iterable of dicts with landing_id, batch_id, received_at, body."""
    out = []
    for r in sorted(rows, key=lambda r: r["landing_id"]):
        body = r["body"]
        try:
            parsed = json.loads(body) if body is not None else None
            ok = body is not None
        except ValueError:
            ok = False
        if ok and isinstance(parsed, list):
            for i, el in enumerate(parsed):
                out.append(dict(r, position=i, item=el, is_object=isinstance(el, dict)))
        else:
            out.append(dict(r, position=0, item=parsed if ok else None,
                            is_object=ok and isinstance(parsed, dict)))
    return out


def _text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    return json.dumps(x) if isinstance(x, (dict, list)) else str(x)


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


def _ctx(st):
    return _get(st, "context", "extensions", CTX)


def fingerprint(st):
    parts = [_get(st, "actor", "account", "name"), _get(st, "verb", "id"),
             _get(st, "object", "id"), _get(st, "timestamp"), _get(_ctx(st) or {}, "school_id")]
    raw = "|".join("" if p is None else _text(p) for p in parts)
    return hashlib.sha256(raw.encode("utf-8")).hexdigest()


def base_reason(it):
    if not it["is_object"]:
        return "malformed"
    st = it["item"]
    actor = st.get("actor")
    ctx = _ctx(st)
    ok = (actor is not None and isinstance(actor, dict) and ("account" in actor or "mbox" in actor)
          and _get(st, "verb", "id") is not None and _get(st, "object", "id") is not None
          and st.get("timestamp") is not None
          and isinstance(ctx, dict) and all(k in ctx for k in CENTRAL))
    if not ok:
        return "validation_failed"
    ts = _text(st.get("timestamp"))
    if not TS.match(ts):
        return "bad_timestamp"
    return None


def ingest(rows, max_batch=500):
    """Returns (outcome per (landing_id, position), counters per batch)."""
    items = items_of(rows)
    per_batch = defaultdict(list)
    for it in items:
        per_batch[it["batch_id"]].append(it)
    fps, ids = set(), set()
    outcome = {}
    for it in items:
        key = (it["landing_id"], it["position"])
        if len(per_batch[it["batch_id"]]) > max_batch:
            outcome[key] = ("rejected", "batch_too_large")
            continue
        reason = base_reason(it)
        if reason:
            outcome[key] = ("rejected", reason)
            continue
        fp = fingerprint(it["item"])
        sid = it["item"].get("id")
        if fp in fps:
            outcome[key] = ("duplicate", None)
        elif sid is not None and sid in ids:
            outcome[key] = ("rejected", "id_clash")
        else:
            outcome[key] = ("accepted", None)
            fps.add(fp)
            if sid is not None:
                ids.add(sid)
    counters = {}
    for b, its in per_batch.items():
        if len(its) > max_batch:
            continue
        first = its[0]
        ctx = _ctx(first["item"]) if first["is_object"] else None
        ctx = ctx if isinstance(ctx, dict) else {}
        outs = [outcome[(i["landing_id"], i["position"])][0] for i in its]
        counters[b] = dict(
            server_id=_text(ctx["server_id"]) if "server_id" in ctx else "unknown",
            school_id=_text(ctx["school_id"]) if "school_id" in ctx else "unknown",
            received=len(its), inserted=outs.count("accepted"),
            duplicate=outs.count("duplicate"), rejected=outs.count("rejected"))
    return outcome, counters
