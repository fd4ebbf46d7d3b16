"""Plain-Python models of the sequential rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

URGENCY = {"Critical": 1, "Urgent": 2, "Normal": 3}


def allocate(requests, batches, as_of):
    """requests: dicts with request_id, blood_group_id, units_required, urgency, required_by_date, status.
    batches: dicts with inventory_id, blood_group_id, units_available, expiry_date."""
    bal = {b["inventory_id"]: Decimal(b["units_available"]) for b in batches}
    pend = [r for r in requests if r["status"] == "Pending"]
    pend.sort(key=lambda r: (URGENCY.get(r["urgency"], 0), r["required_by_date"] is not None,
                             r["required_by_date"] or dt.date.min, r["request_id"]))
    out = {}
    for r in pend:
        cands = [b for b in batches if b["blood_group_id"] == r["blood_group_id"] and b["expiry_date"] > as_of
                 and bal[b["inventory_id"]] >= r["units_required"]]
        if not cands:
            out[r["request_id"]] = (None, None)
            continue
        b = min(cands, key=lambda b: (b["expiry_date"], b["inventory_id"]))
        bal[b["inventory_id"]] -= r["units_required"]
        out[r["request_id"]] = (b["inventory_id"], bal[b["inventory_id"]])
    return out


def post(donations, batches, shelf=42):
    """donations: distinct dicts with donation_id, blood_group_id, donation_date, units_donated.
    Returns {donation_id: (inventory_id or ('opened', day), expiry)}."""
    opened = []  # (group, day, expiry) in opening order
    out = {}
    for d in sorted(donations, key=lambda d: (d["donation_date"], d["donation_id"])):
        day, g = d["donation_date"], d["blood_group_id"]
        ex = [b for b in batches if b["blood_group_id"] == g and b["expiry_date"] > day]
        if ex:
            b = min(ex, key=lambda b: b["inventory_id"])
            out[d["donation_id"]] = (b["inventory_id"], b["expiry_date"])
            continue
        mine = [o for o in opened if o[0] == g and o[2] > day]
        if not mine:
            o = (g, day, day + dt.timedelta(days=shelf))
            opened.append(o)
            mine = [o]
        out[d["donation_id"]] = (("opened", mine[0][1]), mine[0][2])
    return out


def admit(donations, donors, cooldown=58):
    state = {d["donor_id"]: [bool(d["is_eligible"]), d["last_donation_date"]] for d in donors}
    out = {}
    for a in sorted(donations, key=lambda a: (a["donation_date"], a["donation_id"])):
        s = state.get(a["donor_id"])
        if s is None:
            out[a["donation_id"]] = "unknown_donor"
        elif not s[0]:
            out[a["donation_id"]] = "not_eligible"
        elif s[1] is not None and (a["donation_date"] - s[1]).days <= cooldown:
            out[a["donation_id"]] = "cooldown"
        else:
            out[a["donation_id"]] = None
            s[0], s[1] = False, a["donation_date"]
    return out


def lockouts(entries, threshold=4, minutes=15):
    """entries: distinct audit dicts. Returns {user: (failures, locked_until, locks, ignored)}."""
    ev = []
    for e in entries:
        a = e["action"]
        if a == "LOGIN_FAILED" and e["user_id"] is not None:
            ev.append((e["user_id"], e["created_at"], e["log_id"], 1))
        elif a in ("LOGIN_SUCCESS", "PASSWORD_RESET") and e["user_id"] is not None:
            ev.append((e["user_id"], e["created_at"], e["log_id"], 0))
        elif a == "USER_UNLOCKED" and e["entity_id"] is not None:
            ev.append((e["entity_id"], e["created_at"], e["log_id"], 0))
    ev.sort()
    st = {}
    for u, ts, _, kind in ev:
        c, lu, lk, ig = st.get(u, (0, None, 0, 0))
        if kind == 0:
            c, lu = 0, None
        elif lu is not None and lu > ts:
            ig += 1
        else:
            c += 1
            if c >= threshold:
                lu, lk = ts + dt.timedelta(minutes=minutes), lk + 1
            else:
                lu = None
        st[u] = (c, lu, lk, ig)
    return st


LIMITS = {"general": (200, 15), "login": (10, 15), "otp": (200, 15), "signup": (5, 60), "backup": (2, 60)}
CLASS_OF = {"LOGIN_FAILED": "login", "LOGIN_LOCKED": "login", "LOGIN_SUCCESS": "otp", "SIGNUP": "signup",
            "DB_BACKUP_GENERATED": "backup"}


def breaches(entries):
    hits = {}
    for e in entries:
        if e["ip_address"] is None:
            continue
        for cls in ["general"] + ([CLASS_OF[e["action"]]] if e["action"] in CLASS_OF else []):
            hits.setdefault((e["ip_address"], cls), []).append((e["created_at"], e["log_id"]))
    out = {}
    for (client, cls), hs in hits.items():
        hs.sort()
        cap, minutes = LIMITS[cls]
        start, n = None, 0
        for ts, lid in hs:
            if start is None or ts >= start + dt.timedelta(minutes=minutes):
                start, n = ts, 0
            n += 1
            if n > cap:
                out[(cls, lid)] = (client, n, start)
    return out


def replay(donations, donors, requests, batches):
    """Supply day by day: credits of admitted donations first, then every waiting request in queue order.

    Returns {request_id: (day, inventory_id or ('opened', day of opening))} and the final balance of each batch.
    """
    reasons = admit(donations, donors)
    admitted = [d for d in donations if reasons[d["donation_id"]] is None]
    batch_of = post(admitted, batches)
    stock = {b["inventory_id"]: [b["blood_group_id"], b["expiry_date"], Decimal(b["units_available"])] for b in batches}
    pending = [r for r in requests if r["status"] == "Pending"]
    pending.sort(key=lambda r: (URGENCY.get(r["urgency"], 0), r["required_by_date"] is not None,
                                r["required_by_date"] or dt.date.min, r["request_id"]))
    served = {}
    for day in sorted({d["donation_date"] for d in admitted} | {r["request_date"] for r in pending}):
        for d in admitted:
            if d["donation_date"] == day:
                batch, expiry = batch_of[d["donation_id"]]
                key = (*batch, d["blood_group_id"]) if isinstance(batch, tuple) else batch
                stock.setdefault(key, [d["blood_group_id"], expiry, Decimal(0)])[2] += d["units_donated"]
        for r in pending:
            if r["request_id"] in served or r["request_date"] > day:
                continue
            fits = [(b[1], isinstance(k, tuple), k) for k, b in stock.items()
                    if b[0] == r["blood_group_id"] and b[1] > day and b[2] >= r["units_required"]]
            if fits:
                key = min(fits)[2]
                stock[key][2] -= r["units_required"]
                served[r["request_id"]] = (day, key[:2] if isinstance(key, tuple) else key)
    return served, {k: b[2] for k, b in stock.items()}


def codes(events):
    """events: distinct dicts of one-time codes. Returns {event_id: outcome}."""
    minute = dt.timedelta(minutes=1)
    state, out = {}, {}
    for e in sorted(events, key=lambda e: (e["created_at"], e["event_id"])):
        key, at, s = e["code_key"], e["created_at"], state.get(e["code_key"])
        if e["kind"] == "issue":
            running = s is not None and at - s["opened"] < 15 * minute
            if running and s["count"] >= 200:
                out[e["event_id"]] = "refused"
                continue
            state[key] = {"opened": s["opened"] if running else at, "count": s["count"] + 1 if running else 1,
                          "code": e["code"], "misses": 0, "expires": at + 5 * minute}
            out[e["event_id"]] = "issued"
        elif e["kind"] == "verify":
            if s is None:
                out[e["event_id"]] = "not_found"
            elif at <= s["expires"] and s["misses"] < 5 and e["code"].strip().rjust(6, "0") != s["code"]:
                s["misses"] += 1
                out[e["event_id"]] = "miss"
            else:
                out[e["event_id"]] = "expired" if at > s["expires"] else "exhausted" if s["misses"] >= 5 else "success"
                del state[key]
    return out
