"""Plain-Python statements of the type 0/1/2 merge rules, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt

ATTRS = ["Nickname", "Gender", "BirthYear", "MembershipLevel", "City", "Province"]
TRACKED = ["MembershipLevel", "City", "Province"]


ORDER = ["StartDate", "CustomerKey", "CustomerID", "Nickname", "Gender", "BirthYear", "MembershipLevel",
         "City", "Province", "EndDate", "IsCurrent", "Version"]


def _latest(rows):
    """The latest row: start date, then key, then the other columns; NULL sorts lowest."""
    def key(r):
        return tuple((r[c] is not None, r[c]) if r[c] is not None else (False, 0) for c in ORDER)
    return max(rows, key=key)


def scd2(dim_rows, update_rows):
    """Return (rows without keys for new versions, refused update ids)."""
    ups = {tuple(sorted(u.items())): u for u in update_rows}.values()
    by_customer = {}
    for u in ups:
        by_customer.setdefault(u["CustomerID"], []).append(u)
    dims = {}
    for r in {tuple(sorted(r.items())): r for r in dim_rows}.values():
        if r["CustomerID"] is not None:
            dims.setdefault(r["CustomerID"], []).append(r)
    out = [dict(r) for r in dim_rows]
    refused = []
    for cid, us in by_customer.items():
        us.sort(key=lambda u: (u["EffectiveDate"], u["UpdatedAt"], u["UpdateID"]))
        open_row = _latest(dims[cid]) if cid in dims else None
        state = dict(open_row) if open_row else None
        new = []
        for u in us:
            if state is not None and state["StartDate"] is not None and u["EffectiveDate"] <= state["StartDate"]:
                refused.append(u["UpdateID"])
                continue
            if state is not None and all(u[t] == state[t] for t in TRACKED):
                continue
            version = (state["Version"] or 0) + 1 if state is not None else 1
            row = {a: (state[a] if state is not None and a not in TRACKED else u[a]) for a in ATTRS}
            row.update(CustomerID=cid, StartDate=u["EffectiveDate"], EndDate=None, IsCurrent=1, Version=version,
                       CustomerKey=None)
            if new:
                new[-1]["EndDate"] = u["EffectiveDate"] - dt.timedelta(days=1)
                new[-1]["IsCurrent"] = 0
            new.append(row)
            state = row
        if new and open_row is not None:
            for r in out:
                if (r["CustomerID"], r["CustomerKey"], r["StartDate"]) == (cid, open_row["CustomerKey"], open_row["StartDate"]):
                    r["EndDate"] = new[0]["StartDate"] - dt.timedelta(days=1)
                    r["IsCurrent"] = 0
        out.extend(new)
    return out, refused
