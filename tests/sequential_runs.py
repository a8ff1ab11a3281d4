"""A plain pandas statement of the run rules, one file at a time, carrying the backlog.

It is deliberately naive: each run is computed from the previous run's backlog exactly as the rules
read, so it checks the set-based engine, which computes all runs together.
"""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd

from vinrecon.schemas import CODE_COLUMNS, FEED_COLUMNS


def normalise(feed: pd.DataFrame) -> pd.DataFrame:
    out = feed.copy()
    for c in FEED_COLUMNS:
        if c in CODE_COLUMNS:
            out[c] = out[c].map(_code)
        else:
            out[c] = out[c].map(lambda v: "" if v is None or (isinstance(v, float) and pd.isna(v)) else v)
    return out


def _code(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return ""
    try:
        from decimal import Decimal, InvalidOperation

        return str(int(Decimal(v.strip())))
    except (InvalidOperation, ValueError, AttributeError):
        return v


def one_run(feed, backlog, deliveries, resend_vins, as_of: date, days: int, close_served: bool = False, told=None,
            sent=None):
    """(output rows, next backlog) of one run over normalised feed rows.

    The backlog also gets the date and the reason of each closing. ``told``, a list, gets (run date, vin,
    status) of the vins the run touched, and 'changed' as the status of those whose consent it changed.
    ``sent`` gets the run date and the output rows that aren't resent ones.
    """
    cols = list(FEED_COLUMNS)
    register = set(deliveries["vin"])
    in_register = feed["vin"].isin(register)
    delivered, undelivered = feed[in_register], feed[~in_register]
    b1 = pd.concat([backlog, undelivered[cols].assign(processed=False, closed_on=None, closed_by=None)],
                   ignore_index=True)
    lo = as_of - timedelta(days=days)
    dated = deliveries[deliveries["delivered_on"].notna()]
    window = set(dated[(dated["delivered_on"] >= lo) & (dated["delivered_on"] <= as_of)]["vin"])
    pending_vp = (~b1["processed"].astype(bool)) & (b1["vehicle_type"] == "VP")
    released = b1[pending_vp & b1["vin"].isin(window)]
    released_vins = set(released["vin"])
    b2 = b1.copy()
    _close(b2, b2["vin"].isin(released_vins), as_of, "released")
    resent = b2[(~b2["processed"].astype(bool)) & (b2["vehicle_type"] == "VP") & b2["vin"].isin(resend_vins)]
    if close_served:
        other = b2["vehicle_type"].notna() & (b2["vehicle_type"] != "VP") & b2["vin"].isin(register)
        reported = b2[other & ~b2["processed"].astype(bool)]
        _close(b2, b2.index.isin(resent.index), as_of, "resent")
        _close(b2, other, as_of, "reported")
    both = pd.concat([delivered[cols], released[cols]], ignore_index=True)
    joined = both.merge(deliveries[["vin", "delivered_on"]], on="vin", how="inner")
    has = joined["delivered_on"].notna()
    day = joined["delivered_on"].map(lambda d: d.strftime("%d/%m/%Y") if isinstance(d, date) else None)
    for c in ("valid_from", "delivery_date", "survey_consent_date"):
        joined.loc[has, c] = day[has]
    joined.loc[has, "last_update"] = day[has] + " 12:00:00"
    merged = pd.concat([joined[cols], resent[cols]], ignore_index=True)
    rule = ((merged["consent_email"] == "Y") & (merged["consent_post"] == "Y") & (merged["consent_phone"] == "Y")
            & (merged["consent_sms"] == "Y") & (merged["vehicle_type"] == "VP") & (merged["survey_consent"] == "N"))
    if told is not None:
        parts = {"No": undelivered, "Si": pd.concat([delivered, reported]), "Procesado": released, "Reenvio": resent,
                 "changed": merged[rule]}
        told += {(as_of, vin, status) for status, rows in parts.items() for vin in rows["vin"]}
    merged.loc[rule, "survey_consent"] = "Y"
    if sent is not None:
        sent.append((as_of, merged[: len(joined)][merged["vehicle_type"][: len(joined)] != "VU"]))
    kept = merged[merged["vehicle_type"] != "VU"]
    output = kept.astype(object).where(kept.notna(), None).drop_duplicates()
    return output, b2


def _close(backlog, rows, as_of, reason):
    rows = rows & ~backlog["processed"].astype(bool)
    backlog.loc[rows, ["closed_on", "closed_by"]] = [as_of, reason]
    backlog.loc[rows, "processed"] = True


def all_runs(feed_raw: pd.DataFrame, backlog, deliveries, resend_requests, days: int = 90, close_served: bool = False,
             until: date | None = None, told=None, sent=None) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Outputs of every file's run, in order of the date in its name, with ``run_date``; and the backlog
    after the last of them, or after the last one dated ``until`` or earlier.

    With ``arrived_on`` in the register and ``requested_on`` in the requests, a run sees only the rows of
    its date or earlier.
    """
    feed = normalise(feed_raw)
    files = sorted(feed["source_file"].unique(), key=lambda f: ("".join(ch for ch in f if ch.isdigit())[:8], f))
    state = backlog[[*FEED_COLUMNS, "processed"]].assign(closed_on=None, closed_by=None)
    outs = []
    for name in files:
        digits = "".join(ch for ch in name if ch.isdigit())[:8]
        as_of = date(int(digits[:4]), int(digits[4:6]), int(digits[6:8]))
        if until and as_of > until:
            break
        known = deliveries[deliveries["arrived_on"] <= as_of] if "arrived_on" in deliveries else deliveries
        asked = resend_requests
        if "requested_on" in asked:
            asked = asked[asked["requested_on"] <= as_of]
        out, state = one_run(feed[feed["source_file"] == name], state, known, set(asked["vin"]), as_of, days, close_served,
                             told, sent)
        outs.append(out.assign(run_date=as_of))
    return pd.concat(outs, ignore_index=True)[["run_date", *FEED_COLUMNS]], state
