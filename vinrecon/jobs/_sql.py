"""SQL building blocks shared by the reference SQL of the jobs (DuckDB dialect).

Each job module states, next to its job, the SQL that computes the same result over the same
tables registered as views under their names; the tests compare the two.
"""

FEED_COLUMN_LIST = (
    "vin, vehicle_type, consent_email, consent_post, consent_phone, consent_sms, survey_consent, "
    "phone_1, phone_2, delivery_dealer, selling_dealer, last_update, valid_from, delivery_date, "
    "survey_consent_date, first_name, last_name, email, model_label, remarks"
)


def _code(c: str) -> str:
    return f"coalesce(CAST(TRY_CAST(trunc(TRY_CAST({c} AS DECIMAL(38,10))) AS BIGINT) AS VARCHAR), {c}, '') AS {c}"


def _blank(c: str) -> str:
    return f"coalesce({c}, '') AS {c}"


# survey_feed rows normalised: null feed values become '' and integer codes lose a float tail.
NORMALIZED_FEED = (
    "SELECT source_file, received_at, "
    + ", ".join(
        _code(c) if c in ("phone_1", "phone_2", "delivery_dealer", "selling_dealer") else _blank(c)
        for c in FEED_COLUMN_LIST.split(", ")
    )
    + " FROM survey_feed"
)

# The survey-consent override as a CASE over a row's normalised values.
CONSENT_RULE = (
    "CASE WHEN consent_email = 'Y' AND consent_post = 'Y' AND consent_phone = 'Y' AND consent_sms = 'Y' "
    "AND vehicle_type = 'VP' AND survey_consent = 'N' THEN 'Y' ELSE survey_consent END"
)

CONSENT_CHANGES = (
    "(consent_email = 'Y' AND consent_post = 'Y' AND consent_phone = 'Y' AND consent_sms = 'Y' "
    "AND vehicle_type = 'VP' AND survey_consent = 'N')"
)


def dated_select(alias: str, date_col: str) -> str:
    """Feed columns of ``alias`` with the three day dates and last_update taken from ``date_col``."""
    out = []
    for c in FEED_COLUMN_LIST.split(", "):
        if c in ("valid_from", "delivery_date", "survey_consent_date"):
            out.append(f"coalesce(strftime({date_col}, '%d/%m/%Y'), {alias}.{c}) AS {c}")
        elif c == "last_update":
            out.append(f"coalesce(strftime({date_col}, '%d/%m/%Y') || ' 12:00:00', {alias}.{c}) AS {c}")
        else:
            out.append(f"{alias}.{c}")
    return ", ".join(out)


def consent_select() -> str:
    return ", ".join(
        f"{CONSENT_RULE} AS survey_consent" if c == "survey_consent" else c for c in FEED_COLUMN_LIST.split(", ")
    )
