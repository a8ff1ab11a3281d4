"""Column names and schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The feed columns the rules read, in file order. Other columns of a feed pass through untouched.
FEED_COLUMNS: tuple[str, ...] = (
    "vin",
    "vehicle_type",
    "consent_email",
    "consent_post",
    "consent_phone",
    "consent_sms",
    "survey_consent",
    "phone_1",
    "phone_2",
    "delivery_dealer",
    "selling_dealer",
    "last_update",
    "valid_from",
    "delivery_date",
    "survey_consent_date",
    "first_name",
    "last_name",
    "email",
    "model_label",
    "remarks",
)

# Column names of the feed file as it is delivered, for the columns the rules read (working name:
# file name). Other file columns keep their names.
EXTERNAL_FEED_NAMES: dict[str, str] = {
    "vin": "SDI_VHCL.VIN",
    "vehicle_type": "SDI_VHCL.VHCL_TYP_CD",
    "consent_email": "SDI_PRTY.CMMNCTN_AGRMNT_EML_REN",
    "consent_post": "SDI_PRTY.CMMNCTN_AGRMNT_PST_REN",
    "consent_phone": "SDI_PRTY.CMMNCTN_AGRMNT_PHN_REN",
    "consent_sms": "SDI_PRTY.CMMNCTN_AGRMNT_SMS_REN",
    "survey_consent": "SDI_PRTY.SRVY_AGRMNT",
    "phone_1": "SDI_PRTY.PHN_NMBR_1",
    "phone_2": "SDI_PRTY.PHN_NMBR_2",
    "delivery_dealer": "SDI_VHCL.DLVRY_DLR_CD",
    "selling_dealer": "SDI_VHCL.SLLNG_DLR_CD",
    "last_update": "SDI_VHCL.LAST_UPDATE_DATE",
    "valid_from": "SDI_VHCL.VLD_FRM_DT",
    "delivery_date": "SDI_VHCL.DLVRY_DT",
    "survey_consent_date": "SDI_PRTY.SRVY_AGRMNT_DATE",
}

# Integer-coded feed columns that arrive as text, often with a float tail such as "41001.0".
CODE_COLUMNS: tuple[str, ...] = ("phone_1", "phone_2", "delivery_dealer", "selling_dealer")

# The four channel consents that, all "Y", override a survey refusal on a private vehicle.
CHANNEL_CONSENTS: tuple[str, ...] = ("consent_email", "consent_post", "consent_phone", "consent_sms")

# Columns that describe a feed row's arrival or state rather than its content.
META_COLUMNS: frozenset[str] = frozenset(
    {"source_file", "received_at", "processed", "run_idx", "run_date", "parked_idx", "closed_idx", "closed_by",
     "known_idx", "release_idx", "resend_idx", "register_entries"}
)

STATE_COLUMN = "processed"
# The register entries of a row's vin, carried along with the row.
ENTRIES_COLUMN = "register_entries"

# Delivery statuses attached to the vins a run touched.
STATUS_UNDELIVERED = "No"
STATUS_DELIVERED = "Si"
STATUS_RELEASED = "Procesado"
STATUS_RESENT = "Reenvio"

PRIVATE_TYPE = "VP"
PUBLIC_TYPE = "VU"


def feed_columns_of(df_columns) -> list[str]:
    """The content columns of a feed or backlog frame, in their order."""
    return [c for c in df_columns if c not in META_COLUMNS]


def text_schema(columns) -> T.StructType:
    """An all-text schema, so that nothing is inferred from the data."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


FEED_TEXT_SCHEMA = text_schema(FEED_COLUMNS)

BACKLOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
    + [T.StructField(STATE_COLUMN, T.BooleanType(), False)]
)
