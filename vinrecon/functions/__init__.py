"""Cleansing rules as native Column expressions: they run inside whole-stage code generation, no UDFs."""

from .contact import (
    DEFAULT_EMAIL,
    best_email,
    best_email_fallback,
    best_email_stage1,
    clean_landline,
    clean_mobile,
    decode_opt_in,
    digits_only,
    route_landline,
    route_mobile,
    with_dial_code,
)
from .feed import (
    blank_null,
    integer_code,
    is_day_text,
    is_day_time_text,
    override_condition,
    overridden_consent,
)
from .names import (
    client_segment,
    client_type,
    family_name,
    fleet_flag,
    given_name,
    is_company,
    order_description,
    staff_flag,
)
from .text import fold, is_blank, sanitize
from .vehicle import (
    as_date,
    brand,
    canonical_model,
    date_text,
    dealer_out,
    gated_vin,
    new_or_used,
    noon_text,
    showroom_out,
    vehicle_type_from_service,
)

__all__ = [
    "DEFAULT_EMAIL", "as_date", "best_email", "best_email_fallback", "best_email_stage1", "blank_null", "brand",
    "canonical_model", "clean_landline", "clean_mobile", "client_segment", "client_type", "date_text",
    "dealer_out", "decode_opt_in", "digits_only", "family_name", "fleet_flag", "fold", "gated_vin", "given_name",
    "integer_code", "is_blank", "is_company", "is_day_text", "is_day_time_text", "new_or_used", "noon_text",
    "order_description", "override_condition", "overridden_consent", "route_landline", "route_mobile",
    "sanitize", "showroom_out", "staff_flag", "vehicle_type_from_service", "with_dial_code",
]
