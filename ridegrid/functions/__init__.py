"""Column expressions shared by the plans."""
from ridegrid.functions.validity import (
    FARE,
    DROPOFF_ID,
    PICKUP_ID,
    REJECTION_RULES,
    present_number,
    rejection_reason,
    valid_trip,
)
from ridegrid.functions.text import MISSING_TEXT_TOKENS, is_yes, missing_text_to_null, normalize_code
from ridegrid.functions.time import month_index, month_label, month_label_from_index

__all__ = [
    "FARE",
    "DROPOFF_ID",
    "PICKUP_ID",
    "REJECTION_RULES",
    "present_number",
    "rejection_reason",
    "valid_trip",
    "MISSING_TEXT_TOKENS",
    "is_yes",
    "missing_text_to_null",
    "normalize_code",
    "month_index",
    "month_label",
    "month_label_from_index",
]
