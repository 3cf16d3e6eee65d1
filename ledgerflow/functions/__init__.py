"""Scalar building blocks: codecs, currency and time functions."""

from ledgerflow.functions.codec import (
    decode_value,
    encode_json,
    expand_struct,
    extra_keys,
    inspect_json,
    parse_transactions,
    to_json_text,
    value_text,
)
from ledgerflow.functions.timestamps import normalize_timestamp, shift_timestamp, to_timestamp_strict

__all__ = [
    "decode_value",
    "encode_json",
    "expand_struct",
    "extra_keys",
    "inspect_json",
    "normalize_timestamp",
    "parse_transactions",
    "shift_timestamp",
    "to_json_text",
    "to_timestamp_strict",
    "value_text",
]
