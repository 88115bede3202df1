"""Helpers for ids, which are strings of 1 to 18 digits with significant leading zeros.

Spark uses fast hash aggregation only when every aggregation buffer field is fixed-width, so ids are encoded as 64-bit
integers for aggregation. Both encodings below are lossless.
"""

from ledgercast.functions.text import matches

MAX_DIGITS = 18


def is_valid_id(id_expr: str) -> str:
    """Check whether a string is a valid id."""
    return matches(id_expr, f"[0-9]{{1,{MAX_DIGITS}}}")


def encode_id(id_expr: str) -> str:
    """Encode a valid id as a bigint, prefixing a 1 to preserve leading zeros."""
    return f"bigint(concat('1', {id_expr}))"


def unpack_id(number: str) -> str:
    """Decode a bigint produced by ``encode_id`` back to the id string."""
    return f"substr(string({number}), 2)"


def id_order(id_expr: str) -> str:
    """Build a bigint sort key that orders valid ids numerically, then lexicographically: 0, 00, 007, 07, 7, 10.

    Each numeric value maps to 18 consecutive keys, one per id length. Values are centred on zero to avoid overflow.
    """
    value = f"bigint({id_expr})"
    num_digits = f"octet_length({id_expr})"
    tiebreaker = f"IF({value} = 0, {num_digits} - 1, {MAX_DIGITS} - {num_digits})"
    return f"(({value} - {10**MAX_DIGITS // 2}L) * {MAX_DIGITS} + {tiebreaker})"
