"""Deterministic fingerprints and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerworks.functions.money import money_text
from ledgerworks.schema import LEDGER_COLUMNS, MONEY_COLUMNS

# Separator of the fingerprint text and the width of the hex prefix in ids.
FINGERPRINT_SEPARATOR = "|"
ID_HEX_DIGITS = 16


def field_text(name: str) -> Column:
    """Canonical text of one ledger field: plain digits, two-place money, NULL as ''."""
    col = F.col(name)
    if name in MONEY_COLUMNS:
        return money_text(col)
    return F.coalesce(col.cast("string"), F.lit(""))


def fingerprint_text(columns: tuple[str, ...] = LEDGER_COLUMNS) -> Column:
    """The text the row fingerprint hashes: the fields joined by '|' in column order."""
    return F.concat_ws(FINGERPRINT_SEPARATOR, *[field_text(c) for c in columns])


def row_fingerprint(columns: tuple[str, ...] = LEDGER_COLUMNS) -> Column:
    """Lower-case hex SHA-256 of the fingerprint text."""
    return F.sha2(fingerprint_text(columns), 256)


def row_keys(columns: tuple[str, ...] = LEDGER_COLUMNS) -> tuple[Column, Column]:
    """Two 64-bit hashes that together stand for the exact values of a row, where remembering whole rows takes too much room.

    They read the columns in opposite order, so rows that share one by chance differ in the other. NULL isn't skipped, and
    -0.0 equals 0.0.
    """
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*values), F.xxhash64(*reversed(values))


def hashed_id(prefix: str, col: Column, digits: int = ID_HEX_DIGITS) -> Column:
    """`prefix` plus the first `digits` upper-case hex digits of SHA-256 of the UTF-8 text."""
    return F.concat(F.lit(prefix), F.upper(F.substring(F.sha2(col, 256), 1, digits)))


def packed_id(col: Column) -> Column:
    """An id of `hashed_id` as 11 bytes, for shuffles: its prefix as it is and each pair of digits as one byte.

    Any other text is kept whole with 12 spaces behind it, so its length tells it from a packed one. Equal ids stay equal.
    """
    prefix, digits = F.substring(col, 1, 3), F.unhex(F.substring(col, 4, ID_HEX_DIGITS))
    packs = (F.octet_length(col) == 3 + ID_HEX_DIGITS) & (F.octet_length(digits) == ID_HEX_DIGITS // 2) & (F.concat(prefix, F.hex(digits)) == col)
    return F.when(packs, F.concat(prefix.cast("binary"), digits)).otherwise(F.concat(col, F.lit(" " * 12)).cast("binary"))


def unpacked_id(packed: Column) -> Column:
    """The text that `packed_id` packed."""
    text = packed.cast("string")
    return (F.when(F.octet_length(packed) == 3 + ID_HEX_DIGITS // 2,
                   F.concat(F.substring(packed, 1, 3).cast("string"), F.hex(F.substring(packed, 4, ID_HEX_DIGITS // 2))))
            .otherwise(F.left(text, F.char_length(text) - 12)))


def customer_id(name: Column) -> Column:
    return hashed_id("CU_", name)


def account_id(name: Column) -> Column:
    return hashed_id("AC_", name)
