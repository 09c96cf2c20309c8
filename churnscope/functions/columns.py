"""Column-expression building blocks.

All helpers return ``Column`` objects so they stay inside whole-stage codegen;
none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of name-based (version 5) UUIDs for DNS names, as 32 hex digits.
DNS_NAMESPACE_HEX = uuid.NAMESPACE_DNS.hex


def ts(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal; strings are read in the (UTC) session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp")


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """Parse a report time given as text (UTC) into a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(value.replace("Z", "")).replace(tzinfo=None)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end`` (negative when end precedes start)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(86_400.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(3_600.0)


def clean_text(col: Column | str) -> Column:
    """Category text compared the tolerant way: spaces trimmed, lower case."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(col))


def strip_space(col: Column | str) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def round_half_up(col: Column, scale: int = 0) -> Column:
    """Round half away from zero (SQL ROUND semantics)."""
    return F.round(col, scale)


def tier_by_probability(p: Column) -> Column:
    """Fixed probability thresholds: >=0.75 critical, >=0.50 high, >=0.25 medium."""
    return (
        F.when(p >= 0.75, "critical")
        .when(p >= 0.50, "high")
        .when(p >= 0.25, "medium")
        .otherwise("low")
    )


def stable_key(prefix: str, *parts: Column, length: int = 12) -> Column:
    """Deterministic surrogate key: prefix plus the leading hex digits of a UUIDv5.

    The name is the parts joined by '|' (NULL as empty text) in UTF-8, hashed in
    the DNS namespace, exactly as RFC 4122 version 5 does: SHA-1 over namespace
    bytes followed by the name bytes. The UUID's version and variant bits sit
    after the 12th hex digit, so a prefix of up to 12 digits is the raw hash.
    """
    if length > 12:
        raise ValueError("keys longer than 12 hex digits would include UUID version bits")
    name = F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])
    digest = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    return F.concat(F.lit(prefix), F.substring(digest, 1, length))
