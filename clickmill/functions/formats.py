"""Regex patterns for the string formats required by table constraints and validation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "[0-9a-fA-F]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _ipv6_pattern() -> str:
    """Build the IPv6 regex: eight groups, or at most seven with one ``::``. The last two may be an IPv4 address."""
    group = f"{_HEX}{{1,4}}"
    alternatives = [f"(?:{group}:){{6}}(?:{group}:{group}|{_IPV4})"]
    for num_leading in range(8):
        max_trailing = 7 - num_leading
        suffixes = [""]
        if max_trailing >= 1:
            suffixes.append(f"(?:{group}:){{0,{max_trailing - 1}}}{group}")
        if max_trailing >= 2:
            suffixes.append(f"(?:{group}:){{0,{max_trailing - 2}}}{_IPV4}")
        prefix = f"(?:{group}:){{{num_leading}}}" if num_leading else ":"
        alternatives.append(f"{prefix}:(?:{'|'.join(suffixes)})")
    return "|".join(alternatives)


_FORMATS = {
    "uuid": f"{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}}",
    "ip": f"{_IPV4}|{_ipv6_pattern()}",
    "email": r"[^@\s]+@[^@\s][^@\s.]*\.[^@\s]+",
    "wallet": f"0x{_HEX}{{40}}",
}

# Anchored with \z, because $ would also match before a trailing newline.
PATTERNS = {name: rf"\A(?:{pattern})\z" for name, pattern in _FORMATS.items()}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def has_format(column: str, format_name: str) -> Column:
    """Check whether the entire value matches the ``uuid``, ``ip``, ``email`` or ``wallet`` format."""
    return F.col(column).rlike(PATTERNS[format_name])


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))
