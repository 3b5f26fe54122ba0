"""Numeric host addresses as text of binary digits, so that a network is a prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4 = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
_GROUP = "[0-9A-Fa-f]{1,4}"
IPV6 = rf"^{_GROUP}(:{_GROUP}){{7}}\z"
# One '::' stands for the groups that are missing.
SHORT_IPV6 = rf"^({_GROUP}(:{_GROUP})*)?::({_GROUP}(:{_GROUP})*)?\z"


def _digits(parts: Column, base: int, width: int) -> Column:
    """`parts` as binary numbers of `width` digits each, joined."""
    return F.array_join(F.transform(parts, lambda p: F.lpad(F.conv(p, base, 2), width, "0")), "")


def address_bits(host: Column | str = "hostname") -> Column:
    """'4' and 32 binary digits for an IPv4 address, '6' and 128 for an IPv6 one in any
    of its spellings (without a dotted part), NULL for other hosts."""
    h = F.col(host) if isinstance(host, str) else host
    groups = lambda text: F.filter(F.split(text, ":"), lambda g: g != "")
    before = _digits(groups(F.substring_index(h, "::", 1)), 16, 16)
    after = F.when(F.contains(h, F.lit("::")), _digits(groups(F.substring_index(h, "::", -1)), 16, 16)).otherwise("")
    return (
        F.when(h.rlike(IPV4), F.concat(F.lit("4"), _digits(F.split(h, r"\."), 10, 8)))
        .when(h.rlike(IPV6) | (h.rlike(SHORT_IPV6) & (F.size(groups(h)) < 8)), F.concat(F.lit("6"), F.rpad(before, F.lit(128) - F.length(after), F.lit("0")), after))
    )
