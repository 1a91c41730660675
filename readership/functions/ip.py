"""Validity of client addresses as network-address text.

An address is valid when it is IPv4 text (four decimal numbers 0 to 255
joined by dots) or IPv6 text in the RFC 4291 forms (hex groups, at most one
``::``, optionally a trailing dotted IPv4), either optionally followed by
``/`` and a prefix length (0-32 for IPv4, 0-128 for IPv6).  Anything else is
invalid, the empty string and surrounding spaces included.

The test is one anchored regular expression, evaluated by the JVM's regex
engine inside Spark (``rlike``); the same pattern also runs unchanged in
RE2-based engines, so it can serve as its own cross-check.
"""

from pyspark.sql import Column

from readership.functions.requests import _col

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{OCTET}(?:\.{OCTET}){{3}}"
HEX_GROUP = r"[0-9A-Fa-f]{1,4}"
IPV4_PREFIX = r"(?:3[0-2]|[12]?[0-9])"
IPV6_PREFIX = r"(?:12[0-8]|1[01][0-9]|[1-9]?[0-9])"


def _ipv6_forms() -> list[str]:
    """Every RFC 4291 text form, enumerated by the number of groups left of '::'.

    Without '::' there are eight groups, or six groups and a dotted IPv4
    tail.  With '::' the explicit groups number at most seven, or at most
    five before a dotted IPv4 tail (which stands for two groups).
    """
    h = HEX_GROUP
    forms = [rf"(?:{h}:){{7}}{h}", rf"(?:{h}:){{6}}{IPV4}"]
    for left in range(0, 8):
        head = "::" if left == 0 else rf"(?:{h}:){{{left}}}:"
        right_max = 7 - left
        if right_max > 0:
            forms.append(rf"{head}(?:{h}(?::{h}){{0,{right_max - 1}}})?")
        else:
            forms.append(head)
        tail_max = 5 - left
        if tail_max >= 0:
            forms.append(rf"{head}(?:{h}:){{0,{tail_max}}}{IPV4}")
    return forms


IPV6 = "(?:" + "|".join(_ipv6_forms()) + ")"

VALID_IP_PATTERN = rf"^(?:{IPV4}(?:/{IPV4_PREFIX})?|{IPV6}(?:/{IPV6_PREFIX})?)\z"


def is_valid_ip(ip="ip") -> Column:
    """True for valid address text, False for invalid text, NULL for NULL."""
    return _col(ip).rlike(VALID_IP_PATTERN)


def is_invalid_ip(ip="ip") -> Column:
    """True exactly for non-NULL invalid address text."""
    c = _col(ip)
    return c.isNotNull() & ~c.rlike(VALID_IP_PATTERN)
