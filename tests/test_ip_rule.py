"""Address validity agrees with Python's own parser on generated and awkward addresses."""

import ipaddress
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from readership.functions.ip import VALID_IP_PATTERN, is_valid_ip

JAVA_TO_PY = VALID_IP_PATTERN.replace(r"\z", r"\Z")


def _expected(text: str) -> bool:
    address, _, prefix = text.partition("/")
    try:
        parsed = ipaddress.ip_address(address)
    except ValueError:
        return False
    if "%" in address or (parsed.version == 4 and any(len(p) > 1 and p[0] == "0" for p in address.split("."))):
        return False
    if "/" not in text:
        return True
    if not prefix.isdigit() or (len(prefix) > 1 and prefix[0] == "0"):
        return False
    return int(prefix) <= (32 if parsed.version == 4 else 128)


AWKWARD = [
    "10.0.0.1", "10.0.0.999", "unknown", "-", "", " 10.0.0.1", "10.0.0.1 ", "198.51.100.14/24",
    "198.51.100.14/33", "2001:db8::zz", "2001:db8::1", "::", "::1", "1::", "::ffff:192.0.2.1",
    "2001:db8:0:0:0:0:2:1", "2001:db8::2:1/64", "2001:db8::/129", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9",
    "1::2::3", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "010.0.0.1", "256.1.1.1", "1.2.3",
    "fe80::1%eth0", "FFFF::", "12345::", "1.2.3.4/", "1.2.3.4/07", "10.0.0.1\n",
]


def test_awkward_addresses(spark):
    df = spark.createDataFrame([(a,) for a in AWKWARD], "ip string")
    got = {r["ip"]: r["ok"] for r in df.select("ip", is_valid_ip().alias("ok")).collect()}
    assert got == {a: _expected(a) for a in AWKWARD}


@settings(max_examples=200, deadline=None)
@given(st.one_of(st.ip_addresses(v=4).map(str), st.ip_addresses(v=6).map(str), st.ip_addresses(v=6).map(lambda a: a.exploded)))
def test_generated_addresses_match_python(address):
    assert bool(re.match(JAVA_TO_PY, address)) == _expected(address)
