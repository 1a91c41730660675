"""A copy of the log that analysts may see: readers stay distinct, their addresses stay secret."""

import hmac

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.operators.requests import distinct_requests


class KeyMissing(ValueError):
    pass


def pseudonymised(log: DataFrame, key: bytes) -> DataFrame:
    """``id, client, path, method, status, time``: each request once, with ``client`` in place of the address.

    ``client`` is the HMAC-SHA256 of the address text under ``key``.  Equal
    addresses give equal clients in every run with the same key; without the
    key, not even trying every possible address leads back to one.  The digest
    is taken in Python because a key inside a Spark expression would show up in
    query plans and event logs.  Each batch does so once per different address.
    """
    if not key:
        raise KeyMissing("a secret key is needed to replace client addresses")

    @F.arrow_udf("string")
    def client(addresses: pa.Array) -> pa.Array:
        coded = addresses.dictionary_encode()
        digests = [hmac.digest(key, address.encode(), "sha256").hex() for address in coded.dictionary.to_pylist()]
        return pc.take(pa.array(digests, pa.string()), coded.indices)

    requests = distinct_requests(log, "ip", "path", "method", "status", "time")
    return requests.select("id", client("ip").alias("client"), "path", "method", "status", "time")
