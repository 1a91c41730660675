"""Busy networks: address blocks with much traffic that no busier part of them explains."""

import ipaddress
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.functions import above_error_rate, is_valid_ip
from readership.operators.requests import drop_copies
from readership.sources.workspace import cut_lineage

#: Bytes of the blocks that are looked at, from the longest to the shortest, by the bytes of a whole address.
BLOCK_BYTES = {4: (4, 3, 2, 1), 16: (16, 8, 6, 4)}


def _packed(ip: Column) -> Column:
    """The bytes of a valid address text."""

    @F.arrow_udf("binary")
    def packed(addresses: pa.Array) -> pa.Array:
        return pa.array([ipaddress.ip_address(address).packed for address in addresses.to_pylist()], pa.binary())

    return packed(ip)


def block_text(block: bytes, size: int) -> str:
    """A block as its first address and number of bits; IPv6 in its shortest form, always in hexadecimal."""
    whole = block.ljust(size, b"\0")
    if size == 4:
        return f"{'.'.join(map(str, whole))}/{8 * len(block)}"
    text = ":".join(f"{whole[i] << 8 | whole[i + 1]:x}" for i in range(0, 16, 2))
    zeros = max(re.finditer(r"\b0(?::0)+\b", text), key=lambda run: len(run[0]), default=None)
    if zeros:
        text = f"{text[: zeros.start()].rstrip(':')}::{text[zeros.end() :].lstrip(':')}"
    return f"{text}/{8 * len(block)}"


def busy_address_blocks(log: DataFrame, share_pct=1) -> DataFrame:
    """``block, requests, own_requests, clients`` for each block that is busy beyond its busy parts.

    From single addresses to wide networks, a block is busy when its requests
    outside longer busy blocks are more than ``share_pct`` percent of all
    requests.  So a level has fewer than 100 / ``share_pct`` busy blocks.  Texts
    that are no plain address count in the total only; spellings of one
    address count together.
    """
    per_text = drop_copies(log.select("id", "ip")).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    per_text = cut_lineage(per_text)
    total = per_text.select(F.sum("requests")).scalar()
    plain = per_text.where(is_valid_ip() & ~F.contains("ip", F.lit("/")))
    addresses = plain.select(_packed(F.col("ip")).alias("address"), "requests").groupBy("address").agg(F.sum("requests").alias("requests"))
    addresses = cut_lineage(addresses.withColumn("size", F.length("address")))

    rest, busy_blocks = addresses, []
    for level in range(len(BLOCK_BYTES[4])):
        length = F.when(F.col("size") == 4, BLOCK_BYTES[4][level]).otherwise(BLOCK_BYTES[16][level])
        block = F.substring(F.col("address"), F.lit(1), length).alias("block")
        rest = rest.select("address", "requests", "size", block)
        own = rest.groupBy("size", "block").agg(F.sum("requests").alias("own_requests"))
        busy = cut_lineage(own.where(above_error_rate("own_requests", total, share_pct)))
        rest = rest.join(busy, ["size", "block"], "left_anti")
        inside = addresses.withColumn("block", block).join(busy, ["size", "block"])
        busy_blocks.append(
            inside.groupBy("size", "block", "own_requests").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"))
        )

    @F.arrow_udf("string")
    def text(blocks: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([block_text(block, size) for block, size in zip(blocks.to_pylist(), sizes.to_pylist())], pa.string())

    found = busy_blocks[0]
    for blocks in busy_blocks[1:]:
        found = found.unionByName(blocks)
    return found.select(text("block", "size").alias("block"), "requests", "own_requests", "clients")
