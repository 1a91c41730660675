"""Parallel reads of the request log from the operational PostgreSQL database.

The table is split into id ranges, one per Spark task, so executors read in
parallel and each holds only its slice.  The ranges are planned from the
table's smallest and largest id with exact integer arithmetic (any 64-bit
ids, however sparse): consecutive half-open ranges from the smallest id, the
last one open-ended, and the first one also taking rows whose id is NULL.
Every row therefore falls in exactly one range, whatever the number of
ranges, and copies of a request are read as stored.

The password comes only from the ``PASS`` environment variable.  A live
database should be landed to Parquet once (see ``plans.landing``); the
ranges are separate queries, which share no snapshot.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readership import schemas
from readership.sources.files import Tables

PASSWORD_VARIABLE = "PASS"
POSTGRES_DRIVER = "org.postgresql.Driver"


#: Rows fetched at a time; without a limit the driver holds a whole id range in memory.
FETCH_ROWS = 10_000


def postgres_url(host: str, port: int | str | None, database: str) -> str:
    location = host or "localhost"
    if port:
        location = f"{location}:{port}"
    return f"jdbc:postgresql://{location}/{database}"


def connection_properties(user: str, driver: str = POSTGRES_DRIVER) -> dict[str, str]:
    """Connection options: user and driver from arguments; the password only from the environment."""
    props = {"user": user, "driver": driver, "fetchsize": str(FETCH_ROWS)}
    password = os.environ.get(PASSWORD_VARIABLE)
    if password:
        props["password"] = password
    return props


def id_range_predicates(lowest: int, highest: int, parts: int, column: str = "id") -> list[str]:
    """WHERE clauses for ``parts`` id ranges that together cover every row exactly once."""
    parts = max(1, parts)
    span = highest - lowest + 1
    step = max(1, -(-span // parts))
    starts = list(range(lowest, highest + 1, step))[:parts]
    clauses = []
    for i, start in enumerate(starts):
        lower = "" if i == 0 else f"{column} >= {start}"
        upper = "" if i == len(starts) - 1 else f"{column} < {starts[i + 1]}"
        bounded = " AND ".join(c for c in (lower, upper) if c) or "1 = 1"
        clauses.append(f"({bounded}) OR {column} IS NULL" if i == 0 else bounded)
    return clauses


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int | None = None,
    column: str = "id",
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel id ranges."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) AS id_bounds", properties=properties
    ).first()
    parts = num_partitions or spark.sparkContext.defaultParallelism
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    predicates = id_range_predicates(int(bounds["lo"]), int(bounds["hi"]), parts, column)
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def read_jdbc_log(
    spark: SparkSession,
    database: str,
    host: str,
    port: int | str | None,
    user: str,
    table: str = "log",
    num_partitions: int | None = None,
) -> DataFrame:
    """The ``log`` table as the fixed log schema; addresses arrive in their text form."""
    raw = read_jdbc_table(spark, postgres_url(host, port, database), table, connection_properties(user), num_partitions)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ACCESS_LOG.fields])


def read_jdbc_tables(
    spark: SparkSession,
    database: str,
    host: str,
    port: int | str | None,
    user: str,
    num_partitions: int | None = None,
) -> Tables:
    """The tables ``log``, ``articles`` and ``authors`` with their fixed schemas."""
    url, properties = postgres_url(host, port, database), connection_properties(user)

    def read(table: str, schema: StructType) -> DataFrame:
        raw = read_jdbc_table(spark, url, table, properties, num_partitions)
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    return Tables(read("log", schemas.ACCESS_LOG), read("articles", schemas.ARTICLES), read("authors", schemas.AUTHORS))
