"""Fixed schemas of the three input tables and of the landed log.

Ids are 64-bit because a large log passes 2**31 requests.  ``status`` holds
the code and reason together, such as ``200 OK``; ``time`` is an instant.
"""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCESS_LOG = StructType(
    [
        StructField("id", LongType()),
        StructField("path", StringType()),
        StructField("ip", StringType()),
        StructField("method", StringType()),
        StructField("status", StringType()),
        StructField("time", TimestampType()),
    ]
)

ARTICLES = StructType(
    [
        StructField("id", LongType()),
        StructField("author", LongType()),
        StructField("title", StringType()),
        StructField("slug", StringType()),
        StructField("lead", StringType()),
        StructField("body", StringType()),
        StructField("time", TimestampType()),
    ]
)

AUTHORS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("bio", StringType()),
    ]
)

LANDED_LOG = StructType(ACCESS_LOG.fields + [StructField("day", DateType())])

LOG_COLUMNS = [f.name for f in ACCESS_LOG.fields]
ARTICLE_COLUMNS = [f.name for f in ARTICLES.fields]
AUTHOR_COLUMNS = [f.name for f in AUTHORS.fields]
LANDED_COLUMNS = [f.name for f in LANDED_LOG.fields]
