"""Parquet scans of the three tables, always with their fixed schemas.

A source folder holds one Parquet table per input, named after it:
``access_log.parquet``, ``articles.parquet`` and ``authors.parquet`` (each a
file or a folder of files).  Reading with a declared schema skips inference
and pins the types the queries rely on, whatever the files were written by.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership import schemas


class Tables(NamedTuple):
    access_log: DataFrame
    articles: DataFrame
    authors: DataFrame


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema) -> DataFrame:
    """Columns in declared order and type, so later unions and joins line up."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """All requests, copies included, with no time bound."""
    return _conform(spark.read.schema(schemas.ACCESS_LOG).parquet(path), schemas.ACCESS_LOG)


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    return _conform(spark.read.schema(schemas.ARTICLES).parquet(path), schemas.ARTICLES)


def read_authors(spark: SparkSession, path: str) -> DataFrame:
    return _conform(spark.read.schema(schemas.AUTHORS).parquet(path), schemas.AUTHORS)


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    """The three tables of a source folder as lazy scans."""
    return Tables(
        read_access_log(spark, table_path(base_dir, "access_log")),
        read_articles(spark, table_path(base_dir, "articles")),
        read_authors(spark, table_path(base_dir, "authors")),
    )
