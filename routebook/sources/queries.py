"""Queries that run the archive readers on a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from routebook.sources.tables import read_table
