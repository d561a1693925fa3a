"""Registry queries: listing, audits, change feeds, deletes and appends."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from wordstream.operators import registry as reg
from wordstream.plans.traffic import duplicate_payloads
from wordstream.session import run_dir, store_once
from wordstream.sources.tables import read_table, table_path
from wordstream.sources.topics import RECORD_KEY, read_topics_once
from wordstream.streaming.registry_feed import merge_feed, registry_table

# Default moment of the registry as-of query (UTC).
DEFAULT_AS_OF = dt.datetime(2026, 5, 7, 0, 0, 0)


def _registry(spark, folder):
    return read_table(spark, folder, "registry_users")


def _changes(spark, folder):
    return read_table(spark, folder, "registry_changes")


def list_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The whole registry in ascending id order."""
    return _registry(spark, folder).orderBy("id")


def apply_registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current registry from the change feed alone, starting empty."""
    return reg.apply_changes(_changes(spark, folder))


def merge_registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the snapshot as a registry table and merge the whole change feed into it; the new table."""
    table = registry_table(spark, os.path.join(run_dir(spark, "merge"), "registry"))
    table.start(_registry(spark, folder))
    merge_feed(table, _changes(spark, folder), 0)
    return table.read()


def registry_as_of(spark: SparkSession, folder: str, moment=DEFAULT_AS_OF) -> DataFrame:
    """The registry as it stood at ``moment`` (UTC)."""
    if isinstance(moment, dt.datetime) and moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return reg.as_of(_registry(spark, folder), _changes(spark, folder), moment)


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every inserted version of every id, with what opened and closed it."""
    return reg.history(_changes(spark, folder))


def id_reuse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ids inserted again after being deleted."""
    return reg.id_reuse(_changes(spark, folder))
