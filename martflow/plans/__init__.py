"""Batch jobs, grouped by domain.

In each package, the topic modules define DataFrame transformations and the loads that persist their results. The
``queries`` module exposes them as functions of ``(spark, source_dir)`` over a folder of Parquet tables; any writes
go to a new warehouse in the cluster's shared folder. The ``expected`` folder holds the reference SQL that the tests
compare results against.
"""

from datetime import datetime, timedelta, timezone

RAW_SCHEMA = "bronze"
CLEANED_SCHEMA = "silver"
MART_SCHEMA = "gold"
QUARANTINE_SCHEMA = "quarantine"

# Fixed run timestamp (07:00 Jakarta time) that keeps the output of the Parquet folder queries deterministic.
SNAPSHOT_TIME = datetime(2024, 12, 14, 7, 0, tzinfo=timezone(timedelta(hours=7)))

SOURCE_TABLES = (
    "data_services",
    "demografi",
    "favorite_place",
    "district",
    "australian_accident",
    "australian_property",
    "australian_population",
)
