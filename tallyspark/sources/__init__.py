"""Readers for the raw feeds and the stored warehouse tables."""

from tallyspark.sources.feeds import (
    COUNTRY_FEED_COLUMNS,
    MUNICIPAL_ID_COLUMNS,
    DateHeader,
    date_headers,
    read_country_feed,
    read_csv_feed,
    read_municipal_feed,
    require_columns,
)
from tallyspark.sources.database import (
    read_database_query,
    read_database_table,
    read_stored_database,
)
from tallyspark.sources.tables import read_stored_tables, read_table

__all__ = [
    "COUNTRY_FEED_COLUMNS",
    "MUNICIPAL_ID_COLUMNS",
    "DateHeader",
    "date_headers",
    "read_country_feed",
    "read_csv_feed",
    "read_municipal_feed",
    "require_columns",
    "read_database_query",
    "read_database_table",
    "read_stored_database",
    "read_stored_tables",
    "read_table",
]
