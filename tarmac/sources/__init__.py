"""Readers for the arrival tables with declared schemas."""

from tarmac.sources.csv_files import read_arrivals_csv
from tarmac.sources.tables import (
    AIRPORTS_SCHEMA, ARRIVAL_SCHEMA, CARRIERS_SCHEMA, RELEASES_SCHEMA,
    read_airports, read_arrivals, read_carriers, read_releases, table_path,
)

__all__ = [
    "AIRPORTS_SCHEMA", "ARRIVAL_SCHEMA", "CARRIERS_SCHEMA", "RELEASES_SCHEMA",
    "read_airports", "read_arrivals", "read_arrivals_csv", "read_carriers",
    "read_releases", "table_path",
]
