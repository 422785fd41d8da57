"""Readers for the trip tables, monthly landing files and the zone CSV."""
from ridegrid.sources.tables import read_table, trip_records, zone_lookup, dispatch_bases, ingest_log

__all__ = ["read_table", "trip_records", "zone_lookup", "dispatch_bases", "ingest_log"]
