"""Readers: Parquet tables, landing CSV files, the region dictionary, JDBC."""

from armada.sources.dictionary import RegionDictionary, dictionary_lists, load_region_dictionary, read_region_json
from armada.sources.jdbc import read_jdbc_table, write_jdbc_table
from armada.sources.landing import (
    BadLandingFile,
    FileNotDelivered,
    choose_daily_file,
    daily_file_name,
    delivered_lines,
    landing_options,
    read_csv_folder,
    read_csv_text,
    read_landing_csv,
    resolve_daily_file,
    wait_for_file,
)
from armada.sources.tables import Tables, read_table, table_path

__all__ = [
    "BadLandingFile",
    "FileNotDelivered",
    "RegionDictionary",
    "Tables",
    "choose_daily_file",
    "daily_file_name",
    "delivered_lines",
    "dictionary_lists",
    "landing_options",
    "load_region_dictionary",
    "read_csv_folder",
    "read_csv_text",
    "read_jdbc_table",
    "read_landing_csv",
    "read_region_json",
    "read_table",
    "resolve_daily_file",
    "table_path",
    "wait_for_file",
    "write_jdbc_table",
]
