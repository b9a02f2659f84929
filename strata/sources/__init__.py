"""Readers for delivered raw data and writers/readers for the stored layers."""

from strata.sources.csv import read_csv_deliveries, with_line_numbers
from strata.sources.layers import (
    read_layer,
    read_table,
    scan_parquet_sql,
    write_partitioned,
    write_table,
)
from strata.sources.raw import (
    attach_batch_year,
    check_columns,
    read_deliveries,
    read_layout,
    read_raw_years,
    stack_layouts,
    stacked_raw,
)

__all__ = [
    "attach_batch_year",
    "check_columns",
    "read_csv_deliveries",
    "read_deliveries",
    "read_layer",
    "read_layout",
    "read_raw_years",
    "read_table",
    "scan_parquet_sql",
    "stack_layouts",
    "stacked_raw",
    "write_partitioned",
    "with_line_numbers",
    "write_table",
]
