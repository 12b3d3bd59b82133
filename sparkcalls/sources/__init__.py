"""Inputs and outputs: Parquet tables, CSV exports, the catalog and web pages."""
