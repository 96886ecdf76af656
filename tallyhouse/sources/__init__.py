"""Readers for the warehouse's inputs: Parquet feed tables and Excel workbooks."""
