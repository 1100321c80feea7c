"""I/O for Parquet tables, workbooks, individual files and intermediate results."""
