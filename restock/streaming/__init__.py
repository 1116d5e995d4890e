"""Structured Streaming jobs over landing folders of raw feed files.

Every job reads new files with a file-source stream, processes each
micro-batch with ``foreachBatch`` and writes its output under the batch id
with a dynamic partition overwrite. The stream's checkpoint records which
files are done; a batch replayed after a stop rewrites its own partitions, so
nothing is lost or counted twice, whatever the batch sizes.
"""
from restock.streaming.sales import daily_sales_table, rejected_sales_table, run_daily_sales

__all__ = [
    "daily_sales_table",
    "rejected_sales_table",
    "run_daily_sales",
]
