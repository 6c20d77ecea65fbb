"""Operators for preparing training text: filtering, deduplication, privacy, tokenisation and packing.

Each module holds one operator with its general interface, and the job that
applies it to the ``documents`` table (or the table the job names).  Work that
needs Python runs on Arrow batches inside Spark tasks; rows are partitioned,
joined and aggregated by Spark.
"""
