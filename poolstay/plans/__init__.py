"""Predefined queries over a folder of exported tables: ``query(spark, folder) -> DataFrame``.

Queries that write data use a fresh warehouse under ``spark.checkpoint.dir`` and return the results
read back from it, so the input folder is never modified. To persist the tables, call the job in
:mod:`poolstay.jobs` or :mod:`poolstay.streaming` with your own warehouse.
"""
