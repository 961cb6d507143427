"""Ready-to-run queries over a data folder.

Each function here takes a ``SparkSession`` and the location of a folder
that holds the retail tables as ``<name>.parquet`` (``invoice_lines``,
``source_lines``, ``country_day_totals``, ``web_events``) and returns a lazy
DataFrame. They wire the readers in :mod:`tillroll.catalog` to the
operators, so a caller can run any report or job by name.
"""
