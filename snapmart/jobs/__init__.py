"""Batch jobs. Each takes ``(spark, source)`` and returns its result as a DataFrame.

``source`` is a warehouse or a plain directory of Parquet tables. Jobs that publish tables also
take a target ``warehouse``; if it is omitted, they create a new one in the shared directory.
"""
