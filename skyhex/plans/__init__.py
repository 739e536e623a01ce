"""Predefined plans over a data directory that stores each table as ``<name>.parquet``.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Batch plans also accept a warehouse
root as the data directory. The directory is never modified: a plan that runs a job uses its own
warehouse in the cluster's shared directory. Where a plan can be expressed in plain SQL,
``sql/<plan>.sql`` holds the reference query, and the tests compare the two results.
"""
