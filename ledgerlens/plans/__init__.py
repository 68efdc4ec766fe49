"""Jobs wired to an engagement folder.

Each function takes a SparkSession and the folder holding one Parquet table per extract
and returns the job's DataFrame (lazy unless the job must write a table). Parameters
that the audit fixes per engagement (period, cut-off, rate type, thresholds) are keyword
arguments with the defaults of a standard run.
"""
