"""ledgerlens: audit analytics for ERP ledger, payables, purchasing and change data on Spark.

The package is a library of DataFrame-to-DataFrame jobs. ``sources`` reads and loads
extracts, ``functions`` holds column expressions shared by the jobs, ``operators`` holds
the jobs themselves, ``plans`` wires jobs to a folder of tables (one function per job
taking a SparkSession and the folder), and ``streaming`` keeps tables current from
streams of extract rows.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
