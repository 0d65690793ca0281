"""quotaflow: sales-performance analytics on Spark.

Territory trees, quotas, coverage and row-level access, deal crediting,
weekly pipeline movement, fiscal calendars, partner activity, training
compliance and evaluation inventory, written as DataFrame operators and
composed into report datasets and refresh jobs.

Layout:

* ``quotaflow.functions`` - column expressions shared by many operators
  (text clean-up, money parsing, date parsing, stage labels).
* ``quotaflow.operators`` - ``DataFrame -> DataFrame`` building blocks, one
  module per domain.
* ``quotaflow.sources`` - readers and writers (parquet tables, delimited
  exports, overwrite sinks).
* ``quotaflow.plans`` - ready-made datasets and jobs that take a Spark
  session and a data folder.
* ``quotaflow.streaming`` - the incremental tool-usage roll-up.
"""

__version__ = "0.1.0"
