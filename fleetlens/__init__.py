"""fleetlens: device-telemetry analytics on Spark DataFrames.

The package turns collector logs of mobile agents into app-lifecycle,
app-inventory and firmware tables, and carries the companion jobs a data
team runs next to them: log joins, name-file totals, moving windows,
member-graph analytics, text features with logistic regression and
streaming word counts.

Layout:

* ``functions`` - Column expressions (JVM-compatible splitting and trimming,
  text scrubbing, JSON time parsing).
* ``sources`` - readers and writers (gzip log folders, delimited text,
  yearly name files, edge lists, XML, TSV output).
* ``operators`` - table-level operators: envelope parsing, telemetry
  flattening, relational helpers, windows, the property graph and its
  algorithms, text features.
* ``streaming`` - Structured Streaming jobs.
* ``plans`` - the named jobs, each a function ``(spark, tables_dir)`` that
  reads its Parquet tables and returns a DataFrame.
"""

__version__ = "0.1.0"
