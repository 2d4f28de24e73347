"""Named jobs over a folder of Parquet tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` holds one ``<table>.parquet`` per input table. Jobs that
also run from raw files take explicit input and output paths.
"""
