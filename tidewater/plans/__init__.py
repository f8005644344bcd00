"""The jobs.  Each takes DataFrames and parameters; the ``*_job`` wrappers take
``(spark, tables_dir)`` and read the tables they need from that folder."""
