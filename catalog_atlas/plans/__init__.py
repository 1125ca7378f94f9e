"""Complete jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)`` and returns its result as a DataFrame. Jobs
that publish tables write them under the session's shared checkpoint folder, in a
folder named after the job and the input folder, and return what they wrote.
Some jobs carry a DuckDB statement of what they compute (``*_SQL`` constants),
used by the test suite as an independent check.
"""
