"""Content-based analysis of film catalogs on Spark.

The package turns published film records and landed API pages into a deduplicated
catalog, describes each film by TF-IDF over its synopsis, lays the catalog out on a
two-dimensional map, clusters that map and answers "closest recent film" lookups.
Every step takes and returns DataFrames.

Layout:

* ``functions``  column expressions (cleaning, tokens, distances, messages)
* ``sources``    readers and writers: input tables, landed pages, snapshot tables
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      complete jobs, one per published query, taking ``(spark, tables_dir)``
* ``streaming``  the incremental versions of the ingest, state and lookup jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
