"""DataFrame-to-DataFrame building blocks of the catalog, text, map and lookup jobs."""
