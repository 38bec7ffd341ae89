"""tidemark: land raw files and database change feeds as checked, queryable Spark tables.

The package is a set of ``DataFrame -> DataFrame`` building blocks (``operators``, ``functions``),
readers and writers (``sources``), stream runners (``streaming``) and named jobs that compose them
over a folder of tables (``plans``).
"""

__all__ = ["config", "session"]
