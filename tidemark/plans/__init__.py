"""Named jobs over a folder of tables (one Parquet dataset per table).

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame. Jobs that
maintain stored tables write them under a fresh folder of the session's checkpoint root unless an
output folder is given.
"""
