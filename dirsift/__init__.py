"""dirsift: clean, search and summarise directory-style tables on Spark.

The library works on a directory of retail outlets (one row per outlet, with
state, district and bank columns kept as text) and on the raw CSV export
lines it is built from.  Every operator is a plain function from DataFrames to
a DataFrame, so it composes with ``DataFrame.transform`` and leaves physical
planning to Catalyst.
"""

__version__ = "0.1.0"
