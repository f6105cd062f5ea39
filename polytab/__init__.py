"""polytab: many tabular datasets managed and queried as one Spark table.

Datasets (CSV files described by data-package descriptors, or bare CSV
folders) are packed into a single unified table of positional JSON row
arrays plus a catalog. Each dataset can be given back as a typed DataFrame,
joined, merged, validated, profiled and exported. Everything is expressed
with native DataFrame operations so Catalyst plans it and executors share
the work.
"""

__version__ = "0.1.0"
