"""Column expressions: every helper takes and returns pyspark Columns.

They compile to JVM expressions (regular expressions, higher-order array and
map functions, variant accessors), so they run inside whole-stage code
generation on the executors without any Python round trip.
"""
