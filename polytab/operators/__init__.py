"""DataFrame operators of the catalog: each takes and returns DataFrames."""
