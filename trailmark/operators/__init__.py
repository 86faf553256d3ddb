"""DataFrame operators: each takes and returns DataFrames, shared by batch
and streaming wherever the operation is defined on unbounded input."""
