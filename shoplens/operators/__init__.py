"""DataFrame-to-DataFrame operators. Each takes and returns DataFrames and performs no I/O."""
