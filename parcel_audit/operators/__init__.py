"""DataFrame operators of the invoice audit. Each takes and returns DataFrames."""
