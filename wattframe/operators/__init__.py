"""DataFrame operators: each takes and returns DataFrames and works on all keys at once."""
