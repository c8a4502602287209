"""Column expressions for parsing raw values, ``timestamp_ntz`` arithmetic and string handling."""
