"""The analyses, one module per theme; each function takes and returns DataFrames."""
