"""DataFrame operators. Each takes and returns DataFrames (or Columns) and names its
input columns through arguments, so the same operator serves batch and streaming."""
