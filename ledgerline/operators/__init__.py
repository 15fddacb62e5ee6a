"""DataFrame operators: cleaning, profiling, totals and rankings, data-quality
checks, line revisions and models. Each takes and returns DataFrames."""
