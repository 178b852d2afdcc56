"""DataFrame operators: cleaning, profiling, encoding and regression."""
