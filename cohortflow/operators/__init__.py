"""DataFrame-to-DataFrame operators: staging, dimension, marts, checks, history, profiling."""
