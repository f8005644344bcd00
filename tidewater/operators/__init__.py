"""DataFrame-to-DataFrame operators: windows, stream time, ordered reductions."""
