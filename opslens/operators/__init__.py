"""DataFrame-in, DataFrame-out operators; no I/O and no actions except where noted."""
