"""DataFrame-in, DataFrame-out analytics jobs over the typed tables."""
