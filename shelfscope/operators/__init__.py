"""DataFrame operators: quantiles, surrogate keys, cleaning, loading and HTML extraction."""
