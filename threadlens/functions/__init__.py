"""Column-level building blocks: text, time and quantile expressions."""
