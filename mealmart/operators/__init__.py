"""DataFrame transformations: cleaning, master tables, summaries and skew-safe primitives."""
