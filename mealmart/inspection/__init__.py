"""Individual transform steps, for tracing an unexpected value back to its cause."""
