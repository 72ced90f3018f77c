"""Predictive models. To avoid leakage, no prediction uses its row's label or post-cutoff data."""
