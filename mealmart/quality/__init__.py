"""Data quality reports on the effects of cleaning and on records that a load would reject."""
