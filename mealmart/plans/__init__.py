"""Batch jobs: CSV file ingestion, the three-stage transform, and the warehouse load."""
