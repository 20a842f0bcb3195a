"""Batch jobs: each runs an analysis and publishes its tables to an output directory."""
