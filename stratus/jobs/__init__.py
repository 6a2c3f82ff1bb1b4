"""Batch jobs: the daily load, the backfill and their command line."""
