"""Batch jobs that move data between the raw files, the lake and the warehouse."""
