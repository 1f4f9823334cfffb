"""Batch jobs that read input tables and write to output directories."""
