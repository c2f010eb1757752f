"""Batch jobs that read tables from a data directory and publish documents or tables to an output directory."""
