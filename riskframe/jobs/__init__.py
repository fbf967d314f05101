"""Batch jobs. Each ``run`` reads from input paths and writes a new version of its output."""
