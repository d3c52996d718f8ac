"""Batch jobs that combine operators and store their results in an output folder."""
