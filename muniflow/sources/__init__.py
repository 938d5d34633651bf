"""Readers for the inputs of the import jobs."""
