"""Reusable DataFrame operators: dense ids, first matches, skew-safe joins and graph labels."""
