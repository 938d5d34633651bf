"""Operators that clean, deduplicate, score, tokenize and store text corpora."""
