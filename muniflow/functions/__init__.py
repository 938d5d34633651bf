"""Column expressions used by the jobs: text cleaning, keys, numbers and geometry."""
