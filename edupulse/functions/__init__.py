"""Column expressions: JSON paths, durations, rounding, fingerprints."""
