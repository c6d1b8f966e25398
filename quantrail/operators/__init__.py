"""Series operators: indexing, scans, recurrences, the epoch engine, training."""
