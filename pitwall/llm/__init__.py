"""Text-corpus operators for preparing training data: filters, scores, near-duplicates, packing."""
