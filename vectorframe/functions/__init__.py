"""Column functions: series decoding, missing-day counts, codes, sampling, ratios."""
