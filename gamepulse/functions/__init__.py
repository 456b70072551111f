"""Column-level decoding, normalisation and calendar helpers."""
