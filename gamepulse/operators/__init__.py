"""Keyed table operators: dedupe, first-write-wins inserts, rejects and checks."""
