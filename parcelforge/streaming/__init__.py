"""Structured Streaming jobs: the change log, account issuing and address matching."""
