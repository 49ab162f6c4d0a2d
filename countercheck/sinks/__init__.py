"""Idempotent, restartable writers for result folders and tables."""
