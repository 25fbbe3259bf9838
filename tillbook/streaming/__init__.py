"""Restartable streaming jobs with idempotent per-batch sinks."""
