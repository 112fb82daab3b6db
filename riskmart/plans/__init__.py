"""Idempotent batch jobs. Each takes a data mart and the months to process."""
