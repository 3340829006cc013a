"""Batch jobs that keep stored data complete, clean and up to date. All are safe to rerun."""
