"""Batch jobs that read and publish stored tables. Every job is safe to rerun after an interruption."""
