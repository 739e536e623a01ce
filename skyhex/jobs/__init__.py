"""Batch jobs that update warehouse tables. Each is safe to rerun after an interruption."""
