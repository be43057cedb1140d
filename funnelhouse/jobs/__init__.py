"""Batch jobs over a store. Each job is safe to rerun after an interruption at any point."""
