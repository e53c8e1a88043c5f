"""Batch jobs that modify a target table: syncs, reloads and maintenance."""
