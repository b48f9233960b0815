"""Batch jobs. Each takes storage paths, updates tables in atomic commits and can be rerun after an interruption."""
