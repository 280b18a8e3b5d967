"""Compositions of operators: upgrade planning, migration, backup and restore."""
