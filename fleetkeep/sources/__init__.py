"""Readers and writers: stored tables, SQL dumps, snapshots, file trees, archives, JDBC."""
