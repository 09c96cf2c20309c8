"""Readers and writers: raw tables, CSV snapshots, versioned tables and reports."""
