"""Readers and writers for CSV exports, uploaded files, snapshots and the table store."""
