"""Readers and writers: source tables, the partitioned event lake, the registry CSV, run snapshots."""
