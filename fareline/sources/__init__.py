"""Readers and writers for files, tables, topics and the experiment store."""
