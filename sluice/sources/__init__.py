"""Readers and writers: raw delivery tables, files, and the layered warehouse."""
