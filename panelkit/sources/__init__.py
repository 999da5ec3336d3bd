"""Readers and writers: declared schemas for every table and file format."""
