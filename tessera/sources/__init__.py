"""Readers and writers: text files, delivered feeds, tables and layouts."""
