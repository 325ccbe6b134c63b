"""Readers and parsers for stored tables, raw text files and message streams."""
