"""Checks on raw input text files before parsing, and on the jobs that read them."""
