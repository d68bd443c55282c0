"""Readers for the star schema and incoming source files."""
