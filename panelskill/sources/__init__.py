"""Readers for the input tables and the raw forecast files."""
