"""Readers and writers for the input tables and the stage files."""
