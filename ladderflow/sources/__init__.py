"""Readers and writers for the landed tables and for file-backed topics."""
