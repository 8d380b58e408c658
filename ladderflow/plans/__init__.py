"""Batch jobs: run the operators over the landed tables and write each output once."""
