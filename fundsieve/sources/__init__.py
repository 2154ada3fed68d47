"""Readers for the bank's tables and files, and writers for job results."""
