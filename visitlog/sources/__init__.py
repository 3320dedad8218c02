"""Readers of the input tables and text releases, and writers of the report formats."""
