"""Readers and writers for the input tables, the raw zone, the fact table and stored reports."""
