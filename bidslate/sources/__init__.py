"""Readers for logs and lookup tables, and writers for tables and exports."""
