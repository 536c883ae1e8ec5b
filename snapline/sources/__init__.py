"""Readers: the stored tables, HTTP response logs, JSON pages and the raw layer."""
