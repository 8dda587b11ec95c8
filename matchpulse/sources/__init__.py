"""Readers for the landed feeds, bus topics, archives and configuration files."""
