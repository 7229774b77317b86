"""Readers for input tables and files, and writers for stored tables and exports."""
