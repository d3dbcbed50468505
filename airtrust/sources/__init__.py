"""Readers and writers for the input tables and the bronze, silver and gold zones."""
