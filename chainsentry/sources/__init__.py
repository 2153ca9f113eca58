"""Reads and writes: tables, explorer responses, archives and exports."""
