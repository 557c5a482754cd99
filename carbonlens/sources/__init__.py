"""Readers for landed tables, header promotion for sheet grids, and writers."""
