"""Data sources: the loader's input tables, JSON API responses and the division list."""
