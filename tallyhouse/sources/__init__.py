"""Readers and writers for raw tables, CSV files, warehouse tables, topics and databases."""
