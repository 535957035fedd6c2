"""Readers and writers: raw tables, JSON / XML / CSV files, report files, warehouse tables."""
