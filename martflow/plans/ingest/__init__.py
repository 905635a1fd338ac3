"""Ingestion without transformation: raw loads, staged copies, CSV import/export and ad-hoc SQL."""
