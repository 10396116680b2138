"""Jobs that ingest and validate the source tables and keep derived tables up to date.

Every job can be interrupted at any point and rerun without losing or duplicating rows.
"""
