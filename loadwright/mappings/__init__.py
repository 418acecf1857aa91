"""Catalog, lineage and migration planning over a corpus of exported ETL mapping documents."""
