"""Readers of landed tables, files and sheets; writers of submission folders."""
