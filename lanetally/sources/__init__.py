"""Readers and writers for raw feeds, exported files, count tables, pretrained models and SQL databases."""
