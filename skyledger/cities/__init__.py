"""Maintenance of the manually curated city list: unmatched names, aliases and change impact analysis."""
