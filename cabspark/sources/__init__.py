"""Readers for trip files, the zone file, statement logs and storage listings."""
