"""Readers for landed order events, raw topic records, the facility lookup and the schema registry."""
