"""Landed tables, message and poll decoding, and external connectors."""
