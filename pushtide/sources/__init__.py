"""Readers for the landing tables and decoders for the JSON documents they contain."""
