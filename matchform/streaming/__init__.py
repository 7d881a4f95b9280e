"""Structured Streaming jobs over landed odds, player feeds and scored runs."""
