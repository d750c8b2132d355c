"""Structured Streaming jobs over the scrape feed (``listing_updates``)."""
