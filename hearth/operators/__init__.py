"""DataFrame -> DataFrame steps of the listing preparation."""
