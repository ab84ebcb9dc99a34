"""Read web archives (WARC, ISO 28500) and derive metadata and plain-text records from them."""
