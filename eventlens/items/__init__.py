"""Item analytics: sales rankings and item-to-item similarity."""
