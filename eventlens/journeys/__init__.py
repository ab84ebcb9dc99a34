"""User journey analytics: sessions, funnels, paths and order attribution."""
