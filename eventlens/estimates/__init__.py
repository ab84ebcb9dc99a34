"""Low-cost approximate metrics with known error bounds, computed from sketches and samples."""
