"""Text quality scoring with heuristic rules whose accuracy is learned without labels."""
