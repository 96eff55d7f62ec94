"""Models that match, score and segment customers."""
