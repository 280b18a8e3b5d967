"""DataFrame-to-DataFrame jobs over the fleet's tables."""
