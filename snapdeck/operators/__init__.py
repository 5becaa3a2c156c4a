"""DataFrame-to-DataFrame operators over the standings tables."""
