"""DataFrame-to-DataFrame operators over landed, staged and stored data."""
