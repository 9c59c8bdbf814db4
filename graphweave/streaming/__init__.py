"""The track-credit feed read as a stream."""
