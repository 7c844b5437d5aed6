"""Time-series, regional and spatial analytics on weather observations."""
