"""An hourly weather warehouse on Spark: load, merge, model, validate and analyse observations."""

__version__ = "0.1.0"
