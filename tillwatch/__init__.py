"""Monitor versioned sales forecasts against point-of-sale data for any number of restaurants using Spark."""

__version__ = "0.1.0"
