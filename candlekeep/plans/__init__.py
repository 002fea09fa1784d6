"""See the package docstring of candlekeep."""
