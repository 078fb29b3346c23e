"""DataFrame transformations that work with any key, time column and payload."""
