"""DataFrame transformations that do not read or modify stored tables."""
