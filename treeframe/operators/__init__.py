"""DataFrame transformations. See the README for the table schemas they share."""
