"""DataFrame transformations for the review steps and their supporting algorithms."""
