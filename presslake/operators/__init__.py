"""Storage-independent DataFrame transformations."""
