"""DataFrame-to-DataFrame transformations, independent of output storage."""
