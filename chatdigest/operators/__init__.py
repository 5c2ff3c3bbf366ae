"""DataFrame transformations and batch jobs. Inputs and paths are supplied by the caller."""
