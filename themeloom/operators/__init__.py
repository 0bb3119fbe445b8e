"""DataFrame transformations, from tokenization to weighting, ranking and search."""
