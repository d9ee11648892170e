"""DataFrame transformations. None take paths; row-wise ones also support streaming DataFrames."""
