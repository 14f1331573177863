"""DataFrame-to-DataFrame transformations. Operators take DataFrames and parameters, never paths."""
