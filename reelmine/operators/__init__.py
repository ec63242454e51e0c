"""Analytics implemented as DataFrame transformations, independent of input and output paths."""
