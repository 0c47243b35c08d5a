"""DataFrame-to-DataFrame operators that are independent of input and output paths."""
