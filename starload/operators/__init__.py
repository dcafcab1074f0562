"""DataFrame-to-DataFrame operators. Keys and columns are arguments, so they work on any schema."""
