"""DataFrame transformations. They take and return DataFrames without publishing any output."""
