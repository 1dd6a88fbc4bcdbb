"""DataFrame-to-DataFrame operators over wide sources and long series."""
