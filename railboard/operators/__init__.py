"""DataFrame-to-DataFrame steps of the feed pipeline."""
