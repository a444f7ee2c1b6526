"""DataFrame-to-DataFrame steps of the build and the explorer, grouped by stage."""
