"""DataFrame-to-DataFrame transforms: the star build, matching, quality checks and reports."""
