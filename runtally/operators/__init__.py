"""DataFrame transformations shared by the jobs, designed to handle heavily skewed keys."""
