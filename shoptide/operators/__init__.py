"""DataFrame transformations shared by streaming jobs and reports."""
