"""DataFrame transformations shared by the load jobs and reports."""
