"""The four reports, the jobs across datasets, and the refresh of stored results."""
