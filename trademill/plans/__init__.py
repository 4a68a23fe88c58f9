"""Ready-made jobs over a folder of crawl tables (``jobs``) and the jobs that store results (``runs``)."""
