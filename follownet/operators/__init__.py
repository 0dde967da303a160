"""DataFrame -> DataFrame building blocks of the crawl, search and lookup jobs."""
