"""DataFrame -> DataFrame operators of the article jobs."""
