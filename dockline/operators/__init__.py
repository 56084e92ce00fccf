"""DataFrame -> DataFrame building blocks of the feed pipeline."""
