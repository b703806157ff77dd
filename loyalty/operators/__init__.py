"""DataFrame -> DataFrame building blocks of the repeat-buyer jobs."""
