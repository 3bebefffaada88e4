"""DataFrame -> DataFrame steps shared by the batch jobs and the streams."""
