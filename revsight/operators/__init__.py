"""DataFrame -> DataFrame building blocks of the feature, profiling and
model jobs."""
