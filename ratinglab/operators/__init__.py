"""General ``DataFrame -> DataFrame`` operators: joins, ranking, quantiles, smoothing, sampling and profiling."""
