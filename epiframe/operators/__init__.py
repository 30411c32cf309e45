"""DataFrame -> DataFrame operators: profiling, cleaning, the star, metrics, series and quality."""
