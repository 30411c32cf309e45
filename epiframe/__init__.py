"""epiframe: profiling, cleaning, star-schema loading and analyses of weekly surveillance extracts on Spark."""

__version__ = "0.1.0"
