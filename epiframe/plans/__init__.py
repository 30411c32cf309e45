"""Named jobs over an extract folder: the pipeline stages and every analysis."""
