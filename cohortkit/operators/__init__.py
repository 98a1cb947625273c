"""DataFrame-to-DataFrame operators: relational steps, time alignment, codes, encoding,
sampling, metrics, association measures, neighbour search, OMOP mapping and models."""
