"""DataFrame-to-DataFrame operators: parsing, counting, ordering, corpus statistics."""
