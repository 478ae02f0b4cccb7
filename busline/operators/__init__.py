"""DataFrame operators: record de-duplication, stream time and lateness, windows, sessions,
ordered collection, delayed-delivery state and consumer positions."""
