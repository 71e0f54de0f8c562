"""DataFrame operators: ordering, journeys, path parsing, reports."""
