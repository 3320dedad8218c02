"""DataFrame operators: cleansing, profiles, reports, cross-reference, graph and models."""
