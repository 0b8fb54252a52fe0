"""DataFrame operators: normalization, validation, features, reports and models."""
