"""DataFrame operators: feature encoding, model fitting, scoring and cluster reports."""
