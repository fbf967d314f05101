"""Training, persistence, scoring and explanation of default risk models."""
